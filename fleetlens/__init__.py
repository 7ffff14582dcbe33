"""Spark reporting jobs for a fleet of cellular sensor devices.

A *thing* is a device, keyed by ``prod_name``. A *sensor* is a named slot, keyed by ``human_name``, to which devices
are assigned over time. A *pair* is a sensor-device combination, and a *link* is a pair with dates derived from its
messages. The *registry* stores devices and sensors; the *payload store* stores their messages.
"""

__version__ = "0.1.0"
