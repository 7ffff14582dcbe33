"""Device lifecycle analysis: deployment, replacement and wear.

Most jobs here start from *periods*: links whose dates are derived only from messages with plausible timestamps.
"""
