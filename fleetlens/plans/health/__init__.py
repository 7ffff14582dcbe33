"""Jobs that monitor sensor connectivity and measurements."""
