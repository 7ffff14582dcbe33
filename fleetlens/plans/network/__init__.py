"""Mobile network usage metrics for the fleet."""
