"""Incrementally update stored tables and process the registry's change feed."""
