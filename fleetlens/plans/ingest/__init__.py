"""Fetch, validate and load raw JSON from the registry and the payload store."""
