"""Maintenance jobs for the payload store: compaction for fast key lookups, and key repair."""
