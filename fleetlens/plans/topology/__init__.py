"""Relationships between devices, based on shared sensors or geographic proximity."""
