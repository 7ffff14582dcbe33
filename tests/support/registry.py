"""A stub for the registry API."""

from fleetlens.sources.registry_api import RegistryResponse, Registry


def stub_registry(responses: dict[str, RegistryResponse]) -> Registry:
    """Return a registry that serves the given responses by path and raises ``KeyError`` for any other path."""
    return lambda paths: [responses[path] for path in paths]
