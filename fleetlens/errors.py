"""Exceptions that abort a job with a user-facing message."""


class FleetError(Exception):
    """Base class for fatal job errors."""


class MissingSettingError(FleetError, ValueError):
    """A required setting is missing or invalid."""


class MissingInputError(FleetError, FileNotFoundError):
    """An input table does not exist."""


class RegistryError(FleetError):
    """The live registry did not return a valid response."""
