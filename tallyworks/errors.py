"""Exceptions raised by this library rather than by Spark."""


class TallyworksError(Exception):
    """Base class for all library exceptions."""


class RejectedRowError(TallyworksError):
    """Raised when a job in strict mode encounters an invalid input row."""


class TableError(TallyworksError):
    """Raised when a table is missing or a change is incompatible with its current definition."""
