"""Exceptions raised by jobs, so callers can distinguish invalid input from unexpected failures."""


class StayscopeError(Exception):
    """Base class for all stayscope exceptions."""


class MissingInputError(StayscopeError, FileNotFoundError):
    """A required table, artifact or saved model does not exist."""


class SchemaError(StayscopeError, ValueError):
    """A required column is missing or has the wrong type."""


class ValidationError(StayscopeError, ValueError):
    """A table fails a required data quality check."""


class TooLargeError(StayscopeError, RuntimeError):
    """A table that must fit in a single process, such as a model's terms, is too large."""


class ConfigurationError(StayscopeError, ValueError):
    """An argument or session setting is missing or invalid."""
