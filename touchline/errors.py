"""Exceptions for failures that the user can fix."""


class TouchlineError(Exception):
    """Base class for all errors raised explicitly by this package."""


class ConfigurationError(TouchlineError):
    """A setting, directory or parameter is invalid."""


class MissingTableError(TouchlineError):
    """A table or view that the job reads does not exist."""


class MissingColumnError(TouchlineError):
    """A source is missing a required column that has no fallback."""


class MalformedFileError(TouchlineError):
    """A landing file cannot be parsed without data loss."""


class WriteConflictError(TouchlineError):
    """Another job modified a table after this job read it or started writing to it."""
