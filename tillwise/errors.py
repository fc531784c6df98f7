"""Custom exceptions raised by jobs."""


class TillwiseError(Exception):
    """Base class for errors that the user can fix."""


class DataError(TillwiseError):
    """A table is missing, malformed or fails a data quality check."""


class ModelError(TillwiseError):
    """A segment model cannot be loaded or fitted."""


class SettingsError(TillwiseError):
    """The session configuration or job parameters are invalid."""
