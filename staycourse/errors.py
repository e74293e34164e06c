"""Exceptions raised by staycourse jobs."""


class StaycourseError(Exception):
    """Base class for all staycourse errors."""


class SchemaMismatchError(StaycourseError):
    """Raised when a source's columns don't match the declared schema."""


class BadData(StaycourseError):
    """Raised when rows violate an enforced data quality rule."""


class PrivacyViolationError(StaycourseError):
    """Raised when an operation would expose an identifier or pass a forbidden column to a model."""


class ReleaseBlocked(StaycourseError):
    """Raised when a table or model fails its release checks."""


class SizeLimitError(StaycourseError):
    """Raised when data that must fit in a single process exceeds its size limit."""
