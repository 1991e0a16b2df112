"""Exceptions that abort a job."""


class MissingSettingError(Exception):
    """A required setting was not provided."""


class SourceDataError(Exception):
    """A non-retryable error in the CRM data: the same input would fail the run again."""


class IncompleteListingError(SourceDataError):
    """A listing that a step depends on did not land completely."""


class ValueConversionError(SourceDataError):
    """A value cannot be converted to the type of its column."""
