"""Exceptions raised by Larder jobs."""

from pyspark.sql import DataFrame


class LarderError(Exception):
    """Base class for all Larder exceptions."""


class MissingLocationError(LarderError):
    """A required storage location was not configured."""


class InvalidDateError(LarderError, ValueError):
    """A date argument is not a valid ``yyyyMMdd`` date."""


class RejectedInputError(LarderError):
    """A load in strict mode found an unreadable file or a record without a key."""


class FetchError(LarderError):
    """A fetch in strict mode is incomplete or exceeds the pagination limit."""


class CompactionError(LarderError):
    """The records written by a compaction do not match its input."""


class QualityError(LarderError):
    """A stored table fails a data quality check that later loads rely on."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report
