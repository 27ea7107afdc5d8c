"""Exceptions for expected job failures. The CLI prints their message without a traceback."""


class JobError(Exception):
    """Raised when a job cannot proceed with the available data."""


class MissingInputError(JobError, FileNotFoundError):
    """Raised when a required input is missing or empty."""


class StageCheckError(JobError):
    """Raised when a stage's output fails validation and is not published."""
