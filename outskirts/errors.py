"""Exception types that callers can handle separately."""

from pyspark.sql import DataFrame


class ConfigurationError(ValueError):
    """A setting or argument is invalid, regardless of the input data."""


class InvalidInputError(ValueError):
    """The data cannot be used for the requested job."""


class UnscorableInputError(InvalidInputError):
    """Strict scoring found invalid rows. ``report`` holds the invalid value counts for each feature."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class InvalidModelError(ValueError):
    """The model's components are inconsistent, or the model is too large to send to executors."""


class ModelNotFoundError(FileNotFoundError):
    """A path holds no completely written model."""
