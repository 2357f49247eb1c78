"""Exception types that callers can handle."""

from collections.abc import Sequence


class HoldfastError(Exception):
    """Base class for all Holdfast exceptions."""


class InvalidInputError(HoldfastError, ValueError):
    """Raised when input data or an argument is invalid."""


class MissingColumnsError(InvalidInputError):
    """Raised when the input lacks required columns, all of which are listed in ``missing``."""

    def __init__(self, missing: Sequence[str], source: str = "the input") -> None:
        self.missing = list(missing)
        super().__init__(
            f"Required columns not found in {source}: {', '.join(missing)}"
        )


class NotFoundError(HoldfastError, FileNotFoundError):
    """Raised when a dataset, model or preprocessor cannot be found."""


class QualityGateError(HoldfastError):
    """Raised when a model fails the release quality gate."""


class ConfigurationError(HoldfastError):
    """Raised when the Spark session is missing a required setting."""


class ConcurrentWriteError(HoldfastError):
    """Raised when another job committed to the same output first. Retry the failed job."""
