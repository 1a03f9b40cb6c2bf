"""Exceptions raised when a job cannot continue."""


class ScreeningError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInputError(ScreeningError):
    """Raised when a required file, table or column is missing."""


class DataCheckError(ScreeningError):
    """Raised when data fails a validation check that downstream steps depend on."""


class NotEnoughDataError(ScreeningError):
    """Raised when there are no rows to fit a model, threshold or scale on."""
