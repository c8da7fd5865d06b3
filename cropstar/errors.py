"""Exceptions that abort a job before it writes any output."""


class CropstarError(Exception):
    """Base class for all cropstar exceptions."""


class NoDataError(CropstarError):
    """Raised when a job step produces no rows."""


class BadExtractError(CropstarError):
    """Raised in strict mode when an extract cannot be read."""


class RaggedCsvError(CropstarError):
    """Raised when a CSV file expected to be well-formed has records with too few or too many fields."""


class IntegrityError(CropstarError):
    """Raised when fact rows are missing a dimension key, or the surrogate key range is exhausted."""
