"""Data validation errors. They are deterministic, so retrying the step does not help."""


class DataError(ValueError):
    """The data does not meet the requirements of a load or a check."""


class LoadRejected(DataError):
    """A strict load found an invalid record and left its target unchanged."""
