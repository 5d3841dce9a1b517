"""Exception types that callers can handle individually."""


class EmptyDatasetError(ValueError):
    """Raised when a job's input has no rows."""

    def __init__(self, message: str = "Dataset is empty") -> None:
        super().__init__(message)


class InvalidHourError(ValueError):
    """Raised when the requested hour is not an integer from 0 to 23."""


class NotFoundError(LookupError):
    """Raised when the result store has no matching record."""


class WriteConflictError(RuntimeError):
    """Raised when another writer modified a table, so this write would lose or duplicate rows."""


class NotConvergedError(RuntimeError):
    """Raised when a job hits its iteration limit before converging to the required tolerance."""
