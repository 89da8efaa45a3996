"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when a table, a column or the rows required by a job are missing."""


class StageError(RuntimeError):
    """Raised when a study stage fails. Earlier stages have completed and later stages have not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
