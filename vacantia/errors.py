"""Exceptions raised by jobs on invalid input."""


class JobError(Exception):
    """Base class for errors that prevent a job from processing its input."""


class MissingInputError(JobError, FileNotFoundError):
    """A required file, table or saved model does not exist."""


class SchemaError(JobError, ValueError):
    """A table is missing a required column or has ambiguous columns."""


class NoUsableRowsError(JobError, ValueError):
    """An input contains no rows that the job can process."""


class TooLargeError(JobError, ValueError):
    """A list used to build a model or schema exceeds its size limit."""


class StageError(JobError):
    """A stage of a multi-stage job failed; ``stage`` holds its name."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
