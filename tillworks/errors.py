"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures. Previously published data remains readable."""


class SchemaError(JobError, ValueError):
    """A table cannot be loaded because columns are missing or names collide."""


class MissingTableError(JobError, LookupError):
    """A required table does not exist in the namespace."""


class DataQualityError(JobError):
    """Rows violate a declared check or constraint."""


class LoadError(JobError):
    """Writing a table failed."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"Could not load {table}: {reason}")
        self.table = table


class ConcurrentUpdateError(JobError):
    """A concurrent writer committed first; rerun the job against the latest version."""
