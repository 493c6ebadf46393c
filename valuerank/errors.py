"""Exceptions that callers are expected to handle."""


class ValueRankError(Exception):
    """Base class of the errors raised by this package."""


class MissingInputError(ValueRankError):
    """A required file, table or store does not exist."""


class ConstraintError(ValueRankError):
    """Data violated a constraint in a job with strict validation."""


class ConcurrentWriteError(ValueRankError):
    """Another job published to the same store first."""


class ReportError(ValueRankError):
    """A named report could not be computed or written."""
