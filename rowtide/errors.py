"""Exceptions raised when a sync fails."""


class SyncError(Exception):
    """Base class for all errors explicitly raised by this library."""


class DefinitionError(SyncError):
    """A table, relationship or output setting is invalid."""


class SchemaMismatchError(SyncError):
    """The input columns are incompatible with the destination schema."""


class TooManyRejectsError(SyncError):
    """The number of rejected rows in a load reached the reject limit."""


class MergeKeyError(SyncError):
    """The merge input contains null or duplicate keys."""


class ConcurrentWriteError(SyncError):
    """A stored table was modified while its next version was being written."""
