"""Errors that callers can handle. Each is raised before anything is committed."""


class MirrorlogError(Exception):
    """Base class for this library's errors."""


class ConfigurationError(MirrorlogError):
    """A table spec, connection or setting is invalid."""


class SchemaMismatchError(MirrorlogError):
    """A batch's columns or types are incompatible with the target table's schema."""


class LogGapError(MirrorlogError):
    """The source has already purged changes that the replica still needs."""


class StaleBatchError(MirrorlogError):
    """A consumer that requires log order received changes older than its current LSN."""


class ConcurrentWriteError(MirrorlogError):
    """Another writer committed first. No data is lost, and the step can be retried."""


class SyncFailedError(MirrorlogError):
    """At least one table in a run failed; the others were synced."""
