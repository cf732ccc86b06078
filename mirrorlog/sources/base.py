"""The interface that a sync job uses to read a source database."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from mirrorlog.functions.positions import LogRange


class ChangeSource(Protocol):
    """A source connection with a transaction log and CDC-enabled tables, named as `schema.table`."""

    # True if snapshots are read from the live table rather than from previously extracted files.
    is_live: bool

    def columns(self, table: str) -> list[str]:
        """Return the table's payload column names in update mask order."""

    def snapshot(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read the full table without CDC envelope columns. `keys` may be used to partition the read."""

    def snapshot_position(self, table: str) -> str | None:
        """Return the LSN of the stored snapshot, or None if it is unknown or the source is live."""

    def changes(self, table: str, lsn_range: LogRange) -> DataFrame:
        """Read the table's changes in `lsn_range`, with their payload columns and the raw `__$` CDC envelope.

        If the schema drifts within the range, the result uses the layout described in `operators.drift`.
        """

    def commits(self, lsn_range: LogRange) -> DataFrame:
        """Return one row per transaction in `lsn_range`: `cdc_start_lsn` as hex, `begin_time` and `commit_time`."""

    def log_end(self) -> str:
        """Return the LSN up to which all change feeds are complete, or the zero LSN if the log is empty."""

    def oldest_position(self, table: str) -> str | None:
        """Return the starting LSN for replaying all of the table's retained changes, or None if the feed is empty."""

    def retention_floor(self, table: str) -> str | None:
        """Return the LSN below which the source has purged changes, or None if it does not report one."""
