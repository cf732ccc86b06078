"""Deduplicate a change stream across batches so each change is processed exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import COMMIT_DAY, LOG_ORDER, LSN
from mirrorlog.functions.positions import ZERO_POSITION, LogRange
from mirrorlog.operators.commits import get_lsn_range, with_commit_time
from mirrorlog.sinks.table import BATCH_KEY, Table

# The table version written by the last batch. It may not be the latest version if the journal has been compacted.
_BATCH_VERSION_KEY = "batch_version"
_BATCH_RANGE_KEY = "batch_span"
_MAX_LSN_KEY = "greatest_lsn"


@dataclass(frozen=True)
class ChangeJournal:
    """An append-only table of all changes seen so far, deduplicated on the `identity` columns.

    Duplicates share an LSN, so a batch is compared only with stored changes in its own LSN range. Parquet
    statistics prune the rest, regardless of journal size. The optional `enrich` callback takes the new changes
    and their LSN range and can add columns before they are written.
    """

    table: Table
    identity: Sequence[str] = LOG_ORDER
    enrich: Callable[[DataFrame, LogRange], DataFrame] | None = None

    def admit(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        """Append the batch's new changes and return them. Idempotent: a retried batch returns the same rows."""
        if not self.table.has_batch(batch_id):
            base_version = self.table.version()
            lsn_range = get_lsn_range(batch_df)
            new_df = batch_df.distinct()
            if base_version.number:
                new_df = new_df.join(
                    self._stored(lsn_range, base_version.number),
                    list(self.identity),
                    "left_anti",
                )
            new_df = new_df.select(*quote_all(batch_df.columns))
            metadata = {
                BATCH_KEY: batch_id,
                _BATCH_VERSION_KEY: base_version.number + 1,
                _BATCH_RANGE_KEY: [lsn_range.after, lsn_range.upto],
                _MAX_LSN_KEY: max(
                    lsn_range.upto, base_version.marks.get(_MAX_LSN_KEY, ZERO_POSITION)
                ),
            }
            self.table.append(
                self.enrich(new_df, lsn_range) if self.enrich else new_df, metadata
            )
        return self.table.written_by(self.table.mark(_BATCH_VERSION_KEY))

    def admitted_earlier(self) -> DataFrame:
        """Return the changes from earlier batches that fall within the last batch's LSN range."""
        return self._stored(
            LogRange(*self.table.mark(_BATCH_RANGE_KEY)),
            self.table.mark(_BATCH_VERSION_KEY) - 1,
        )

    def _stored(self, lsn_range: LogRange, version: int) -> DataFrame:
        max_lsn = self.table.version(version).marks.get(_MAX_LSN_KEY)
        if max_lsn is None or (
            lsn_range.after is not None and lsn_range.after >= max_lsn
        ):
            return self.table.read().limit(0)
        return self.table.read(version).filter(lsn_range.holds_hex(col(LSN)))


class ChangeArchive:
    """A sink that archives deduplicated changes with their commit time, partitioned by commit day.

    `read_commits` returns the commit log entries covering an LSN range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_commits: Callable[[LogRange], DataFrame],
    ) -> None:
        def add_commit_time(changes: DataFrame, lsn_range: LogRange) -> DataFrame:
            return with_commit_time(changes, read_commits(lsn_range)).hint(
                "rebalance", COMMIT_DAY
            )

        self.table = Table(spark, path, partition_by=[COMMIT_DAY])
        self._journal = ChangeJournal(self.table, enrich=add_commit_time)

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        self._journal.admit(batch_df, batch_id)
