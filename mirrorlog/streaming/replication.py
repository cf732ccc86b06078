"""Streaming sinks that maintain a table's current state or full history from changes arriving in any order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from mirrorlog.functions.envelope import is_live
from mirrorlog.functions.positions import ZERO_POSITION
from mirrorlog.operators.commits import get_lsn_range
from mirrorlog.operators.history import merge_late_changes
from mirrorlog.operators.normalise import normalise, with_sync_time
from mirrorlog.sinks.replica import LsnGuardedReplica
from mirrorlog.sinks.table import BATCH_KEY, Table
from mirrorlog.sources.parquet import FEED_FILE, read_feed_files


@dataclass(frozen=True)
class ReplicaSink:
    """Merges each batch of raw or normalised changes into a replica.

    A stream's schema is fixed at startup, so a batch that lists its feed files is re-read from those files.
    If `keep_versions` is set, files written by this sink are deleted once no retained version references them.
    """

    replica: LsnGuardedReplica
    allow_new_columns: bool = False
    keep_versions: int | None = None

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.replica.table.has_batch(batch_id):
            return
        changes = (
            read_feed_files(batch_df) if FEED_FILE in batch_df.columns else batch_df
        )
        if changes is not None:
            normalised_df = with_sync_time(normalise(changes))
            self.replica.merge(
                normalised_df,
                {BATCH_KEY: batch_id},
                allow_new_columns=self.allow_new_columns,
            )
            if self.keep_versions is not None:
                self.replica.table.retire(self.keep_versions)


@dataclass(frozen=True)
class HistorySink:
    """Maintains SCD Type 2 history. Each version ends at its key's next LSN, which is updated for late changes."""

    table: Table
    keys: Sequence[str]

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            return
        # Validity intervals that ended before the batch's first change cannot be affected.
        may_overlap = isnull("to_lsn") | (
            col("to_lsn") >= (get_lsn_range(batch_df).after or ZERO_POSITION)
        )
        self.table.merge(
            batch_df.withColumn("to_lsn", lit(None).cast("string")),
            self.keys,
            lambda target: merge_late_changes(target, batch_df, self.keys),
            among=may_overlap,
            marks={BATCH_KEY: batch_id},
        )

    def read(self) -> DataFrame:
        """Return row versions, excluding tombstones. Those are stored so they can close late-arriving versions."""
        return (
            self.table.read()
            .filter(is_live())
            .withColumn("is_current", isnull("to_lsn"))
        )
