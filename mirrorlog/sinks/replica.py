"""Replica tables with one row per key, partitioned by each row's last sync date."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.columns import quote_all, resolve_columns
from mirrorlog.functions.envelope import SYNC_DATE, is_delete, is_live, payload_columns
from mirrorlog.operators.drift import MISSING_COLUMNS_COL, forward_fill_missing_columns
from mirrorlog.operators.latest import latest_per_key
from mirrorlog.operators.merge import (
    apply_latest_changes,
    conform_batch,
    merge_newer,
    select_latest_changes,
)
from mirrorlog.operators.normalise import with_sync_date
from mirrorlog.operators.scratch import computed_once
from mirrorlog.operators.skew import HotKeys, estimate_size_bytes
from mirrorlog.session import SMALL_TABLE_BYTES
from mirrorlog.sinks.table import CommitMetadata, Table
from mirrorlog.sinks.views import PublishedView


def replica_table(
    spark: SparkSession, path: str, on_commit: Callable[[Table], None] | None = None
) -> Table:
    return Table(spark, path, [SYNC_DATE], on_commit)


def _cluster_latest_changes(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, range-partitioning large batches so that later merges rewrite few files."""
    if estimate_size_bytes(batch) <= SMALL_TABLE_BYTES.get(batch.sparkSession):
        return select_latest_changes(batch, keys)
    if HotKeys.find(batch, keys):
        return select_latest_changes(batch, keys).repartitionByRange(*quote_all(keys))
    # With no hot keys to reduce first, one range shuffle handles both deduplication and clustering.
    return select_latest_changes(batch.repartitionByRange(*quote_all(keys)), keys)


class Replica:
    """A replica for batches that arrive in log order. Batches must be normalised and include `sync_time`.

    `keys` is one or more case-insensitive column names. A delete removes its row unless `keep_deletes` is set. If
    `shared_as` is set, the replica is considered to exist only while that view does.
    """

    def __init__(
        self,
        table: Table,
        keys: str | Sequence[str],
        *,
        keep_deletes: bool = False,
        shared_as: PublishedView | None = None,
    ) -> None:
        self.table = table
        self._keys = keys
        self._keep_deletes = keep_deletes
        self._shared_as = shared_as

    def exists(self) -> bool:
        return (
            self._shared_as.shows(self.table)
            if self._shared_as
            else self.table.exists()
        )

    def refresh(self) -> None:
        """Sync the catalog with the table, in case the catalog is new or a run failed between commit and publish."""
        self.table.announce()

    def read(self) -> DataFrame:
        return self.table.read()

    def create(self, batch: DataFrame) -> None:
        """Create or replace the replica from `batch`. An empty batch creates an empty table with a schema."""
        latest_df = _cluster_latest_changes(
            batch, resolve_columns(self._keys, payload_columns(batch))
        )
        self.table.replace(
            with_sync_date(
                latest_df if self._keep_deletes else latest_df.filter(is_live())
            )
        )

    def apply(self, latest_df: DataFrame, *, allow_new_columns: bool = False) -> None:
        """Merge a batch with at most one change per key, moving upserted rows to the new sync date partition."""
        latest_df = conform_batch(
            with_sync_date(latest_df), self.table.version().schema, allow_new_columns
        )
        keys = resolve_columns(self._keys, payload_columns(latest_df))
        # Materialise the changes once, since the affected-file scan, the anti-join and the union all read them.
        with computed_once(latest_df) as cached_df:
            self.table.merge(
                cached_df,
                keys,
                lambda df: apply_latest_changes(
                    df, cached_df, keys, keep_deletes=self._keep_deletes
                ),
            )


class LsnGuardedReplica:
    """A replica that tolerates out-of-order and duplicate batches.

    A change is applied only if it is later in the log than the stored row. Deletes are retained as tombstones,
    so that a late-arriving older change cannot restore a deleted key. The `tie_breakers` columns order different
    rows at the same log position; they are stored but excluded from reads.
    """

    def __init__(
        self, table: Table, keys: str | Sequence[str], tie_breakers: Sequence[str] = ()
    ) -> None:
        self.table = table
        self._keys = keys
        self._tie_breakers = tie_breakers

    def read(self) -> DataFrame:
        return self.table.read().filter(is_live()).drop(*self._tie_breakers)

    def create(self, batch: DataFrame) -> None:
        """Create or replace the replica from `batch`."""
        keys = resolve_columns(self._keys, payload_columns(batch))
        self.table.replace(with_sync_date(_cluster_latest_changes(batch, keys)))

    def merge(
        self,
        batch: DataFrame,
        marks: CommitMetadata | None = None,
        *,
        allow_new_columns: bool = False,
    ) -> None:
        batch = with_sync_date(batch)
        if self.table.exists():
            batch = conform_batch(batch, self.table.version().schema, allow_new_columns)
        keys = resolve_columns(self._keys, payload_columns(batch))

        def commit(changes: DataFrame) -> None:
            def apply_changes(target_df: DataFrame) -> DataFrame:
                return merge_newer(
                    target_df.drop(MISSING_COLUMNS_COL),
                    changes,
                    keys,
                    self._tie_breakers,
                )

            self.table.merge(changes, keys, apply_changes, marks=marks)

        if self.table.is_large():
            # Materialise the latest changes once, since the affected-file scan and the merge's joins all read them.
            with computed_once(
                latest_per_key(
                    forward_fill_missing_columns(batch, keys), keys, self._tie_breakers
                )
            ) as latest_df:
                commit(latest_df)
        else:
            commit(batch)

    def forget_deletes(self) -> None:
        """Purge tombstones. Call this only when no changes older than the tombstones can still arrive."""
        target_df = self.table.read()
        keys = resolve_columns(self._keys, target_df.columns)
        self.table.merge(
            target_df.filter(is_delete()),
            keys,
            lambda df: df.filter(is_live()),
            among=is_delete(),
        )
