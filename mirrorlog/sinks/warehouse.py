"""Directory layout for a sync job's tables, state and checkpoints."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.columns import quote
from mirrorlog.functions.envelope import DELETE, OPERATION
from mirrorlog.sinks.catalog import CatalogReplica, CatalogTable
from mirrorlog.sinks.files import path_segment
from mirrorlog.sinks.replica import Replica, replica_table
from mirrorlog.sinks.state import SyncStateStore
from mirrorlog.sinks.table import Table
from mirrorlog.sinks.views import PublishedView, is_valid_catalog_name

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Replicas, staging tables and sync state under `root`, organized by dataset and table name.

    If `publish` is set, each replica commit also updates the `dataset.table` view in the session catalog.
    """

    spark: SparkSession
    root: str
    publish: bool = True

    def replica(self, dataset: str, table: str) -> Table:
        return replica_table(
            self.spark,
            self._path("replicas", dataset, table),
            self._publisher(dataset, table),
        )

    def guarded_replica(self, dataset: str, table: str) -> Table:
        """Return the table backing an LSN-guarded replica.

        It is stored separately from plain replicas because it contains tombstones, which its view and
        `LsnGuardedReplica` filter out.
        """
        publisher = self._publisher(dataset, table, f"{OPERATION} != {DELETE}")
        return replica_table(
            self.spark, self._path("guarded", dataset, table), publisher
        )

    def staging(self, dataset: str, table: str) -> Table:
        return Table(self.spark, self._path("staging", dataset, table))

    def target(
        self,
        dataset: str,
        table: str,
        keys: Sequence[str],
        shared_format: str | None,
        *,
        keep_deletes: bool,
    ) -> tuple[Replica, Table] | tuple[CatalogReplica, CatalogTable]:
        """Return a replica and its staging table. If `shared_format` is set, both are exposed in the catalog."""
        if shared_format is None:
            return Replica(
                self.replica(dataset, table), keys, keep_deletes=keep_deletes
            ), self.staging(dataset, table)
        if not is_valid_catalog_name(dataset, table):
            raise ConfigurationError(
                f"{dataset}.{table} cannot be a name in the catalog"
            )
        names = (table, f"{table}_staging")
        if shared_format != "parquet":
            target_table, staging_table = (
                CatalogTable(
                    self.spark, f"{quote(dataset)}.{quote(name)}", shared_format
                )
                for name in names
            )
            return CatalogReplica(target_table, keys, keep_deletes), staging_table
        replica_view, staging_view = (
            PublishedView(self.spark, dataset, name) for name in names
        )
        target_table = replace(self, publish=True).replica(dataset, table)
        staging_table = Table(
            self.spark,
            self._path("staging", dataset, table),
            on_commit=staging_view.publish,
        )
        return (
            Replica(
                target_table, keys, keep_deletes=keep_deletes, shared_as=replica_view
            ),
            staging_table,
        )

    def position(self, connection_id: str, dataset: str, table: str) -> SyncStateStore:
        return SyncStateStore(
            self.spark, self._path("state", connection_id, dataset, table)
        )

    def checkpoint(self, connection_id: str, dataset: str, table: str) -> str:
        return self._path("checkpoints", connection_id, dataset, table)

    def _publisher(
        self, dataset: str, table: str, condition: str = "true"
    ) -> Callable[[Table], None] | None:
        if not self.publish:
            return None
        if not is_valid_catalog_name(dataset, table):
            logger.warning(
                "%s.%s is not published, since the catalog does not allow such a name",
                dataset,
                table,
            )
            return None
        return PublishedView(self.spark, dataset, table, condition).publish

    def _path(self, *segments: str) -> str:
        return "/".join([self.root.rstrip("/"), *map(path_segment, segments)])


def stage_batch(
    staging_table: Table | CatalogTable, chunks: Iterable[DataFrame]
) -> DataFrame:
    """Write a batch to the staging table and read it back. The first chunk overwrites; the rest are appended.

    A merge reads its batch multiple times. Staging keeps those reads cheap and consistent and reduces source load.
    """
    for index, chunk_df in enumerate(chunks):
        if index == 0:
            staging_table.replace(chunk_df)
        else:
            staging_table.append(chunk_df)
    return staging_table.read()
