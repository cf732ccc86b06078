"""Replicas stored as catalog tables in a format that supports MERGE, such as Delta Lake or Iceberg."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from mirrorlog.functions.columns import has_null, quote_all, resolve_columns
from mirrorlog.functions.envelope import (
    DELETE,
    LOG_ORDER,
    OPERATION,
    SYNC_DATE,
    is_live,
    payload_columns,
)
from mirrorlog.operators.drift import MISSING_COLUMNS_COL, fill_missing_from_stored
from mirrorlog.operators.frames import match_keys
from mirrorlog.operators.merge import conform_batch, select_latest_changes
from mirrorlog.operators.normalise import with_sync_date


def merge_into_table(batch: DataFrame, table: str, keys: str | Sequence[str]) -> None:
    """Merge a normalised batch into the catalog table `table`, with the same semantics as `merge_changes`."""
    keys = resolve_columns(keys, payload_columns(batch))
    _merge_latest_changes(
        select_latest_changes(batch, keys),
        table,
        keys,
        keep_deletes=False,
        allow_new_columns=False,
    )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table identified by its quoted `name` and created in the `provider` format."""

    spark: SparkSession
    name: str
    provider: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = df.writeTo(self.name).using(self.provider)
        if partition_by:
            writer = writer.partitionedBy(*partition_by)
        if self.exists():
            writer.replace()
        else:
            writer.create()

    def append(self, df: DataFrame) -> None:
        df.writeTo(self.name).append()


@dataclass(frozen=True)
class CatalogReplica:
    """Like `Replica`, but uses the table format's native MERGE. Other writers may modify the table and add columns."""

    table: CatalogTable
    keys: Sequence[str]
    keep_deletes: bool = False

    def exists(self) -> bool:
        return self.table.exists()

    def refresh(self) -> None:
        """Refresh cached table metadata to pick up commits from other writers."""
        self.table.spark.catalog.refreshTable(self.table.name)

    def read(self) -> DataFrame:
        return self.table.read()

    def create(self, batch: DataFrame) -> None:
        latest_df = select_latest_changes(batch, self.keys)
        self.table.replace(
            with_sync_date(
                latest_df if self.keep_deletes else latest_df.filter(is_live())
            ),
            [SYNC_DATE],
        )

    def apply(self, latest_df: DataFrame, *, allow_new_columns: bool = False) -> None:
        _merge_latest_changes(
            with_sync_date(latest_df),
            self.table.name,
            self.keys,
            self.keep_deletes,
            allow_new_columns,
        )


def _merge_latest_changes(
    latest_df: DataFrame,
    table: str,
    keys: Sequence[str],
    keep_deletes: bool,
    allow_new_columns: bool,
) -> None:
    target_df = latest_df.sparkSession.table(table)
    latest_df = conform_batch(latest_df, target_df.schema, allow_new_columns)
    if MISSING_COLUMNS_COL in latest_df.columns:
        common_cols = [name for name in target_df.columns if name in latest_df.columns]
        latest_df = fill_missing_from_stored(
            latest_df, target_df.select(*quote_all(common_cols)), keys
        )
    # Null keys never match in MERGE, so drop null-key changes already in the target to avoid duplicates on replay.
    latest_df = match_keys(
        latest_df, target_df.filter(has_null(keys)), [*keys, *LOG_ORDER], "left_anti"
    )

    merge_condition = expr(
        " AND ".join(f"{table}.{key} = __batch.{key}" for key in quote_all(keys))
    )
    is_delete = lit(False) if keep_deletes else col(f"__batch.{OPERATION}") == DELETE
    values = {name: col(f"__batch.{name}") for name in quote_all(latest_df.columns)}
    writer = latest_df.alias("__batch").mergeInto(table, merge_condition)
    writer = (
        writer.whenMatched(is_delete)
        .delete()
        .whenMatched()
        .update(values)
        .whenNotMatched(~is_delete)
        .insert(values)
    )
    (writer.withSchemaEvolution() if allow_new_columns else writer).merge()
