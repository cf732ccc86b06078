"""Steps that deduplicate a batch to one change per key and merge it into a table."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.envelope import LOG_ORDER, SYNC_DATE, SYNC_TIME
from mirrorlog.functions.positions import LogRange
from mirrorlog.jobs.chain import (
    AFTER_SNAPSHOT,
    BILLS,
    LEDGER,
    LINES,
    MENU,
    MIDDLE,
    RECIPES,
    STOCK,
    ChainDataset,
    ChainTable,
    run_time,
)
from mirrorlog.operators import latest, merge
from mirrorlog.operators.normalise import with_sync_time
from mirrorlog.sinks.warehouse import stage_batch


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each stock balance, including deletes. This feed is skewed by one hot key."""
    return latest.latest_per_key(
        ChainDataset(spark, data_dir).changes(STOCK), STOCK.keys
    )


def string_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each menu row, comparing keys as strings. Null keys also form groups."""
    key_aliases = {"item_id": "item_key", "workstation_id": "workstation_key"}
    latest_changes = latest.latest_per_text_key(
        ChainDataset(spark, data_dir).changes(MENU), key_aliases
    )
    return latest_changes.select(
        *key_aliases.values(), "item_name", "unit_price", *LOG_ORDER
    )


def tombstone_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe lines whose latest change is not a delete."""
    return latest.get_current_rows(
        ChainDataset(spark, data_dir).changes(RECIPES), RECIPES.keys
    )


def partitioned_create(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stage the ledger's full change history and create a replica from it alone, partitioned by sync date."""
    chain = ChainDataset(spark, data_dir, workspace)
    sync = chain.table_sync(LEDGER)
    sync.replica.create(
        stage_batch(sync.staging, [with_sync_time(chain.changes(LEDGER), run_time(1))])
    )
    return sync.replica.read()


def _prepare_first_merge(
    spark: SparkSession, data_dir: str, table: ChainTable
) -> tuple[DataFrame, DataFrame]:
    """Return the table's deduplicated snapshot and all changes since the snapshot."""
    chain = ChainDataset(spark, data_dir)
    return chain.snapshot(table).distinct(), chain.changes(table, AFTER_SNAPSHOT)


def cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill snapshot with all subsequent changes merged into it."""
    chain = ChainDataset(spark, data_dir)
    return merge.merge_changes(
        chain.snapshot(BILLS).distinct(),
        chain.raw_changes(BILLS, AFTER_SNAPSHOT),
        "PR_KEY",
    )


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge menu changes on a two-column composite key. A key containing a null matches no target row."""
    return merge.merge_changes(
        *_prepare_first_merge(spark, data_dir, MENU), ["ITEM_ID", "WORKSTATION_ID"]
    )


def merge_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot bills that remain after applying the first merge's deletes."""
    return merge.get_rows_after_deletes(
        *_prepare_first_merge(spark, data_dir, BILLS), BILLS.keys
    )


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills updated by the first merge, with their new values."""
    return merge.get_updated_rows(
        *_prepare_first_merge(spark, data_dir, BILLS), BILLS.keys
    )


def merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills inserted by the first merge."""
    return merge.get_inserted_rows(
        *_prepare_first_merge(spark, data_dir, BILLS), BILLS.keys
    )


def merge_untouched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot bills unaffected by the first merge."""
    return merge.get_untouched_rows(
        *_prepare_first_merge(spark, data_dir, BILLS), BILLS.keys
    )


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first bill line merge, returning each key's action and its amount before and after."""
    return merge.preview_merge(
        *_prepare_first_merge(spark, data_dir, LINES), LINES.keys, watched="amount"
    )


def range_replay_merge(
    spark: SparkSession, data_dir: str, log_range: LogRange = MIDDLE
) -> DataFrame:
    """Replay `log_range` on an up-to-date stock replica, reverting the affected keys to the end of that range.

    The unguarded merge applies the batch even when the target rows are newer.
    """
    chain = ChainDataset(spark, data_dir)
    sync = chain.table_sync(STOCK, staged=False)
    sync.replica.create(with_sync_time(chain.changes(STOCK), run_time(1)))
    sync.merge_range(log_range, run_time(2))
    return sync.replica.read().drop(SYNC_TIME, SYNC_DATE)
