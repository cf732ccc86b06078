"""Integrity checks for snapshots, keys and change feeds."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.envelope import LOG_ORDER
from mirrorlog.functions.positions import WHOLE_LOG
from mirrorlog.jobs.chain import (
    ACCOUNTING_TABLES,
    BILLS,
    LEDGER,
    LINES,
    MENU,
    SNAPSHOT_POSITION,
    ChainDataset,
    ChainTable,
)
from mirrorlog.operators.frames import union_labelled
from mirrorlog.operators.integrity import (
    check_snapshot_consistency,
    find_image_violations,
    profile_keys,
    find_sequence_violations,
)
from mirrorlog.operators.normalise import (
    hex_encode_binary_columns,
    cast_to_stored_types,
)

CANDIDATE_KEYS = {
    BILLS: [["pr_key"], ["workstation_id", "tran_date"]],
    LINES: [["pr_key"], ["fr_key", "item_id"]],
    MENU: [["item_id"], ["item_id", "workstation_id"]],
}


def declared_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each snapshot's candidate keys before the initial load: a wrong key drops rows; null keys accumulate."""
    chain = ChainDataset(spark, data_dir)

    def profile_table(table: ChainTable) -> DataFrame:
        df = chain.raw_snapshot(table).distinct()
        return union_labelled(
            {",".join(key): profile_keys(df, key) for key in CANDIDATE_KEYS[table]},
            "key_columns",
        )

    return union_labelled(
        {table.snapshot: profile_table(table) for table in CANDIDATE_KEYS}, "table_name"
    )


def snapshot_handover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bill line snapshot with the log, classifying keys as exact, ahead of its LSN, or inconsistent."""
    chain = ChainDataset(spark, data_dir)
    earlier_df, later_df = (
        chain.changes(LINES, lsn_range)
        for lsn_range in WHOLE_LOG.cut_at(SNAPSHOT_POSITION)
    )
    return check_snapshot_consistency(
        chain.snapshot(LINES), earlier_df, later_df, LINES.keys
    )


def change_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in the accounting feeds that imply a missing change, such as an update to a nonexistent row."""
    changes_df = ChainDataset(spark, data_dir).feeds(
        ACCOUNTING_TABLES, "row_key", *LOG_ORDER
    )
    violations_df = cast_to_stored_types(
        hex_encode_binary_columns(
            find_sequence_violations(changes_df, ["row_key", "feed"])
        )
    )
    return violations_df.select("feed", "row_key", *LOG_ORDER, "fault", "previous_lsn")


def before_image_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger changes with an incomplete update pair or a before-image that differs from the previous write."""
    return find_image_violations(
        ChainDataset(spark, data_dir).changes(LEDGER), LEDGER.keys
    )
