"""Dependencies between POS transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mirrorlog.functions.envelope import LSN
from mirrorlog.functions.positions import WHOLE_LOG, LogRange
from mirrorlog.jobs.chain import BILLS, LINES, SNAPSHOT_POSITION, ChainDataset
from mirrorlog.operators.dependencies import (
    find_dependent_transactions,
    group_connected_transactions,
)
from mirrorlog.operators.frames import union_all

_ROW_KEY_COLUMNS = ["pr_key", "table_no"]


def _get_changed_row_keys(chain: ChainDataset, log_range: LogRange) -> DataFrame:
    return union_all(
        chain.changes(table, log_range).select(
            "pr_key", lit(table_index).alias("table_no"), LSN
        )
        for table_index, table in enumerate([BILLS, LINES])
    )


def transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions on bills and lines into groups that share no rows and can be replayed independently."""
    return group_connected_transactions(
        _get_changed_row_keys(ChainDataset(spark, data_dir), WHOLE_LOG),
        _ROW_KEY_COLUMNS,
    )


def bad_transaction_impact(
    spark: SparkSession,
    data_dir: str,
    faulty_from: str = SNAPSHOT_POSITION,
    faulty_before: str = "0001ff40000000000000",
) -> DataFrame:
    """Return the transactions in a faulty LSN range and all later ones that transitively depend on their rows."""
    changed_keys = _get_changed_row_keys(
        ChainDataset(spark, data_dir), LogRange.starting_at(faulty_from)
    )
    return find_dependent_transactions(
        changed_keys, _ROW_KEY_COLUMNS, is_origin=col(LSN) < faulty_before
    )
