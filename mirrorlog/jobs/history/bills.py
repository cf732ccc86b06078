"""Change history of bills and bill lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from mirrorlog.functions.envelope import (
    LOG_ORDER,
    LSN,
    is_delete,
    is_live,
    payload_columns,
)
from mirrorlog.functions.times import to_second_text
from mirrorlog.jobs.chain import (
    AFTER_SNAPSHOT,
    BILLS,
    LINES,
    SNAPSHOT_POSITION,
    ChainDataset,
)
from mirrorlog.operators.commits import get_lsn_at_time
from mirrorlog.operators.history import build_audit_trail, find_state_transitions
from mirrorlog.operators.skew import HotKeys, repartition_unless_skewed, salted_join
from mirrorlog.operators.temporal_join import overlap_join


def replica_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 1, 20, 13)
) -> DataFrame:
    """Return the bill lines as of `moment`. Transactions are never partially applied."""
    chain = ChainDataset(spark, data_dir)
    as_of_lsn = get_lsn_at_time(chain.commits(LINES.connection), moment)
    lines = chain.current(LINES, upto=as_of_lsn)
    return lines.select(*payload_columns(lines), LSN, lit(as_of_lsn).alias("as_of_lsn"))


def column_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value for each change to an audited bill column since the snapshot."""
    audited_columns = {
        "tran_date": to_second_text,
        "status": col,
        "total_amount": col,
        "card_token": col,
        "note": col,
    }
    return build_audit_trail(
        ChainDataset(spark, data_dir).entries(BILLS, AFTER_SNAPSHOT),
        BILLS.keys,
        audited_columns,
    )


def bill_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every LSN interval in which a line and its bill both existed and were unchanged."""
    chain = ChainDataset(spark, data_dir)
    lines = chain.entries(LINES, AFTER_SNAPSHOT).selectExpr(
        "pr_key AS line_key", "fr_key AS bill_key", "amount", *LOG_ORDER
    )
    bills = chain.entries(BILLS, AFTER_SNAPSHOT).selectExpr(
        "pr_key AS bill_key", "status AS bill_status", "total_amount", *LOG_ORDER
    )
    return overlap_join(lines, ["line_key"], bills, ["bill_key"]).select(
        "line_key",
        "bill_key",
        "from_lsn",
        "to_lsn",
        "amount",
        "bill_status",
        "total_amount",
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of bill statuses, with the mean time spent in the previous status."""
    chain = ChainDataset(spark, data_dir)
    state = when(is_delete(), "deleted").otherwise(coalesce("status", lit("unknown")))
    return (
        find_state_transitions(
            chain.changes(BILLS), chain.commits(BILLS.connection), BILLS.keys, state
        )
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("transition_count"), avg("seconds").alias("mean_seconds"))
    )


def edits_after_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills whose lines were changed or deleted after the transaction that marked them paid.

    For bills already paid in the snapshot, the snapshot LSN is used as an upper bound on the payment LSN.
    """
    chain = ChainDataset(spark, data_dir)
    paid_bills = (
        chain.snapshot(BILLS)
        .withColumn(LSN, lit(SNAPSHOT_POSITION))
        .unionByName(chain.changes(BILLS))
        .filter(is_live() & (col("status") == "paid"))
        .groupBy(col("pr_key").alias("bill_key"))
        .agg(F.min(LSN).alias("paid_lsn"))
    )
    lines = chain.changes(LINES).selectExpr("fr_key AS bill_key", "pr_key", *LOG_ORDER)
    hot_keys = HotKeys.find(lines, ["bill_key"])
    return (
        salted_join(
            repartition_unless_skewed(lines, ["bill_key"], hot_keys).distinct(),
            paid_bills,
            ["bill_key"],
            hot_keys,
        )
        .filter(f"{LSN} > paid_lsn")
        .groupBy("bill_key", "paid_lsn")
        .agg(
            count("*").alias("edit_count"),
            count_if(is_delete()).alias("delete_count"),
            count_distinct("pr_key").alias("line_count"),
            F.max(LSN).alias("last_edit_lsn"),
        )
    )
