"""Change history of stock balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mirrorlog.functions.envelope import COMMIT_TIME, LOG_ORDER, LSN, is_live
from mirrorlog.functions.times import seconds_between
from mirrorlog.jobs.chain import FIRST_CUTOFF, STOCK, ChainDataset
from mirrorlog.operators.history import build_daily_snapshots, find_matching_periods
from mirrorlog.operators.skew import estimate_size_bytes
from mirrorlog.plans.derived import VersionHistory
from mirrorlog.session import SMALL_TABLE_BYTES
from mirrorlog.sinks.table import Table


def version_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of stock row versions and their validity intervals in two incremental runs."""
    chain = ChainDataset(spark, data_dir, workspace)
    path = chain.folder("stock-history")
    history = VersionHistory(
        spark, path, chain.source(STOCK.connection), STOCK.source_table, STOCK.keys
    )
    history.run(FIRST_CUTOFF)
    history.run(chain.feed_end(STOCK))
    return history.read()


def daily_closing_stock(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 31),
    workspace: str | None = None,
) -> DataFrame:
    """Write end-of-day snapshots of the stock table, partitioned by day."""
    chain = ChainDataset(spark, data_dir, workspace)
    changes = chain.changes(STOCK).drop("modified_at")
    commits = chain.commits(STOCK.connection)
    snapshots = build_daily_snapshots(changes, commits, STOCK.keys, first_day, last_day)
    if estimate_size_bytes(changes) <= SMALL_TABLE_BYTES.get(spark):
        # Every task writes to every day's partition. That suits large tables, but creates many small files here.
        snapshots = snapshots.hint("rebalance", "closing_day")
    snapshot_table = Table(
        spark, chain.folder("closing-stock"), partition_by=["stock_day"]
    )
    snapshot_table.replace(snapshots.withColumnRenamed("closing_day", "stock_day"))
    return snapshot_table.read()


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a stock balance was at or below zero, with their lowest quantity and duration."""
    chain = ChainDataset(spark, data_dir)
    periods = find_matching_periods(
        chain.changes(STOCK).select(*STOCK.keys, "quantity", *LOG_ORDER),
        STOCK.keys,
        is_live() & (col("quantity") <= 0),
        F.min("quantity").alias("lowest_quantity"),
    )
    commit_times = chain.commits(STOCK.connection).select(LSN, COMMIT_TIME)
    return (
        periods.join(commit_times.toDF("from_lsn", "began"), "from_lsn", "left")
        .join(commit_times.toDF("to_lsn", "ended"), "to_lsn", "left")
        .select(
            *periods.columns,
            seconds_between("began", "ended").alias("duration_seconds")
        )
    )
