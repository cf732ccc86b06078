"""Change volume metrics for the CDC feeds over time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hour,
    lit,
    make_dt_interval,
    median,
    pmod,
    when,
)

from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    LOG_ORDER,
    LSN,
    has_operation,
)
from mirrorlog.functions.times import period_start, timestamp_ntz_literal
from mirrorlog.jobs.chain import (
    ALL_TABLES,
    HIGH_VOLUME_TABLES,
    TRANSACTION_KEY,
    ChainDataset,
)
from mirrorlog.operators.skew import HotKeys, repartition_by_row_count
from mirrorlog.session import create_small_df

HOUR, DAY = 60, 24 * 60
_ROW_KEY_COLUMNS = ("feed", "row_key")


def hourly_volume(
    chain: ChainDataset, transactions: DataFrame, start: datetime, days: int
) -> DataFrame:
    """Sum transaction `volume` per high-volume feed and hour over `days` days, filling empty hours with 0."""
    hours = chain.spark.range(24 * days, numPartitions=1).select(
        explode(lit([table.feed for table in HIGH_VOLUME_TABLES])).alias("feed"),
        (
            timestamp_ntz_literal(start) + make_dt_interval(hours=col("id").cast("int"))
        ).alias("hour_start"),
    )
    hourly_totals = (
        chain.with_commit_time(transactions, "inner")
        .groupBy("feed", period_start(COMMIT_TIME, HOUR).alias("hour_start"))
        .agg(F.sum("volume").alias("volume"))
    )
    return hours.join(hourly_totals, ["feed", "hour_start"], "left").fillna(
        0, ["volume"]
    )


def change_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's inserts, updates, deletes and transactions by commit hour, by commit day and in total.

    Changes without a commit time are included only in the total.
    """
    chain = ChainDataset(spark, data_dir)
    operation_codes = {
        "insert_count": INSERT,
        "update_count": AFTER_UPDATE,
        "delete_count": DELETE,
    }
    # A transaction has one commit time, so pre-aggregating by transaction makes every metric additive.
    transactions = (
        chain.distinct_feeds(ALL_TABLES, *LOG_ORDER)
        .groupBy("feed", "connection_id", LSN)
        .agg(
            *(
                count_if(has_operation(code)).alias(name)
                for name, code in operation_codes.items()
            )
        )
    )
    return (
        chain.with_commit_time(transactions)
        .groupBy("feed", period_start(COMMIT_TIME, HOUR).alias("hour"))
        .agg(
            *(F.sum(name).alias(name) for name in operation_codes),
            count("*").alias("transaction_count")
        )
        .withColumn("day", period_start("hour", DAY))
        .selectExpr(
            "*",
            "stack(3, 'hour', hour, 'day', day, 'total', NULL) AS (grain, period_start)",
        )
        .filter("grain = 'total' OR period_start IS NOT NULL")
        .groupBy("feed", "grain", "period_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in [*operation_codes, "transaction_count"]
            )
        )
    )


def change_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    days: int = 31,
) -> DataFrame:
    """Return hourly change counts for each high-volume feed, flagging outliers for that hour of the day.

    The baseline is the median across days. The threshold is four median absolute deviations, with a minimum of 4.
    """
    chain = ChainDataset(spark, data_dir)
    transactions = (
        chain.distinct_feeds(HIGH_VOLUME_TABLES, *LOG_ORDER)
        .groupBy("feed", "connection_id", LSN)
        .agg(count("*").alias("volume"))
    )
    # Each window partition holds one row per day.
    hour_window = Window.partitionBy("feed", "hour_of_day")
    deviation = col("volume") - col("usual_count")
    threshold = greatest(col("spread") * 4, lit(4))
    return (
        hourly_volume(chain, transactions, start, days)
        .withColumn("hour_of_day", hour("hour_start"))
        .withColumn("usual_count", median("volume").over(hour_window).cast("long"))
        .withColumn("spread", median(F.abs(deviation)).over(hour_window).cast("long"))
        .select(
            "feed",
            "hour_start",
            col("volume").alias("change_count"),
            "usual_count",
            "spread",
            when(deviation > threshold, "high")
            .when(-deviation > threshold, "low")
            .alias("alert"),
        )
    )


def sync_interval_costs(
    spark: SparkSession, data_dir: str, interval_minutes: Sequence[int] = (5, HOUR, DAY)
) -> DataFrame:
    """Estimate how many rows each high-volume table's merges would write at each sync interval."""
    chain = ChainDataset(spark, data_dir)
    keys = chain.feeds(HIGH_VOLUME_TABLES, "row_key", LSN)
    changes = chain.with_commit_time(
        chain.distinct_feeds(HIGH_VOLUME_TABLES, "row_key", *LOG_ORDER),
        "inner",
        HotKeys.find(keys, TRANSACTION_KEY),
    )
    group_columns = ["feed", "interval_minutes"]
    costs = (
        _compute_merge_sizes(
            changes, interval_minutes, HotKeys.find(keys, _ROW_KEY_COLUMNS)
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("changes").alias("change_count"),
            count("*").alias("busy_periods"),
            F.sum("merge_size").alias("merged_rows"),
            F.max("merge_size").alias("largest_merge"),
        )
    )
    schedules = [
        (table.feed, minutes)
        for table in HIGH_VOLUME_TABLES
        for minutes in interval_minutes
    ]
    return (
        create_small_df(spark, schedules, "feed string, interval_minutes int")
        .join(costs, group_columns, "left")
        .fillna(0)
    )


def _compute_merge_sizes(
    changes: DataFrame, interval_minutes: Sequence[int], hot_keys: HotKeys
) -> DataFrame:
    """Count `changes` and distinct row keys (`merge_size`) per feed, interval and period.

    Repartitioning by row key lets one task count a key for all intervals. Only `hot_keys` are salted across
    several tasks, so only they need a distinct count in the final aggregation.
    """
    shuffle_keys = list(_ROW_KEY_COLUMNS)
    is_salted = lit(False)
    if hot_keys:
        changes = changes.withColumn(
            "piece", pmod(F.hash(*LOG_ORDER), hot_keys.pieces(_ROW_KEY_COLUMNS))
        )
        shuffle_keys = [*_ROW_KEY_COLUMNS, "piece"]
        is_salted = hot_keys.matches(_ROW_KEY_COLUMNS)
    key = col("row_key")
    merge_size = count(when(~is_salted, key)) + count_distinct(when(is_salted, key))
    return (
        repartition_by_row_count(
            changes.select(*shuffle_keys, COMMIT_TIME),
            shuffle_keys,
            hot_keys.input_rows,
        )
        .withColumn("interval_minutes", explode(lit(list(interval_minutes))))
        .groupBy(
            *shuffle_keys,
            "interval_minutes",
            period_start(COMMIT_TIME, col("interval_minutes")).alias("period")
        )
        .count()
        .groupBy("feed", "interval_minutes", "period")
        .agg(F.sum("count").alias("changes"), merge_size.alias("merge_size"))
    )
