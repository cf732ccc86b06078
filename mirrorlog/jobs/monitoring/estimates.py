"""Sketch-based estimates for sizing a sync, where an exact count would cost as much as the sync itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, percentile_approx

from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    COMMIT_DAY,
    COMMIT_TIME,
    INSERT,
    LSN,
    has_operation,
)
from mirrorlog.functions.times import seconds_between
from mirrorlog.jobs.chain import (
    HIGH_VOLUME_TABLES,
    LINES,
    STOCK,
    POS_TABLES,
    ChainDataset,
)
from mirrorlog.operators.commits import with_commit_time
from mirrorlog.operators.frames import union_labelled
from mirrorlog.operators.latest import deduplicate_changes
from mirrorlog.operators.skew import repartition_unless_skewed
from mirrorlog.operators.statistics import (
    profile_columns,
    frequent_values,
    trailing_distinct_counts,
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys changed in each high-volume table per day and per trailing week."""
    chain = ChainDataset(spark, data_dir)
    changes = chain.with_commit_time(
        chain.feeds(HIGH_VOLUME_TABLES, "row_key", LSN), "inner"
    )
    counts = trailing_distinct_counts(changes, ["feed"], COMMIT_DAY, "row_key", days=7)
    return counts.withColumnsRenamed({"on_day": "day_keys", "trailing": "week_keys"})


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.0075
) -> DataFrame:
    """Find hot keys in the stock and bill line feeds that would cause join skew.

    With the default `min_support`, the result includes every value in at least 1% of rows and none in under 0.5%.
    """
    chain = ChainDataset(spark, data_dir)
    columns = ["pr_key", "workstation_id", "item_id"]
    return chain.per_feed(
        [STOCK, LINES],
        lambda table: frequent_values(chain.raw_changes(table), columns, min_support),
    )


def approx_upload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 latency from a POS terminal writing a bill line to its commit, per outlet."""
    chain = ChainDataset(spark, data_dir)
    writes = chain.changes(LINES).filter(
        has_operation(INSERT, AFTER_UPDATE) & isnotnull("modified_at")
    )
    writes = deduplicate_changes(
        repartition_unless_skewed(writes, [LSN]), "workstation_id", "modified_at"
    )
    percentiles = [50, 90, 99]
    quantiles = percentile_approx(
        seconds_between("modified_at", COMMIT_TIME),
        [percent / 100 for percent in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        with_commit_time(writes, chain.commits(LINES.connection), "inner")
        .groupBy("workstation_id")
        .agg(
            count("*").alias("change_count"),
            *(
                quantiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts of every POS snapshot column, for review before an initial load."""
    chain = ChainDataset(spark, data_dir)
    profiles = {
        table.snapshot: profile_columns(chain.raw_snapshot(table))
        for table in POS_TABLES
    }
    return union_labelled(profiles, "table_name")
