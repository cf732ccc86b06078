"""Schema drift, arrival order and replication lag of the exported JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mirrorlog.functions.envelope import (
    COMMIT_DAY,
    COMMIT_TIME,
    DELETE,
    LOG_ORDER,
    LSN,
    OPERATION,
    is_live,
)
from mirrorlog.functions.times import microseconds_between
from mirrorlog.jobs.chain import DINING_TABLES, ChainDataset
from mirrorlog.operators.commits import with_commit_time
from mirrorlog.operators.integrity import find_out_of_order_changes
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.statistics import exact_quantiles
from mirrorlog.sources.json_export import (
    profile_json_fields,
    parse_lines,
    get_valid_changes,
)

_MICROSECONDS_PER_SECOND = 1_000_000


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field and JSON type in the export, when it first appeared, and whether the schema declares it."""
    return profile_json_fields(
        ChainDataset(spark, data_dir).export_lines(), DINING_TABLES, "landed_at"
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid lines that arrived after a newer change to the same key, which a naive merge would misapply.

    `would_revive` flags those that would restore a deleted row.
    """
    keys = list(DINING_TABLES.key)
    changes = get_valid_changes(
        parse_lines(ChainDataset(spark, data_dir).export_lines(), DINING_TABLES)
    )
    arrivals = ScratchStore(spark).save(
        changes.select("line_id", "landed_at", *keys, *LOG_ORDER)
    )
    return find_out_of_order_changes(arrivals, keys, "landed_at", "line_id").select(
        "line_id",
        *keys,
        col(LSN).alias("line_lsn"),
        col("leader")[LSN].alias("leader_lsn"),
        ((col("leader")[OPERATION] == DELETE) & is_live()).alias("would_revive"),
    )


def replication_lag(
    spark: SparkSession, data_dir: str, slow_seconds: int = 7200
) -> DataFrame:
    """Compute the exact median, p95 and maximum lag from commit to first arrival, per commit day."""
    chain = ChainDataset(spark, data_dir)
    changes = get_valid_changes(parse_lines(chain.export_lines(), DINING_TABLES))
    first_arrivals = changes.groupBy(*LOG_ORDER).agg(
        F.min("landed_at").alias("landed_at")
    )
    lags = ScratchStore(spark).save(
        with_commit_time(first_arrivals, chain.commits("pos"), "inner")
        .groupBy(
            COMMIT_DAY, microseconds_between(COMMIT_TIME, "landed_at").alias("lag")
        )
        .count()
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    slow_count = when(
        col("lag") > slow_seconds * _MICROSECONDS_PER_SECOND, col("count")
    ).otherwise(0)
    counts = lags.groupBy(COMMIT_DAY).agg(
        F.sum("count").alias("change_count"), F.sum(slow_count).alias("slow_count")
    )
    return counts.join(
        exact_quantiles(lags, [COMMIT_DAY], "lag", percentiles), COMMIT_DAY
    ).select(
        COMMIT_DAY,
        "change_count",
        *((col(name) / _MICROSECONDS_PER_SECOND).alias(name) for name in percentiles),
        "slow_count",
    )
