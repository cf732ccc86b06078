"""Sessionization: group consecutive events that are no further apart than an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.times import period_start


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Pre-aggregate events into at most one partial session per key and tumbling window of `gap_minutes`.

    Events in the same window always belong to the same session. After this step, a key's row count is bounded by
    its time range, regardless of how many events it has.
    """
    return (
        events.groupBy(
            *quote_all(keys), period_start(time_col, gap_minutes).alias("__period")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("change_count"),
        )
        .drop("__period")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge sessions and partial sessions that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy(*quote_all(keys)).orderBy("session_start")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "__opens",
            col("session_start") > prev_end + make_dt_interval(mins=lit(gap_minutes)),
        )
        .withColumn("__session", count_if("__opens").over(window))
        .groupBy(*quote_all(keys), "__session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("change_count").alias("change_count"),
        )
        .drop("__session")
    )
