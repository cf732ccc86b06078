"""Compare two snapshots of a table, each with one row per key. Comparisons are null-safe, and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, isnull, struct, when

from mirrorlog.functions.columns import null_safe_join_condition, quote, quote_all
from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    DELETE,
    INSERT,
    OPERATION,
    payload_columns,
)


def _join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on `keys`, returning the payload structs `old` and `new`, null where a side lacks the key."""
    columns = [
        *quote_all(keys),
        struct(*quote_all(payload_columns(new))).alias("__row"),
    ]
    left = old.select(*columns).alias("l")
    right = new.select(*columns).alias("r")
    return left.join(
        right, null_safe_join_condition("l", "r", keys), "full"
    ).selectExpr("l.__row AS old", "r.__row AS new")


def diff_feed(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change feed that turns `old` into `new`. Updates list their `changed_columns` in schema order."""
    changed_cols = [
        when(expr(f"NOT old.{quote(name)} <=> new.{quote(name)}"), name)
        for name in payload_columns(new)
    ]
    operation = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(AFTER_UPDATE)
    )
    return (
        _join_old_and_new(old, new, keys)
        .filter("NOT old <=> new")
        .withColumn("image", coalesce("new", "old"))
        .select(
            "image.*",
            operation.cast("long").alias(OPERATION),
            when(operation == AFTER_UPDATE, concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


def reconcile(
    replica: DataFrame, source: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Count the equal, different, missing and extra rows in `replica` relative to `source`, per value of `by`.

    The grouping value comes from the source row, or from the replica row if the source lacks the key.
    """
    return (
        _join_old_and_new(replica, source, keys)
        .groupBy(coalesce("new", "old")[by].alias(by))
        .agg(
            expr("count_if(old = new) AS equal_rows"),
            expr("count_if(old != new) AS different_rows"),
            expr("count_if(old IS NULL) AS missing_rows"),
            expr("count_if(new IS NULL) AS extra_rows"),
        )
    )
