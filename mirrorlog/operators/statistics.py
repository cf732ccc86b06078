"""Quantiles, distinct counts and frequent values, with memory usage independent of group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    unix_date,
)

from mirrorlog.functions.columns import quote, quote_all

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# Keeps the error in a frequent value's count below 0.1% of the total row count.
_MAX_TRACKED_ITEMS = 4096


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 20,
) -> DataFrame:
    """Compute exact `percentiles` of the integer `value_col` per key, one column each, at rank ceil(n * p / 100).

    `histogram` has one row per key and value with its `count`. To avoid a full sort per key, each rank is located
    from counts per bucket of 2^`bucket_bits` values, and only buckets containing a target rank are sorted.
    """
    group_cols = quote_all(keys)
    bucketed = histogram.withColumn(
        "__bucket", shiftright(quote(value_col), bucket_bits)
    )
    ranks = {
        name: f"(__total * {percentile} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    key_window = Window.partitionBy(*group_cols)
    target_buckets = (
        bucketed.groupBy(*group_cols, "__bucket")
        .agg(F.sum("count").alias("__size"))
        .withColumns(
            {
                "__below": F.sum("__size").over(key_window.orderBy("__bucket"))
                - col("__size"),
                "__total": F.sum("__size").over(key_window),
            }
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN __below + 1 AND __below + __size"
                for rank in ranks.values()
            )
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "__bucket").orderBy(
        quote(value_col)
    )
    return (
        bucketed.join(target_buckets, [*keys, "__bucket"])
        .withColumn("__reached", col("__below") + F.sum("count").over(bucket_window))
        .groupBy(*group_cols)
        .agg(
            *(
                expr(
                    f"min({quote(value_col)}) FILTER (WHERE __reached >= {rank})"
                ).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return expr(
        f"hll_sketch_agg(nvl2({quote(column)}, xxhash64({quote(column)}), NULL), {_SKETCH_BITS})"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(quote(name))).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def trailing_distinct_counts(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, days: int
) -> DataFrame:
    """Estimate daily (`on_day`) and rolling (`trailing`) distinct counts for each key and date in the input.

    The input is read once. The rolling count merges the daily sketches over a window of `days` days.
    """
    daily_sketches = df.groupBy(*quote_all(keys), date_col).agg(
        distinct_sketch(value_col).alias("sketch")
    )
    trailing_window = (
        Window.partitionBy(*quote_all(keys))
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        *quote_all(keys),
        date_col,
        hll_sketch_estimate("sketch").alias("on_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "trailing"
        ),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values of `columns`, as strings, whose estimated fraction of rows is at least `min_support`.

    Builds a fixed-size frequent-items sketch per column in a single pass, so raw values are never shuffled.
    """
    top_k = int(1 / min_support) + 1
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k(string({quote(name)}), {top_k}, {max(_MAX_TRACKED_ITEMS, 30 * top_k)}) AS top"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(count("*").alias("total"), array(*sketches).alias("sketches"))
        .select("total", inline("sketches"))
        .select("total", "column_name", inline("top"))
        .filter(isnotnull("item") & (col("count") >= col("total") * min_support))
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )
