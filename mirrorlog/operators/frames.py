"""Helpers for combining, filtering and splitting DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from mirrorlog.functions.columns import (
    has_null,
    null_safe_join_condition,
    quote,
    quote_all,
)

# Types that round-trip through a string cast without loss.
_LOSSLESS_STRING_TYPES = (
    IntegralType | DecimalType | StringType | DateType | TimestampNTZType
)
# Enough ranges to skip the gaps between clusters of values, but few enough to evaluate on every row.
_NUM_FILTER_RANGES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames with the same columns, prepending `label_column` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def filter_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down into the scan."""
    return rows.filter(~has_null(columns))


def match_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is present in `other` (or absent, with 'left_anti'), using a null-safe join."""
    other_keys = other.select(*quote_all(keys)).distinct().alias("wanted")
    return rows.alias("offered").join(
        other_keys, null_safe_join_condition("offered", "wanted", keys), how
    )


def build_range_filter(
    rows: DataFrame,
    column: str,
    range_predicate: Callable[[Column, Column], Column] | None = None,
) -> Column:
    """Build a filter that matches every value of `column` in `rows` and enables Parquet row group pruning.

    The filter combines a few ranges, each covering a similar number of distinct values. If given,
    `range_predicate(lower, upper)` replaces the default `between` check.
    """
    value = col(quote(column))
    data_type = rows.select(quote(column)).schema[0].dataType
    if not isinstance(data_type, _LOSSLESS_STRING_TYPES):
        return lit(True)
    partitions = (
        rows.select(value)
        .distinct()
        .repartitionByRange(_NUM_FILTER_RANGES, value)
        .groupBy(spark_partition_id())
    )
    bounds = [
        agg_func(value).cast("string").cast("binary") for agg_func in (F.min, F.max)
    ]
    predicates = []
    for _, lower, upper, any_null in partitions.agg(
        *bounds, bool_or(value.isNull())
    ).collect():
        if lower is not None:
            literals = (
                lit(bound).cast("string").cast(data_type) for bound in (lower, upper)
            )
            predicates.append((range_predicate or value.between)(*literals))
        if any_null:
            predicates.append(value.isNull())
    return reduce(or_, predicates, lit(False))


def compute_balanced_boundaries(
    rows: DataFrame, column: str, num_splits: int
) -> list[int]:
    """Return sorted boundaries on an integer `column` that divide `rows` into up to `num_splits` similar-sized ranges."""
    quantiles = rows.approxQuantile(
        quote(column), [i / num_splits for i in range(1, num_splits)], 0.1 / num_splits
    )
    return sorted({int(value) for value in quantiles})


def split_by_boundaries(
    rows: DataFrame, column: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split `rows` into disjoint ranges of `column` that cover every row and can be scanned independently."""
    if not boundaries:
        return [rows]
    value = col(quote(column))
    inner_ranges = [
        (value > lower) & (value <= upper) for lower, upper in pairwise(boundaries)
    ]
    return [
        rows.filter(predicate)
        for predicate in [
            value.isNull() | (value <= boundaries[0]),
            *inner_ranges,
            value > boundaries[-1],
        ]
    ]
