"""Skew-aware window functions over each key's preceding and following rows.

A window partitioned by key sorts all of a key's rows in one task. This module instead range-partitions a hot key's
rows into slices. Each slice is windowed independently and also aggregated to a one-row summary; a second window
over the few summaries then supplies the values from the preceding and following slices. The result is exact
regardless of the slice boundaries. Without hot keys, a single ordinary window is used.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lead,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from mirrorlog.functions.columns import null_safe_join_condition, quote_all
from mirrorlog.functions.envelope import LOG_ORDER
from mirrorlog.operators.latest import latest_per_key
from mirrorlog.operators.skew import HotKeys, key_hash_sql

_SLICE = "__slice"
_SAMPLES_PER_SLICE = 10
_PRECEDING_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation on `value` over the other rows with the same key, defined by three SQL templates.

    Attributes:
        over_window: The window expression, applied to both input rows and slice summaries.
        per_slice: The aggregate that summarises a slice.
        combined: The expression that merges the results from the row's slice (`inside`) and other slices (`outside`).
    """

    value: Column
    over_window: str
    per_slice: str
    combined: str


def last_before(value: Column) -> WindowMeasure:
    """Build a measure for the previous non-null `value`. Wrap a nullable column in a struct to get a plain lag."""
    return WindowMeasure(
        value,
        over_window="last({value}) IGNORE NULLS " + _PRECEDING_ROWS_FRAME,
        per_slice="max_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)",
        combined="coalesce({inside}, {outside})",
    )


def first_after(value: Column) -> WindowMeasure:
    """Build a measure for the next non-null `value`."""
    return WindowMeasure(
        value,
        over_window="lead({value}) IGNORE NULLS OVER ({window})",
        per_slice="min_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)",
        combined="coalesce({inside}, {outside})",
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum of `value` over all preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        over_window="coalesce(sum({value}) " + _PRECEDING_ROWS_FRAME + ", 0)",
        per_slice="sum({value})",
        combined="{inside} + coalesce({outside}, 0)",
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum `value` over all preceding rows."""
    return WindowMeasure(
        value,
        over_window="max({value}) " + _PRECEDING_ROWS_FRAME,
        per_slice="max({value})",
        combined="greatest({inside}, {outside})",
    )


class Timeline:
    """A window partitioned by `keys` and sorted by `order`. Null keys compare equal; ties are ordered arbitrarily.

    `like` is sampled to detect hot keys and choose slice boundaries. It needs only the key and order columns and
    roughly the same distribution as the rows to annotate, so pass a direct scan of the change feed.

    Results may include a helper column that lets the next call reuse the previous shuffle, so finish by
    selecting the columns you need.
    """

    def __init__(
        self, keys: Sequence[str], like: DataFrame, order: Sequence[str] = LOG_ORDER
    ) -> None:
        self._keys = list(keys)
        self._order_columns = list(order)
        self._order = ", ".join(quote_all(order))
        self._place = f"struct({key_hash_sql(keys)} AS __key, {self._order})"
        self._hot = HotKeys.find(like, keys)
        sample = self._sample_places(like) if self._hot else []
        self._cuts = sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        self._has_hot_place = (
            max(Counter(sample).values(), default=0) > _SAMPLES_PER_SLICE
        )

    @property
    def is_sliced(self) -> bool:
        return bool(self._cuts)

    @property
    def _groups(self) -> list[str]:
        return [*self._keys, _SLICE] if self.is_sliced else self._keys

    def collapse(
        self, changes: DataFrame, tie_breakers: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the latest change by log order, then by `tie_breakers`.

        This normally shares its shuffle and sort with `annotate`. Rows with the same sort key cannot be split across
        slices, so if a sort key is skewed, for example by duplicates, the changes are pre-aggregated before shuffling.
        """
        if self._has_hot_place:
            return latest_per_key(
                changes, [*self._keys, *self._order_columns], tie_breakers
            )
        df = self._with_slice(changes) if self.is_sliced else changes
        order_cols = quote_all(
            dict.fromkeys([*self._order_columns, *LOG_ORDER, *tie_breakers])
        )
        window = Window.partitionBy(*quote_all(self._groups)).orderBy(*order_cols)
        sort_key = expr(f"struct({self._order})")
        is_superseded = lead(sort_key).over(window).eqNullSafe(sort_key)
        return (
            df.withColumn("__superseded", is_superseded)
            .filter("NOT __superseded")
            .drop("__superseded")
        )

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        df = df.withColumns({name: measure.value for name, measure in measures.items()})
        if not self.is_sliced:
            return _apply_window_measures(df, measures, self._keys, self._order)

        group_cols = self._groups
        sliced = df if _SLICE in df.columns else self._with_slice(df)
        sort_key = f"struct({self._order})"
        slice_aggs = [
            expr(measure.per_slice.format(value=name, place=sort_key)).alias(name)
            for name, measure in measures.items()
        ]
        summaries = (
            sliced.filter(self._hot.matches(self._keys))
            .groupBy(*quote_all(group_cols))
            .agg(*slice_aggs)
        )
        # Safe to broadcast: one row per slice of a hot key, at most the number of boundaries plus hot keys.
        outside = broadcast(
            _apply_window_measures(summaries, measures, self._keys, _SLICE)
        ).alias("outside")
        inside = _apply_window_measures(
            sliced, measures, group_cols, self._order
        ).alias("inside")
        input_cols = [
            f"inside.{name}"
            for name in quote_all(n for n in sliced.columns if n not in measures)
        ]
        measure_exprs = [
            measure.combined.format(inside=f"inside.{name}", outside=f"outside.{name}")
            + f" AS {name}"
            for name, measure in measures.items()
        ]
        return inside.join(
            outside, null_safe_join_condition("inside", "outside", group_cols), "left"
        ).selectExpr(*input_cols, *measure_exprs)

    def _sample_places(self, like: DataFrame) -> list[str]:
        """Sample a few hot key rows per target slice and return their sort keys as JSON, in ascending order."""
        target_size = _SAMPLES_PER_SLICE * sum(self._hot.pieces_by_hash.values())
        sample = (
            like.filter(self._hot.matches(self._keys))
            .selectExpr(f"{self._place} AS place")
            .sample(min(1.0, target_size / self._hot.total_rows), seed=0)
            .orderBy("place")
            .select(to_json("place"))
            .take(2 * target_size)
        )
        return [sort_key for (sort_key,) in sample]

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign each hot key row a slice index by binary search over the boundaries, with one projection per level."""
        sliced = df.withColumns(
            {
                "__place": when(self._hot.matches(self._keys), expr(self._place)),
                _SLICE: lit(0),
            }
        )
        pivots_schema = ArrayType(sliced.schema["__place"].dataType)
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = self._cuts[2**level - 1 :: 2 ** (level + 1)]
            pivot = get(from_json(lit(f"[{','.join(pivots)}]"), pivots_schema), _SLICE)
            next_bit = when(col("__place") >= pivot, 1).otherwise(0)
            sliced = sliced.withColumn(_SLICE, col(_SLICE) * 2 + next_bit)
        return sliced.drop("__place")


def _apply_window_measures(
    df: DataFrame,
    measures: dict[str, WindowMeasure],
    partition_cols: Sequence[str],
    order: str,
) -> DataFrame:
    window = f"PARTITION BY {', '.join(quote_all(partition_cols))} ORDER BY {order}"
    return df.withColumns(
        {
            name: expr(measure.over_window.format(value=name, window=window))
            for name, measure in measures.items()
        }
    )
