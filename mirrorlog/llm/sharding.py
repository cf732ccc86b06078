"""Cut records into shards of nearly equal size along a key, by sampled splitters. Rows meet only built-in functions.

Quantiles of a size-weighted key sample divide the keys into many small ranges. The ranges are measured, and overfull
ones are sampled and divided again. Each range is then sorted by one task, which knows from the measurements how many
bytes lie before it. So sampling decides how the work is divided, while the borders of the shards are exact.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from mirrorlog.llm.corpus import unique_column_name, expand_struct
from mirrorlog.operators.scratch import ScratchStore

_SAMPLES_PER_RANGE = 8
# A range is overfull beyond this many times the intended size.
_MAX_SKEW_FACTOR = 2
_MIN_LONG = -(2**63)

# A record's place in the order: its key, its id, and a number that tells repeated rows apart.
_SortKey = tuple[str, int, int]
_SORT_KEY_FIELDS = {"key": "string", "id": "long", "copy": "long"}


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add `shard`, from 0 to `shards` - 1, and `slot`, which counts from 0 without gaps within each shard.

    Records are ordered by `key` as text and then by `doc_id`. Let the slack be the size of the largest record, or
    2 / `ranges_per_shard` of a shard if that is more. Every shard is within the slack of the mean size. Records
    with equal keys share a shard, unless together they exceed the slack: then they are cut wherever a shard is full.

    A null key counts as empty, a null id comes first, and a size that is null or below 1 counts as 1. Repeated rows
    each get a slot. Shards may stay empty if there are few records. The result does not depend on partitioning.
    Each pass takes about eight keys and one row of totals per range out of the cluster, whatever the input's size.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("there must be at least one shard, and one range in each")
    place = struct(
        coalesce(key.cast("string"), lit("")).alias("key"),
        coalesce(col("doc_id").cast("long"), lit(_MIN_LONG)).alias("id"),
        monotonically_increasing_id().alias("copy"),
    )
    weight = greatest(size.cast("long"), lit(1))
    # Once written, the numbers of repeated rows stay the same when a task is run again.
    saved = ScratchStore(records.sparkSession).save(
        records.select(
            place.alias("place"), weight.alias("bytes"), struct("*").alias("record")
        )
    )
    total, largest = (
        figure or 1 for figure in saved.agg(F.sum("bytes"), F.max("bytes")).first()
    )
    range_bytes = max(total / (shards * ranges_per_shard), largest / _MAX_SKEW_FACTOR)
    splitters, measured = _compute_balanced_splitters(saved, range_bytes)

    placed = _with_offsets(saved, splitters, measured).withColumn(
        "shard",
        expr(f"int(CAST(twice_middle AS DECIMAL(20)) * {shards} DIV {2 * total})"),
    )
    counts = dict(placed.groupBy("shard").count().collect())
    rows_before = _array_literal(
        [0, *accumulate(counts.get(shard, 0) for shard in range(shards))], "long"
    )
    name = unique_column_name(records, "assigned")
    assigned = struct(
        "shard", (col("rank") - rows_before[col("shard")]).alias("slot")
    ).alias(name)
    columns = {field: col(name)[field] for field in ("shard", "slot")}
    return placed.select("record.*", assigned).withColumns(columns).drop(name)


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new `folder` with one subfolder per shard, whose files in name order hold the records in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _compute_balanced_splitters(
    saved: DataFrame, range_bytes: float
) -> tuple[list[_SortKey], dict[int, Row]]:
    """Splitters under which no range is overfull, and the totals of each range that has records."""
    splitters = sorted(
        {
            _min_sort_key(key)
            for key, _, _ in _quantiles(_assign_range(saved, []), range_bytes, seed=0)[
                0
            ]
        }
    )
    while True:
        ranged = _assign_range(saved, splitters)
        totals = ranged.groupBy("range").agg(
            F.sum("bytes").alias("bytes"),
            count("*").alias("rows"),
            F.min("place.key").alias("first_key"),
            F.max("place").alias("last"),
        )
        measured = {row.range: row for row in totals.collect()}
        overfull = [
            number
            for number, row in measured.items()
            if row.bytes > _MAX_SKEW_FACTOR * range_bytes
        ]
        if not overfull:
            return splitters, measured
        # The last sample underrated these ranges, so a different one is drawn.
        quantiles = _quantiles(
            ranged.filter(col("range").isin(overfull)), range_bytes, seed=len(splitters)
        )
        added = set()
        for number in overfull:
            # Cutting off the range's end as well makes progress even if the sample was unlucky.
            places = [*quantiles[number], tuple(measured[number].last)]
            if measured[number].first_key == measured[number].last.key:
                added.update(places)
            else:
                # Any of these keys may be what fills the range, so each gets one to itself.
                added.update(
                    _min_sort_key(border)
                    for key, _, _ in places
                    for border in (key, key + "\0")
                )
        splitters = sorted({*splitters, *added})


def _quantiles(
    ranged: DataFrame, range_bytes: float, seed: int
) -> dict[int, list[_SortKey]]:
    """For each range, places about `range_bytes` apart. A record is sampled with a chance in proportion to its size."""
    sample_bytes = range_bytes / _SAMPLES_PER_RANGE
    uniform = shiftrightunsigned(xxhash64("place", lit(seed)), 11) / 2**53
    sample = ranged.filter(uniform * sample_bytes < col("bytes")).select(
        "range", "place", "bytes"
    )
    quantiles = defaultdict(list)
    filled = defaultdict(float)
    for number, place, size in sorted(sample.collect()):
        stands_for = max(size, sample_bytes)
        if filled[number] + stands_for > range_bytes:
            quantiles[number].append(tuple(place))
            filled[number] = 0.0
        filled[number] += stands_for
    return quantiles


def _min_sort_key(key: str) -> _SortKey:
    return key, _MIN_LONG, _MIN_LONG


def _assign_range(saved: DataFrame, splitters: Sequence[_SortKey]) -> DataFrame:
    """Add `range`, the number of splitters at or before each place, by binary search."""
    fields = ", ".join(f"{name}: {kind}" for name, kind in _SORT_KEY_FIELDS.items())
    borders = _array_literal(
        [dict(zip(_SORT_KEY_FIELDS, place, strict=True)) for place in splitters],
        f"struct<{fields}>",
    )

    def advanced(passed: Column, step: Column) -> Column:
        return when(
            get(borders, passed + step - 1) <= col("place"), passed + step
        ).otherwise(passed)

    steps = _array_literal(
        [1 << power for power in reversed(range(len(splitters).bit_length()))], "int"
    )
    return expand_struct(
        saved, struct(aggregate(steps, lit(0), advanced).alias("range"))
    )


def _with_offsets(
    saved: DataFrame, splitters: Sequence[_SortKey], measured: dict[int, Row]
) -> DataFrame:
    """Add each record's `rank` from 0, and `twice_middle`: twice the byte offset of the middle of it or its key."""

    def before_range(figure: str) -> Column:
        figures = (
            measured[number][figure] if number in measured else 0
            for number in range(len(splitters))
        )
        return _array_literal([0, *accumulate(figures)], "long")[col("range")]

    in_range = Window.partitionBy("range").orderBy("key", "id", "copy")
    by_key = Window.partitionBy("range").orderBy("key")
    upto_record = F.sum("bytes").over(
        in_range.rowsBetween(Window.unboundedPreceding, 0)
    )
    of_record = 2 * upto_record - col("bytes")
    of_key = 2 * F.sum("bytes").over(by_key) - F.sum("bytes").over(
        by_key.rangeBetween(0, 0)
    )
    is_cut = col("key").isin(
        sorted({key for key, _, copy in splitters if copy != _MIN_LONG})
    )
    return (
        _assign_range(saved, splitters)
        .select("range", "place.*", "bytes", "record")
        .select(
            "record",
            (before_range("rows") + row_number().over(in_range) - 1).alias("rank"),
            (
                2 * before_range("bytes") + when(is_cut, of_record).otherwise(of_key)
            ).alias("twice_middle"),
        )
    )


def _array_literal(values: list, element_type: str) -> Column:
    """An array literal that takes one call to build, however long it is."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
