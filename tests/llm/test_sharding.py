import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, octet_length

from mirrorlog.llm import sharding
from mirrorlog.llm.sharding import assign_shards, write_shards
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)

NUM_SHARDS = 6


def shard_rows(spark, rows, partitions=4, ranges_per_shard=16):
    df = create_small_df(spark, rows, "doc_id long, key string, size long").repartition(
        partitions
    )
    return assign_shards(df, NUM_SHARDS, col("key"), col("size"), ranges_per_shard)


def skewed_rows() -> list[tuple]:
    """Return rows with many small groups, a hot key on every third row, and one heavily duplicated row."""
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            "hot" if doc_id % 3 == 0 else f"{rng.randrange(999):x}é",
            rng.choice([1, 5, 60]),
        )
        for doc_id in range(6000)
    ]
    return rows + [(7, "repeated", 30)] * 1500


def test_shards_are_balanced_sorted_and_contiguous_and_split_only_hot_keys(either):
    rows = skewed_rows()
    sharded_rows = sorted(
        shard_rows(either, rows).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert [row[:3] for row in sharded_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    mean_size = sum(row.size for row in sharded_rows) / NUM_SHARDS
    shards_by_key = defaultdict(set)
    for shard in range(NUM_SHARDS):
        rows_in_shard = [row for row in sharded_rows if row.shard == shard]
        assert [row.slot for row in rows_in_shard] == list(range(len(rows_in_shard)))
        assert (
            abs(sum(row.size for row in rows_in_shard) - mean_size)
            <= mean_size * 2 / 16
        )
        for row in rows_in_shard:
            shards_by_key[row.key].add(shard)
    assert {key for key, shards in shards_by_key.items() if len(shards) > 1} == {
        "hot",
        "repeated",
    }


def test_splits_all_oversized_ranges(spark, monkeypatch):
    range_sizes = []
    original_with_offsets = sharding._with_offsets

    def spy_with_offsets(df, splitters, totals):
        range_sizes.extend(row.bytes for row in totals.values())
        return original_with_offsets(df, splitters, totals)

    monkeypatch.setattr(sharding, "_with_offsets", spy_with_offsets)
    shard_rows(spark, skewed_rows())
    assert max(range_sizes) <= 2 * sum(range_sizes) / (NUM_SHARDS * 16)


def test_splits_hot_keys_and_undersampled_ranges_in_few_passes(spark, monkeypatch):
    calls = []
    original_quantiles = sharding._quantiles
    monkeypatch.setattr(
        sharding,
        "_quantiles",
        lambda *args, **kwargs: calls.append(1) or original_quantiles(*args, **kwargs),
    )
    small_rows = [(doc_id, f"{doc_id:05d}", 1) for doc_id in range(20_000)]
    shard_rows(
        spark,
        small_rows
        + [(doc_id, f"{doc_id % 20 * 1000:05d}", 20) for doc_id in range(1000)],
        ranges_per_shard=128,
    )
    assert len(calls) <= 6


def test_result_is_independent_of_input_order_and_partitioning(spark):
    assert_rows(
        shard_rows(spark, skewed_rows()[::-1], partitions=7),
        shard_rows(spark, skewed_rows()).collect(),
    )


def test_equal_sized_records_are_distributed_evenly(spark):
    sharded_df = shard_rows(
        spark, [(doc_id, f"{doc_id:02d}", 10) for doc_id in range(12)]
    )
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        [(doc_id, *divmod(doc_id, 2)) for doc_id in range(12)],
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS),
        "Shard",
        "slot",
        "place",
        "bytes",
        "assigned",
    )
    sharded_df = assign_shards(docs_df, 3, md5("text"), octet_length("text"))
    assert_rows(sharded_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_columns_preserved(sharded_df)
    write_shards(sharded_df, f"{tmp_path}/out")
    for shard_dir in tmp_path.glob("out/shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert spark.read.parquet(f"{tmp_path}/out").filter(
        "shard BETWEEN 0 AND 2"
    ).count() == len(EDGE_CASE_ROWS)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_rows(spark, []).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_corpus(spark, []), 0, col("text"), lit(1))
