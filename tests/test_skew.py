"""Test that skew handling changes the partitioning of hot keys without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from mirrorlog.functions.positions import WHOLE_LOG
from mirrorlog.operators.commits import with_commit_time_skew_aware
from mirrorlog.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    salted_join,
    with_group_aggregate,
    deduplicate_if_skewed,
)
from mirrorlog.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    max_before,
    sum_before,
)
from mirrorlog.session import TASK_ROWS, create_small_df
from tests.building import InMemorySource, day, feed
from tests.comparing import assert_rows

NUMERIC_PAYLOAD_SCHEMA = "id bigint, n bigint"


def skewed_changes(seed: int) -> list[tuple]:
    """Generate changes with two hot keys (1 and null) and values sparse enough that some slices are all null."""
    rng = random.Random(seed)
    values = [*range(9), *[None] * 180]
    return [
        (
            index // 3,
            index % 3,
            4,
            rng.choice([1, None, rng.randrange(99)]),
            rng.choice(values),
        )
        for index in range(900)
    ]


@pytest.mark.parametrize("copies", [1, 400], ids=["a few copies", "a crowd of copies"])
def test_timeline_aggregates_match_sequential_reference(either, copies):
    changes = skewed_changes(seed=copies)
    df = feed(
        either, changes + changes[:50] + changes[-1:] * copies, NUMERIC_PAYLOAD_SCHEMA
    )
    timeline = Timeline(["id"], like=df)
    value = col("n")
    annotated_df = timeline.annotate(
        timeline.collapse(df), last=last_before(value), next=first_after(value)
    )
    annotated_df = timeline.annotate(
        annotated_df, total=sum_before(value), greatest=max_before(value)
    )

    expected = []
    for index, (*_, key, number) in enumerate(changes):
        before = [
            n
            for *_, other_key, n in changes[:index]
            if other_key == key and n is not None
        ]
        after = [
            n
            for *_, other_key, n in changes[index + 1 :]
            if other_key == key and n is not None
        ]
        nearest = (before[-1] if before else None, after[0] if after else None)
        expected.append((key, number, *nearest, sum(before), max(before, default=None)))
    assert_rows(
        annotated_df.select("id", "n", "last", "next", "total", "greatest"), expected
    )


def test_hot_key_is_sliced_within_single_transaction(strained):
    df = feed(
        strained,
        [(7, seqval, 4, 1, seqval) for seqval in range(3000)],
        NUMERIC_PAYLOAD_SCHEMA,
    )
    annotated_df = Timeline(["id"], like=df).annotate(df, last=last_before(col("n")))
    sizes = [row["count"] for row in annotated_df.groupBy("__slice").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 3000 / 8


def test_commit_time_join_spreads_large_transaction_across_partitions(strained):
    session = strained.newSession()
    for name, value in {
        **strained.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        if session.conf.isModifiable(name) or name.startswith("spark.mirrorlog"):
            session.conf.set(name, value)
    source = InMemorySource(session)
    source.commit(*((7, seqval, 4, seqval, "a") for seqval in range(3000)))
    joined_df = with_commit_time_skew_aware(
        feed(session, source.log), source.commits(WHOLE_LOG)
    ).filter(col("commit_time") == day(7).isoformat())
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 3000 / 3


def test_only_frequent_keys_are_detected_as_hot(strained):
    df = create_small_df(
        strained, [(1,)] * 100 + [(key,) for key in range(2, 200)], "id bigint"
    )
    hot_keys = HotKeys.find(df, ["id"])
    assert_rows(df.filter(hot_keys.matches(["id"])).distinct(), [(1,)])
    assert not HotKeys.find(df.filter("id > 1"), ["id"])


def test_repartitions_by_key_only_when_not_skewed(strained):
    even_df, skewed_df = (
        create_small_df(strained, [(n % k,) for n in range(200)], "id bigint")
        for k in (100, 2)
    )
    assert repartition_unless_skewed(skewed_df, ["id"]) is skewed_df
    repartitioned_df = repartition_unless_skewed(even_df, ["id"]).select(
        "id", spark_partition_id()
    )
    assert (
        repartitioned_df.count() == 200 and repartitioned_df.distinct().count() == 100
    )


def test_partition_size_stays_bounded_as_row_count_grows(cramped):
    rows_per_task = TASK_ROWS.get(cramped)
    for scale_factor in (2, 10):
        row_count = (
            scale_factor * rows_per_task * cramped.sparkContext.defaultParallelism
        )
        repartitioned_df = repartition_unless_skewed(cramped.range(row_count), ["id"])
        sizes = [
            row["count"]
            for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == row_count and max(sizes) < 2 * rows_per_task


def test_deduplicates_early_only_when_duplicates_cause_skew(strained):
    changes = skewed_changes(seed=0)
    assert deduplicate_if_skewed(
        feed(strained, changes * 2, NUMERIC_PAYLOAD_SCHEMA)
    ).count() == 2 * len(changes)
    assert deduplicate_if_skewed(
        feed(strained, changes + changes[:1] * 400, NUMERIC_PAYLOAD_SCHEMA)
    ).count() == len(changes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    skewed_df = feed(strained, skewed_changes(seed=0), NUMERIC_PAYLOAD_SCHEMA)
    lookup_df = create_small_df(
        strained,
        [(key, str(key)) for key in [None, *range(50)]],
        "id bigint, name string",
    )
    joined_df = salted_join(
        skewed_df, lookup_df, ["id"], HotKeys.find(skewed_df, ["id"]), how
    )
    assert_rows(joined_df, skewed_df.join(lookup_df, "id", how).collect())


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], HotKeys(), "full")


def test_group_aggregate_is_added_to_every_row(either):
    df = create_small_df(
        either, [(1, n) for n in range(40)] + [(2, 5)], NUMERIC_PAYLOAD_SCHEMA
    )
    totals_df = with_group_aggregate(
        df, ["id"], "total", F.sum("n"), HotKeys.find(df, ["id"])
    )
    assert_rows(totals_df, [(1, n, 780) for n in range(40)] + [(2, 5, 5)])
