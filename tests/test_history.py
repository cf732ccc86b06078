"""Example-based tests for operators that process each key's change history."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mirrorlog.functions.positions import format_position as at
from mirrorlog.operators.feeds import (
    build_change_events,
    compute_net_changes,
    build_compensating_changes,
)
from mirrorlog.operators.history import (
    build_daily_snapshots,
    find_matching_periods,
    build_value_periods,
)
from mirrorlog.operators.integrity import (
    find_image_violations,
    find_sequence_violations,
)
from mirrorlog.operators.temporal_join import as_of_join, overlap_join
from mirrorlog.session import create_small_df
from tests.building import day, feed, replay_changes
from tests.comparing import assert_rows


def test_insert_then_delete_produces_no_net_change(spark):
    changes = [
        (1, 1, 2, 1, "a"),
        (2, 1, 1, 1, "a"),
        (1, 2, 1, 2, "a"),
        (2, 2, 2, 2, "b"),
        (2, 2, 2, 2, "b"),
    ]
    assert_rows(
        compute_net_changes(feed(spark, changes), ["id"]), [(2, "b", 4, at(2), 2)]
    )


def test_delete_and_insert_with_same_seqval_become_one_update(spark):
    changes = [
        (1, 1, 1, 1, "a"),
        (1, 1, 2, 1, "b"),
        (2, 1, 3, 1, "b"),
        (3, 1, 1, 1, None),
    ]
    events_df = build_change_events(feed(spark, changes), ["id"])
    assert_rows(
        events_df.selectExpr("event_type", "before.id", "before.v", "after.v"),
        [("update", 1, "a", "b"), ("update", 1, "b", None), ("delete", 1, None, None)],
    )


def test_compensating_changes_restore_previous_state(spark):
    prior_changes = [(1, key, 2, key, "good") for key in (1, 2, 3)]
    bad_changes = [
        (2, 1, 4, 1, "bad"),
        (2, 2, 1, 2, "good"),
        (2, 3, 2, 4, "bad"),
        (2, 4, 2, 5, "x"),
        (2, 5, 1, 5, "x"),
    ]
    compensating_rows = build_compensating_changes(
        feed(spark, prior_changes), feed(spark, bad_changes), feed(spark, []), ["id"]
    ).collect()
    assert len(compensating_rows) == 3
    restored_rows = replay_changes(
        prior_changes
        + bad_changes
        + [(3, row.id, row.cdc_operation, row.id, row.v) for row in compensating_rows]
    )
    assert sorted(restored_rows) == replay_changes(prior_changes)


def test_value_period_spans_same_value_updates_but_ends_on_delete(spark):
    changes = [
        (1, 1, 2, 1, None),
        (2, 1, 4, 1, None),
        (3, 1, 4, 1, "a"),
        (4, 1, 1, 1, "a"),
        (5, 1, 2, 1, "a"),
    ]
    assert_rows(
        build_value_periods(feed(spark, changes), ["id"], "v"),
        [
            (1, 1, None, at(1), at(3)),
            (1, 2, "a", at(3), at(4)),
            (1, 3, "a", at(5), None),
        ],
    )


def test_consecutive_matches_form_one_period_across_slices(either):
    changes = [(lsn, 1, 4, 1, None if lsn == 201 else "out") for lsn in range(1, 204)]
    assert_rows(
        find_matching_periods(feed(either, changes), ["id"], col("v") == "out"),
        [(1, 1, at(1), at(201), 200), (1, 2, at(202), None, 2)],
    )


def test_daily_snapshots_use_log_order_when_commit_times_are_out_of_order(spark):
    changes = [
        (1, 1, 2, 1, "first"),
        (2, 1, 4, 1, "committed late"),
        (3, 1, 4, 1, "last"),
        (4, 1, 1, 1, "last"),
    ]
    commit_times = [(at(1), day(1)), (at(2), day(4)), (at(3), day(3)), (at(4), day(5))]
    commits_df = create_small_df(
        spark, commit_times, "cdc_start_lsn string, commit_time timestamp_ntz"
    )
    snapshots_df = build_daily_snapshots(
        feed(spark, changes), commits_df, ["id"], date(2024, 2, 2), date(2024, 2, 9)
    )
    assert_rows(
        snapshots_df.select(F.day("closing_day"), "v"),
        [(2, "first"), (3, "last"), (4, "last")],
    )


def test_as_of_join_includes_same_transaction_and_excludes_later_changes(spark):
    prices = [(2, 9, 2, 1, "a"), (4, 1, 1, 1, "a"), (1, 1, 2, None, "no key")]
    probe_df = feed(
        spark,
        [(lsn, 1, 2, 1, lsn) for lsn in (1, 2, 3, 4)] + [(5, 1, 2, None, 5)],
        "id bigint, n int",
    )
    joined_df = as_of_join(probe_df, feed(spark, prices), ["id"], "price")
    assert_rows(
        joined_df.select("n", "price.v"),
        [(1, None), (2, "a"), (3, "a"), (4, None), (5, None)],
    )


def test_overlap_join_matches_parent_versions_within_child_validity_period(either):
    parent_changes = [
        (lsn, 1, 1 if lsn == 50 else 4, 1, str(lsn)) for lsn in range(10, 100)
    ]
    child_changes = [(5, 1, 2, 7, 1), (20, 1, 2, 8, 1), (22, 1, 4, 8, None)]
    joined_df = overlap_join(
        feed(either, child_changes, "child int, id bigint"),
        ["child"],
        feed(either, parent_changes),
        ["id"],
    )
    expected_pairs = [(7, lsn) for lsn in range(10, 100) if lsn != 50] + [
        (8, 20),
        (8, 21),
    ]
    assert_rows(
        joined_df,
        [
            (child, 1, str(lsn), at(lsn), at(lsn + 1) if lsn < 99 else None)
            for child, lsn in expected_pairs
        ],
    )


def test_missing_changes_are_reported_as_sequence_violations(spark):
    changes = [
        (lsn, 1, operation, 1, "a")
        for lsn, operation in enumerate([4, 2, 1, 1, 2, 4], 1)
    ]
    assert_rows(
        find_sequence_violations(feed(spark, changes * 2), ["id"]).select(
            "fault", "previous_lsn"
        ),
        [
            ("update_of_absent", None),
            ("insert_of_live", at(1)),
            ("delete_of_absent", at(3)),
        ],
    )


def test_missing_changes_are_reported_as_image_violations(spark):
    changes = [
        (1, 1, 3, 1, "a"),
        (2, 1, 4, 1, None),
        (3, 1, 3, 1, None),
        (3, 1, 4, 1, "b"),
        (4, 1, 1, 1, "c"),
    ]
    assert_rows(
        find_image_violations(feed(spark, changes), ["id"]).select(
            "cdc_start_lsn", "fault"
        ),
        [
            (at(1), "no_after_image"),
            (at(1), "no_earlier_image"),
            (at(2), "no_before_image"),
            (at(4), "image_differs"),
        ],
    )
