"""Tests for derived tables and backfills under repeated, skipped and interrupted runs."""

from dataclasses import replace

import pytest

from mirrorlog import TableSpec, TableSync, Warehouse
from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.positions import format_position
from mirrorlog.operators.normalise import with_sync_time
from mirrorlog.plans.backfill import backfill
from mirrorlog.plans.derived import (
    JoinSide,
    IncrementalJoin,
    IncrementalAggregate,
    VersionHistory,
)
from mirrorlog.session import create_small_df
from mirrorlog.sinks.replica import LsnGuardedReplica, replica_table
from mirrorlog.sinks.table import Table
from tests.building import (
    PAYLOAD_SCHEMA,
    InMemorySource,
    SimulatedCrash,
    crash,
    day,
    feed,
)
from tests.comparing import assert_rows

SPEC = TableSpec("db", "dbo.T", "data", "T", "id", staged=False)


def test_history_continues_numbering_after_deletes_without_rewriting_closed_versions(
    strained, tmp_path
):
    source = InMemorySource(strained)
    history = VersionHistory(strained, str(tmp_path), source, "dbo.T", ["id"])
    source.commit((1, 1, 2, 1, "a"), (2, 1, 4, 1, "b"), (3, 1, 1, 1, "b"))
    history.run()
    closed_files = {
        name for name in history.table.version().file_sizes if "is_latest=false" in name
    }
    source.commit((4, 1, 2, 1, "c"))
    history.run()
    history.run()
    assert_rows(
        history.read().select(
            "v", "version_no", "valid_from", "valid_to", "is_current"
        ),
        [
            ("a", 1, day(1), day(2), False),
            ("b", 2, day(2), day(3), False),
            ("c", 3, day(4), None, True),
        ],
    )
    assert closed_files and closed_files <= history.table.version().file_sizes.keys()


def test_incremental_aggregate_catches_up_without_double_counting(spark, tmp_path):
    source = InMemorySource(spark, [(1, "a"), (2, "a"), (3, None)])
    sync = TableSync(source, Warehouse(spark, str(tmp_path)), SPEC)
    table = Table(spark, f"{tmp_path}/summary")
    aggregate = IncrementalAggregate(
        table, sync.replica.table, ["v"], "n", lambda df: df.selectExpr("v", "1L AS n")
    )
    sync.run()
    assert_rows(aggregate.refresh(), [("a", 2), (None, 1)])
    for change in [(1, 1, 4, 3, "b"), (2, 1, 2, 4, "b")]:
        source.commit(change)
        sync.run()
    sync.replica.table.compact(["id"])
    assert_rows(aggregate.refresh(), [("b", 2), (None, 0)])
    assert_rows(aggregate.refresh(), [])
    assert_rows(aggregate.table.read(), [("a", 2), ("b", 2)])


def test_incremental_aggregate_processes_only_changed_keys(spark, tmp_path):
    source = InMemorySource(spark, [(key, "a") for key in range(100)])
    row_counts = []
    sync = TableSync(source, Warehouse(spark, str(tmp_path)), SPEC)

    def compute_contributions(df):
        row_counts.append(df.count())
        return df.selectExpr("v", "1L AS n")

    aggregate = IncrementalAggregate(
        Table(spark, f"{tmp_path}/summary"),
        sync.replica.table,
        ["v"],
        "n",
        compute_contributions,
    )
    sync.run()
    aggregate.refresh()
    source.commit((1, 1, 4, 3, "b"), (1, 2, 1, 97, "a"))
    sync.run()
    assert_rows(
        aggregate.refresh(feed(spark, source.log).select("id")), [("a", 98), ("b", 1)]
    )
    assert row_counts == [0, 100, 2, 1]


def test_incremental_join_updates_atomically_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = InMemorySource(
        spark, [(1, 10), (2, 10), (3, None)], "id bigint, bill bigint"
    )
    bills = InMemorySource(spark, [(10, "open"), (20, "open")])
    join = IncrementalJoin(
        Table(spark, f"{tmp_path}/wide"),
        JoinSide(TableSync(lines, warehouse, SPEC), {"id": "line", "bill": "bill"}),
        JoinSide(
            TableSync(bills, warehouse, replace(SPEC, target_table="B")),
            {"id": "bill", "v": "status"},
        ),
    )
    join.run()
    lines.commit((5, 1, 4, 2, 20))
    bills.commit((5, 2, 4, 10, "paid"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(join.table, "merge", crash)
        join.run()
    assert_rows(join.read(), [(1, 10, "open"), (2, 10, "open")])
    with pytest.raises(ConfigurationError, match="already past"):
        join.run(format_position(4))
    join.run()
    assert_rows(join.read(), [(1, 10, "paid"), (2, 20, "open")])


def test_backfill_resumes_without_overwriting_newer_changes(spark, tmp_path):
    replica = LsnGuardedReplica(replica_table(spark, str(tmp_path)), "id")
    snapshot_df = create_small_df(
        spark, [(key, "old") for key in [None, *range(8)]], PAYLOAD_SCHEMA
    )
    replica.merge(
        with_sync_time(feed(spark, [(1, 1, 1, 0, "old"), (1, 2, 4, 1, "new")]))
    )
    assert not backfill(replica, snapshot_df, "id", 3, pause_after=1)
    replica.merge(
        with_sync_time(feed(spark, [(2, key, 1, key, "old") for key in range(2, 6)]))
    )
    # The first call fixes the key ranges; later calls reuse them regardless of their arguments.
    assert backfill(replica, snapshot_df, "id", 2)
    assert backfill(replica, snapshot_df, "id", 3)
    assert replica.table.version().number == 5
    replica.forget_deletes()
    assert_rows(
        replica.table.read().select("id", "v"),
        [(1, "new"), (6, "old"), (7, "old"), (None, "old")],
    )
