"""Test streaming sinks with late changes, cross-batch duplicates, empty batches and redelivered batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from mirrorlog import Extract, ParquetSource
from mirrorlog.errors import StaleBatchError
from mirrorlog.functions.positions import format_position
from mirrorlog.jobs.streams.live import stockout_sink
from mirrorlog.sinks.replica import LsnGuardedReplica, replica_table
from mirrorlog.sinks.table import Table
from mirrorlog.streaming.aggregates import SessionSink, TotalsSink
from mirrorlog.streaming.joins import TransactionJoinSink
from mirrorlog.streaming.journal import ChangeArchive, ChangeJournal
from mirrorlog.streaming.replication import HistorySink, ReplicaSink
from mirrorlog.streaming.runner import drain_stream
from tests.building import (
    InMemorySource,
    SimulatedCrash,
    crash,
    day,
    feed,
    make_raw_feed,
)
from tests.comparing import assert_rows


@pytest.fixture
def table(either, tmp_path):
    return lambda name: Table(either, f"{tmp_path}/{name}")


def crash_and_redeliver(sink, batch_df, batch_id: str, last_table: Table) -> None:
    """Simulate a crash before the sink's final commit, retry the batch, then replay it after it succeeds."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(last_table, "merge", crash)
        patch.setattr(last_table, "append", crash)
        sink(batch_df, batch_id)
    sink(batch_df, batch_id)
    sink(batch_df, batch_id)


def test_stream_resumes_after_failure_and_with_new_checkpoint(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    source = ParquetSource(
        spark, "db", f"{tmp_path}/commits", {"dbo.T": Extract(input_dir)}
    )
    sink = ReplicaSink(
        LsnGuardedReplica(replica_table(spark, f"{tmp_path}/replica"), "ID")
    )

    def write_changes(*changes):
        make_raw_feed(spark, changes).coalesce(1).write.mode("append").parquet(
            input_dir
        )

    def crash_after_merge(batch_df, batch_id):
        sink(batch_df, batch_id)
        crash()

    write_changes((5, 1, 2, 1, "a"), (9, 1, 1, 2, "gone"))
    with pytest.raises(StreamingQueryException):
        drain_stream(
            source.stream_changes("dbo.T"), crash_after_merge, f"{tmp_path}/first"
        )
    drain_stream(source.stream_changes("dbo.T"), sink, f"{tmp_path}/first")
    assert sink.replica.table.version().number == 1

    write_changes((5, 2, 4, 1, "same transaction"), (3, 1, 2, 2, "stale"))
    drain_stream(source.stream_changes("dbo.T"), sink, f"{tmp_path}/second")
    assert_rows(sink.replica.read().select("id", "v"), [(1, "same transaction")])


def test_archive_stores_each_change_once(either, tmp_path):
    source = InMemorySource(either)
    source.commit((1, 1, 2, 1, "a"), (2, 1, 4, 1, "b"))
    archive = ChangeArchive(either, str(tmp_path), source.commits)
    archive(feed(either, source.log * 2), "0")
    archive(feed(either, []), "1")
    crash_and_redeliver(
        archive, feed(either, [source.log[0], (3, 1, 1, 1, "b")]), "2", archive.table
    )
    assert_rows(
        archive.table.read().select("cdc_operation", "commit_time"),
        [(2, day(1)), (4, day(2)), (1, None)],
    )


def test_totals_count_each_change_once(either, table):
    sink = TotalsSink(
        table("totals"),
        ChangeJournal(table("journal")),
        ["v"],
        lambda df: df.selectExpr("v", "id"),
    )
    sink(feed(either, [(1, 1, 2, 1, "a"), (2, 1, 2, 10, None)]), "0")
    crash_and_redeliver(
        sink,
        feed(either, [(1, 1, 2, 1, "a"), *[(3, 1, 2, 100, None)] * 2]),
        "1",
        sink.table,
    )
    assert_rows(sink.table.read(), [("a", 1), (None, 110)])


def test_journal_admit_is_idempotent_after_compaction(spark, tmp_path):
    journal = ChangeJournal(Table(spark, str(tmp_path)))
    journal.admit(feed(spark, [(1, 1, 2, 1, "a")]), "0")
    batch_df = feed(spark, [(1, 1, 2, 1, "a"), (2, 1, 4, 1, "b")])
    journal.admit(batch_df, "1")
    assert journal.table.compact(["cdc_start_lsn"])
    assert_rows(journal.admit(batch_df, "1").select("v"), [("b",)])
    assert_rows(journal.admitted_earlier().select("v"), [("a",)])


def test_late_change_merges_sessions_at_exact_gap_boundary(either, table):
    def time_at(minute: float):
        return day(1) + timedelta(minutes=minute)

    def make_batch(*minutes: float):
        return feed(
            either,
            [(int(m) + 1, 1, 2, 1, time_at(m)) for m in minutes],
            "id int, t timestamp_ntz",
        )

    sink = SessionSink(
        table("sessions"), ChangeJournal(table("journal")), ["id"], "t", 30
    )
    sink(make_batch(0, 60, 90.001), "0")
    assert sink.table.read().count() == 3
    crash_and_redeliver(sink, make_batch(30, 60), "1", sink.table)
    assert_rows(
        sink.table.read(),
        [(1, time_at(0), time_at(60), 3), (1, time_at(90.001), time_at(90.001), 1)],
    )


def test_batch_does_not_rewrite_files_of_unaffected_sessions(strained, tmp_path):
    def make_batch(*hours: float):
        changes = [
            (int(hour * 4) + 1, 1, 2, 1, day(1) + timedelta(hours=hour))
            for hour in hours
        ]
        return feed(strained, changes, "id int, t timestamp_ntz")

    journal = ChangeJournal(Table(strained, f"{tmp_path}/journal"))
    sink = SessionSink(
        Table(strained, f"{tmp_path}/sessions"), journal, ["id"], "t", 30
    )
    sink(make_batch(*range(500)), "0")
    sink(make_batch(0.25, 499.5), "1")
    rewritten_df, _ = sink.table.difference(1, 2)
    assert rewritten_df.count() == 200
    assert_rows(sink.table.read().groupBy("change_count").count(), [(1, 498), (2, 2)])


def test_late_changes_shorten_stored_intervals(either, table):
    sink = HistorySink(table("history"), ["id"])
    sink(
        feed(
            either,
            [
                (1, 1, 2, 1, "a"),
                (2, 1, 4, 1, "b"),
                (9, 1, 1, 1, "c"),
                (1, 2, 2, 2, "other"),
            ],
        ),
        "0",
    )
    crash_and_redeliver(
        sink, feed(either, [(5, 1, 4, 1, "c"), (9, 1, 1, 1, "c")]), "1", sink.table
    )
    assert_rows(
        sink.read().select("v", "to_lsn"),
        [
            ("a", format_position(2)),
            ("b", format_position(5)),
            ("c", format_position(9)),
            ("other", None),
        ],
    )


def test_join_writes_each_pair_once_regardless_of_arrival_order(either, table):
    sink = TransactionJoinSink(table("pairs"), table("journal"), ["id"])

    def make_batch(lines, bills):
        return sink.combine(feed(either, lines), feed(either, bills))

    early_line = (1, 1, 2, 1, "line 1")
    early_bill = (2, 1, 2, 2, "bill 2")
    sink(make_batch([early_line, (1, 2, 2, None, "no bill")], [early_bill]), "0")
    lines = [early_line, (2, 1, 2, 2, "line 2"), (3, 1, 2, 2, "other transaction")]
    bills = [
        early_bill,
        (1, 1, 2, 1, "bill 1"),
        (2, 2, 4, 2, "bill 2 again"),
        (1, 3, 2, None, "no key"),
    ]
    crash_and_redeliver(sink, make_batch(lines, bills), "1", sink.table)
    assert_rows(
        sink.table.read().select("left.v", "right.v"),
        [("line 1", "bill 1"), ("line 2", "bill 2"), ("line 2", "bill 2 again")],
    )


def test_stockout_sink_keeps_state_across_batches_and_rejects_stale_batch(
    either, tmp_path
):
    def make_batch(*changes):
        rows = [
            (lsn, 1, operation, 1, quantity) for lsn, operation, quantity in changes
        ]
        return feed(either, rows, "pr_key int, quantity int")

    sink = stockout_sink(either, str(tmp_path))
    sink(make_batch((1, 2, 5), (2, 4, 0)), "0")
    crash_and_redeliver(
        sink,
        make_batch((2, 4, 0), (3, 4, None), (4, 4, 7), (5, 1, 7), (6, 2, -1)),
        "1",
        sink.levels,
    )
    with pytest.raises(StaleBatchError):
        sink(make_batch((4, 4, 7)), "2")
    assert_rows(
        sink.table.read().select("quantity", "alert"),
        [(0, "ran_out"), (7, "restocked")],
    )
