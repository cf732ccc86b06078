"""Test replicas from a downstream consumer's perspective: catalog access, published events and data erasure."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import UnsupportedOperationException

from mirrorlog import SyncMode, TableSpec, TableSync, Warehouse
from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.positions import ZERO_POSITION, format_position
from mirrorlog.operators.normalise import with_sync_time
from mirrorlog.plans.erasure import Erasure
from mirrorlog.session import create_small_df
from mirrorlog.sinks.events import EventFolder
from mirrorlog.sinks.replica import LsnGuardedReplica
from mirrorlog.sinks.table import Table
from tests.building import InMemorySource, day, feed
from tests.comparing import assert_rows

SPEC = TableSpec("db", "dbo.T", "served", "T", "id")


def test_catalog_view_returns_current_rows_after_every_commit(either, tmp_path):
    source = InMemorySource(either)
    sync = TableSync(
        source,
        Warehouse(either, f"{tmp_path}/it's here"),
        replace(SPEC, allow_new_columns=True),
    )
    reader = either.newSession()

    def assert_current(expected_count: int) -> None:
        assert reader.table("served.T").dtypes == sync.replica.read().dtypes
        assert_rows(reader.table("served.T"), sync.replica.read().collect())
        assert reader.table("served.T").count() == expected_count

    sync.run(sync_time=day(1))
    assert_current(0)
    source.commit(*((1, key, 2, key, "a") for key in range(500)))
    sync.run(sync_time=day(1))
    assert_current(500)
    source.payload, source.log = "id bigint, v string, extra int", []
    source.commit((2, 1, 1, 1, "a", None), (2, 2, 4, 2, "b", 7))
    sync.run(sync_time=day(2))
    assert_current(499)
    sync.replica.table.retire(keep_versions=1)
    assert_current(499)
    sync.replica.table.compact(["id"], everything=True)
    assert_current(499)


def test_catalog_view_excludes_stale_partition_of_partially_superseded_write(
    strained, tmp_path
):
    source = InMemorySource(strained, [(1, "a"), (2, "a")])
    sync = TableSync(source, Warehouse(strained, str(tmp_path)), SPEC)
    sync.run(sync_time=day(1))
    for key in (1, 2):
        source.commit((key, 1, 4, key, "b"))
        sync.run(sync_time=day(1 + key))
    assert_rows(strained.table("served.T").select("id", "v"), [(1, "b"), (2, "b")])


def test_sync_date_filter_prunes_partitions(spark, tmp_path):
    source = InMemorySource(spark, [(1, "a"), (2, "a")])
    sync = TableSync(source, Warehouse(spark, str(tmp_path)), SPEC)
    sync.run(sync_time=day(1))
    source.commit((1, 1, 4, 1, "b"))
    sync.run(sync_time=day(2))
    for path in tmp_path.rglob("sync_date=2024-02-01/*.parquet"):
        path.write_text("deliberately corrupted for the test")
    assert_rows(
        spark.sql("SELECT id, v FROM served.T WHERE sync_date = '2024-02-02'"),
        [(1, "b")],
    )


def test_idle_run_refreshes_stale_catalog_view(spark, tmp_path):
    source = InMemorySource(spark, [(1, "a")])
    sync = TableSync(source, Warehouse(spark, str(tmp_path)), SPEC)
    sync.run()
    source.commit((1, 1, 4, 1, "b"))
    TableSync(source, Warehouse(spark, str(tmp_path), publish=False), SPEC).run()
    assert_rows(spark.table("served.T").select("v"), [("a",)])
    assert sync.run().mode is SyncMode.IDLE
    assert_rows(spark.table("served.T").select("v"), [("b",)])


def test_streaming_replica_view_excludes_tombstones(spark, tmp_path):
    replica = LsnGuardedReplica(
        Warehouse(spark, str(tmp_path)).guarded_replica("served", "G"), "id"
    )
    replica.merge(
        with_sync_time(feed(spark, [(1, 1, 2, 1, "a"), (1, 2, 1, 2, "gone")]))
    )
    assert_rows(spark.table("served.G").select("id"), [(1,)])


def test_externally_created_catalog_object_is_not_replaced(spark, tmp_path):
    spark.sql("CREATE VIEW default.theirs AS SELECT 42 AS answer")
    sync = TableSync(
        InMemorySource(spark),
        Warehouse(spark, str(tmp_path)),
        TableSpec("db", "dbo.T", "default", "theirs", "id"),
    )
    with pytest.raises(ConfigurationError, match="another object"):
        sync.run()
    assert_rows(spark.table("default.theirs"), [(42,)])


def test_shared_target_preserves_other_writers_columns_and_is_recreated_after_drop(
    spark, tmp_path
):
    source = InMemorySource(spark, [(1, "a")])
    warehouse = Warehouse(spark, str(tmp_path))
    sync = TableSync(
        source, warehouse, replace(SPEC, target_table="S", shared_format="parquet")
    )
    sync.run()
    other_writer = warehouse.replica("served", "S")
    other_writer.replace(other_writer.read().selectExpr("*", "true AS reviewed"))
    source.commit((1, 1, 4, 1, None), (1, 2, 2, 2, "b"))
    assert sync.run().mode is SyncMode.MERGE
    assert_rows(
        spark.table("served.S").select("id", "v", "reviewed"),
        [(1, None, True), (2, "b", None)],
    )
    assert_rows(spark.table("served.S_staging").select("id"), [(1,), (2,)])
    spark.sql("DROP VIEW served.S")
    assert sync.run().mode is SyncMode.LOAD


def test_catalog_target_is_partitioned_by_date_and_uses_merge_into(spark, tmp_path):
    source = InMemorySource(spark, [(1, "a"), (1, "a")])
    sync = TableSync(
        source,
        Warehouse(spark, str(tmp_path)),
        TableSpec("db", "dbo.T", "default", "C", "id", shared_format="orc"),
    )
    assert sync.run(sync_time=day(1)).mode is SyncMode.LOAD
    assert_rows(spark.table("default.C").select("id", "v"), [(1, "a")])
    assert_rows(spark.sql("SHOW PARTITIONS default.C"), [("sync_date=2024-02-01",)])
    assert (
        spark.table("default.C_staging").count() == 2
        and sync.position.load() == ZERO_POSITION
    )
    # Spark's built-in formats do not support MERGE INTO, so this only checks that the statement resolves.
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        sync.replica.apply(with_sync_time(feed(spark, [(1, 1, 4, 1, "b")])))


def test_events_are_marked_published_only_after_successful_write(spark, tmp_path):
    events_df = create_small_df(spark, [(1, None)], "n int, commit_day date")
    sink = EventFolder(spark, str(tmp_path))
    assert sink.published_upto() is None
    sink.publish(events_df, format_position(1))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        sink.publish(
            events_df.repartition(2).filter("raise_error(string(n)) IS NULL"),
            format_position(9),
        )
    sink.publish(
        events_df.selectExpr("2 AS n", "DATE '2024-02-01' AS commit_day"),
        format_position(2),
    )
    assert sink.published_upto() == format_position(2)
    assert_rows(sink.read(events_df.schema), [(1, "unknown"), (2, "2024-02-01")])


def test_erasure_applies_to_all_files_and_subsequent_batches(either, tmp_path):
    # The card tokens are synthetic test data.
    source = InMemorySource(either, [(1, "card-a"), (2, "card-b"), (3, None), (4, "")])
    erasure = Erasure(Table(either, f"{tmp_path}/requests"), "v", ["v"])
    sync = TableSync(source, Warehouse(either, str(tmp_path)), SPEC, erasure.scrub)
    sync.run()
    for _ in range(2):
        erasure.request(
            create_small_df(
                either, [("card-a",), ("card-a",), (None,), ("",)], "v string"
            )
        )
        assert [
            erasure.erase(table, ["id"]) for table in (sync.replica.table, sync.staging)
        ] == [[], []]
    assert sync.position.load() == ZERO_POSITION
    source.commit((1, 1, 2, 5, "card-a"))
    sync.run()
    expected = [
        (1, None, True),
        (2, "card-b", False),
        (3, None, False),
        (4, "", False),
        (5, None, True),
    ]
    assert_rows(either.table("served.T").select("id", "v", "is_erased"), expected)
    assert not any(
        "card-a" in str(pq.ParquetFile(path).read().to_pylist())
        for path in tmp_path.rglob("*.parquet")
    )


def test_erasure_reports_files_from_earlier_runs_without_deleting_them(spark, tmp_path):
    erasure = Erasure(Table(spark, f"{tmp_path}/requests"), "v", ["v"])
    df = create_small_df(spark, [(1, "made-up card")], "id int, v string")
    Table(spark, f"{tmp_path}/table").replace(erasure.scrub(df))
    erasure.request(df)
    remaining_files = erasure.erase(Table(spark, f"{tmp_path}/table"), ["id"])
    assert_rows(spark.read.parquet(*remaining_files), [(1, "made-up card", False)])
