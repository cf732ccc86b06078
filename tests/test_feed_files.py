"""Tests for syncing from on-disk feed files: schema evolution, reloads and streaming."""

from dataclasses import replace

import pytest

from mirrorlog import (
    Extract,
    ParquetSource,
    SyncMode,
    TableSpec,
    TableStream,
    TableSync,
    Warehouse,
    follow_tables,
)
from mirrorlog.errors import ConfigurationError, MirrorlogError, SchemaMismatchError
from mirrorlog.functions.positions import ZERO_POSITION, format_position
from mirrorlog.plans.derived import VersionHistory
from mirrorlog.session import create_small_df
from mirrorlog.sinks.table import Table
from mirrorlog.sources.parquet import append_to_feed
from tests.building import PAYLOAD_SCHEMA, SimulatedCrash, crash, make_raw_feed
from tests.comparing import assert_rows

SPEC = TableSpec("db", "dbo.T", "data", "T", "id")
WIDER = "id bigint, v string, extra int"
NARROWER = "id bigint"


class FeedReplicaHarness:
    """Manages a table's source files and a replica synced from them in staged, unstaged or streamed mode."""

    def __init__(self, spark, root, mode: str = "staged") -> None:
        self.spark, self.way = spark, mode
        self.files = Extract(
            f"{root}/feed 100%", f"{root}/snapshot", snapshot_position=ZERO_POSITION
        )
        self.source = ParquetSource(
            spark, "db", f"{root}/commits", {"dbo.T": self.files}
        )
        self.warehouse = Warehouse(spark, f"{root}/warehouse", publish=False)
        create_small_df(spark, [(1, "old"), (2, "old")], PAYLOAD_SCHEMA).write.parquet(
            self.files.snapshot
        )
        self.land(PAYLOAD_SCHEMA, (1, 1, 4, 1, "a"))
        self.sync()
        self.sync()

    def land(self, payload_schema: str, *changes) -> None:
        append_to_feed(
            make_raw_feed(self.spark, changes, payload_schema).coalesce(1),
            self.files.changes,
        )
        commits = [(lsn.to_bytes(10), "db") for lsn, *_ in changes]
        commits_df = create_small_df(
            self.spark, commits, "start_lsn binary, connection_id string"
        )
        commits_df.write.mode("append").parquet(self.source.commit_log)

    def sync(self, **overrides):
        spec = replace(SPEC, staged=self.way == "staged", **overrides)
        if self.way == "streamed":
            self.keeper = TableStream(self.source, self.warehouse, spec)
            follow_tables([self.keeper])
        else:
            self.keeper = TableSync(self.source, self.warehouse, spec)
            self.keeper.run()
        return self.keeper.replica.read()


@pytest.fixture(params=["staged", "unstaged", "streamed"])
def table(request, spark, tmp_path):
    return FeedReplicaHarness(spark, tmp_path, request.param)


def test_added_column_requires_allow_new_columns(table):
    table.land(PAYLOAD_SCHEMA, (2, 1, 2, 3, "b"))
    table.land(WIDER, (3, 1, 4, 2, "c", 7))
    with pytest.raises(MirrorlogError, match="'extra' that the table lacks"):
        table.sync()
    assert_rows(table.keeper.replica.read().select("id", "v"), [(1, "a"), (2, "old")])
    evolved_df = table.sync(allow_new_columns=True)
    assert_rows(
        evolved_df.select("id", "v", "extra"),
        [(1, "a", None), (2, "c", 7), (3, "b", None)],
    )
    assert not any(name.startswith("__") for name in evolved_df.columns)


def test_column_missing_from_newer_file_keeps_existing_values(table):
    table.land(NARROWER, (2, 1, 4, 1), (2, 2, 2, 3))
    assert_rows(table.sync().select("id", "v"), [(1, "a"), (2, "old"), (3, None)])


def test_mixed_schema_batch_is_applied_in_log_order(table):
    table.land(NARROWER, (5, 1, 4, 1), (5, 2, 4, 2), (5, 3, 4, 3), (2, 1, 2, 4))
    table.land(PAYLOAD_SCHEMA, (3, 1, 4, 2, None), (3, 2, 2, 3, "b"), (6, 1, 4, 4, "c"))
    expected = [(1, "a", 5), (2, None, 5), (3, "b", 5), (4, "c", 6)]
    assert_rows(table.sync().selectExpr("id", "v", "int(cdc_start_lsn)"), expected)


def test_rejects_conflicting_column_types(spark, tmp_path):
    table = FeedReplicaHarness(spark, tmp_path)
    table.land(PAYLOAD_SCHEMA, (2, 1, 4, 1, "b"))
    table.land("id bigint, v int", (3, 1, 4, 1, 7))
    with pytest.raises(SchemaMismatchError):
        table.sync()
    assert table.keeper.position.load() == format_position(1)


def test_row_filter_does_not_treat_missing_column_as_null(spark, tmp_path):
    table = FeedReplicaHarness(spark, tmp_path)
    table.land(NARROWER, (2, 1, 4, 1))
    table.land(PAYLOAD_SCHEMA, (3, 1, 4, 2, "b"))
    with pytest.raises(SchemaMismatchError, match="cannot evaluate"):
        table.sync(row_filter="v IS NOT NULL")
    assert_rows(table.sync(row_filter="id = 1").select("id", "v"), [(1, "a")])


def test_history_rejects_changes_with_mixed_schemas(spark, tmp_path):
    table = FeedReplicaHarness(spark, tmp_path)
    table.land(NARROWER, (2, 1, 4, 1))
    with pytest.raises(SchemaMismatchError):
        VersionHistory(
            spark, f"{tmp_path}/history", table.source, "dbo.T", ["id"]
        ).run()


def test_reload_applies_snapshot_and_later_changes_in_one_commit(table):
    table.land(NARROWER, (2, 1, 4, 2), (2, 2, 2, 3))
    initial_version = table.keeper.replica.table.version().number
    table.keeper.reload()
    assert table.keeper.replica.table.version().number == initial_version + 1
    assert_rows(
        table.keeper.replica.read().select("id", "v"), [(1, "a"), (2, "old"), (3, None)]
    )


@pytest.mark.parametrize(
    ("part", "step"),
    [("staging", "replace"), ("replica", "create"), ("position", "save")],
)
def test_next_run_completes_interrupted_reload(
    spark, tmp_path, monkeypatch, part, step
):
    table = FeedReplicaHarness(spark, tmp_path)
    monkeypatch.setattr(getattr(table.keeper, part), step, crash)
    with pytest.raises(SimulatedCrash):
        table.keeper.reload()
    assert_rows(table.keeper.replica.read().select("id", "v"), [(1, "a"), (2, "old")])
    table.land(PAYLOAD_SCHEMA, (2, 1, 1, 2, "old"))
    sync = TableSync(table.source, table.warehouse, SPEC)
    assert [sync.run().mode, sync.run().mode] == [SyncMode.RELOAD, SyncMode.IDLE]
    assert_rows(sync.replica.read().select("id", "v"), [(1, "a")])


def test_reload_from_stored_snapshot_requires_snapshot_position(spark, tmp_path):
    table = FeedReplicaHarness(spark, tmp_path)
    source_without_position = replace(
        table.source, tables={"dbo.T": replace(table.files, snapshot_position=None)}
    )
    sync = TableSync(source_without_position, table.warehouse, SPEC)
    with pytest.raises(ConfigurationError, match="snapshot_position"):
        sync.reload()
    assert sync.run().mode is SyncMode.IDLE
    assert_rows(sync.replica.read().select("id", "v"), [(1, "a"), (2, "old")])


def test_stream_processes_backlog_in_bounded_batches(spark, tmp_path):
    table = FeedReplicaHarness(spark, tmp_path, "streamed")
    initial_version = table.keeper.replica.table.version().number
    for lsn in (2, 3, 4):
        table.land(PAYLOAD_SCHEMA, (lsn, 1, 4, 1, str(lsn)))
    follow_tables([TableStream(table.source, table.warehouse, SPEC, batch_bytes=1)])
    assert table.keeper.replica.table.version().number == initial_version + 3
    assert_rows(table.keeper.replica.read().select("id", "v"), [(1, "4"), (2, "old")])


def test_stream_deletes_only_its_own_superseded_files(spark, tmp_path):
    table = FeedReplicaHarness(spark, tmp_path, "streamed")
    target_table = table.keeper.replica.table
    existing_files = set(tmp_path.glob("warehouse/**/part-*"))
    for lsn in (2, 3, 4, 5):
        table.land(PAYLOAD_SCHEMA, (lsn, 1, 4, 1, str(lsn)))
    with pytest.raises(ConfigurationError, match="two versions"):
        TableStream(table.source, table.warehouse, SPEC, keep_versions=1)
    follow_tables(
        [
            TableStream(
                table.source, table.warehouse, SPEC, batch_bytes=1, keep_versions=2
            )
        ]
    )

    assert (
        all(path.exists() for path in existing_files)
        and len(target_table.superseded_files()) == len(existing_files) > 0
    )
    assert_rows(target_table.read().select("id", "v"), [(1, "5"), (2, "old")])
    assert_rows(
        target_table.read(target_table.version().number - 1).select("id", "v"),
        [(1, "4"), (2, "old")],
    )


def test_large_streamed_replica_deduplicates_mixed_schema_batch_before_merge(
    strained, tmp_path, monkeypatch
):
    table = FeedReplicaHarness(strained, tmp_path, "streamed")
    row_counts = []
    original_merge = Table.merge

    def spy_merge(self, df, *args, **kwargs):
        row_counts.append(df.count())
        original_merge(self, df, *args, **kwargs)

    monkeypatch.setattr(Table, "merge", spy_merge)
    table.land(NARROWER, (5, 1, 4, 1), (5, 2, 4, 2), (5, 3, 4, 3))
    table.land(PAYLOAD_SCHEMA, (3, 1, 4, 2, None), (3, 2, 2, 3, "b"))
    assert_rows(table.sync().select("id", "v"), [(1, "a"), (2, None), (3, "b")])
    assert row_counts == [3]


@pytest.mark.parametrize("way", ["unstaged", "streamed"])
def test_feed_partition_column_is_not_treated_as_missing(spark, tmp_path, way):
    table = FeedReplicaHarness(spark, tmp_path, way)
    make_raw_feed(spark, [(1, 1, 4, 1, "b")]).write.partitionBy("v").parquet(
        f"{tmp_path}/by_v"
    )
    table.source = replace(
        table.source, tables={"dbo.T": replace(table.files, changes=f"{tmp_path}/by_v")}
    )
    table.sync(target_table="U")
    assert_rows(table.sync(target_table="U").select("id", "v"), [(1, "b"), (2, "old")])
