"""Tests for the table sync lifecycle, including failure and recovery at each step."""

from dataclasses import replace

import pytest

from mirrorlog import SyncMode, TableSpec, TableSync, Warehouse, sync_tables
from mirrorlog.errors import (
    ConfigurationError,
    LogGapError,
    SchemaMismatchError,
    SyncFailedError,
)
from mirrorlog.functions.positions import ZERO_POSITION, format_position
from mirrorlog.session import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from tests.building import InMemorySource, SimulatedCrash, crash, day
from tests.comparing import assert_rows

SPEC = TableSpec("db", "dbo.T", "data", "T", "ID")


@pytest.fixture
def source(spark):
    return InMemorySource(spark, [(1, "a"), (2, "a"), (2, "a")])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def loaded(source, warehouse):
    sync = TableSync(source, warehouse, SPEC)
    sync.run(sync_time=day(1))
    return sync


def test_first_run_loads_snapshot_regardless_of_saved_position(source, warehouse):
    source.commit((5, 1, 4, 1, "already in the snapshot"))
    sync = TableSync(source, warehouse, SPEC)
    sync.position.save(format_position(99))
    assert sync.run().mode is SyncMode.LOAD
    assert_rows(
        sync.replica.read().select("id", "v", "cdc_start_lsn"),
        [(1, "a", ZERO_POSITION), (2, "a", ZERO_POSITION)],
    )
    assert (
        sync.position.load() == format_position(5) and sync.staging.read().count() == 3
    )


def test_change_committed_during_snapshot_is_merged_on_next_run(
    source, warehouse, monkeypatch
):
    original_snapshot = source.snapshot

    def snapshot_with_concurrent_commit(*args):
        source.commit((5, 1, 4, 1, "b"))
        return original_snapshot(*args)

    monkeypatch.setattr(source, "snapshot", snapshot_with_concurrent_commit)
    sync = TableSync(source, warehouse, SPEC)
    assert sync.run().saved_lsn == ZERO_POSITION
    assert sync.run().mode is SyncMode.MERGE
    assert_rows(sync.replica.read().select("id", "v"), [(1, "b"), (2, "a")])


def test_updated_rows_move_to_new_sync_date_without_duplicates(either, tmp_path):
    source = InMemorySource(either, [(1, "a"), (2, "a")])
    sync = TableSync(source, Warehouse(either, str(tmp_path)), SPEC)
    sync.run(sync_time=day(1))
    source.commit((5, 1, 4, 1, "b"), (6, 1, 4, 2, "c"))
    sync.run(format_position(5), day(2))
    assert_rows(
        sync.replica.read().select("id", "v", "sync_time"),
        [(1, "b", day(2)), (2, "a", day(1))],
    )
    sync.run(sync_time=day(3))
    assert_rows(
        sync.replica.read().select("id", "sync_date"),
        [(1, day(2).date()), (2, day(3).date())],
    )
    assert_rows(sync.staging.read().select("id", "v"), [(2, "c")])


def test_runs_without_changes_write_at_most_the_position(
    loaded, source, tmp_path, monkeypatch
):
    source.end = 9
    assert loaded.run().mode is SyncMode.ADVANCE
    assert (loaded.replica.table.version().number, loaded.staging.version().number) == (
        1,
        1,
    )

    files_before = set(tmp_path.rglob("*"))
    monkeypatch.setattr(source, "changes", crash)
    assert loaded.run().mode is SyncMode.IDLE
    assert loaded.run(format_position(3)).saved_lsn == format_position(9)
    assert set(tmp_path.rglob("*")) == files_before


# These corrupt state records are synthetic.
@pytest.mark.parametrize("record", ["", '{"last_lsn": "00', '{"last_lsn": "zz"}', "[]"])
def test_corrupt_state_triggers_replay_even_for_single_transaction_feed(
    loaded, source, record, caplog
):
    source.commit((5, 1, 1, 1, "a"))
    loaded.position.adopt(record)
    assert loaded.run().mode is SyncMode.REPLAY
    assert "no readable position" in caplog.text
    assert_rows(loaded.replica.read().select("id"), [(2,)])
    assert loaded.position.load() == format_position(5)


def test_initial_load_restarts_if_it_crashes_after_staging(
    source, warehouse, monkeypatch
):
    failing_sync = TableSync(source, warehouse, SPEC)
    monkeypatch.setattr(failing_sync.replica, "create", crash)
    with pytest.raises(SimulatedCrash):
        failing_sync.run()
    source.rows = [(3, "c")]
    sync = TableSync(source, warehouse, SPEC)
    assert sync.position.load() is None and sync.run().mode is SyncMode.LOAD
    assert_rows(sync.replica.read().select("id", "v"), [(3, "c")])


def test_stale_position_is_not_reused_if_initial_load_crashes_before_saving(
    source, warehouse, monkeypatch
):
    failing_sync = TableSync(source, warehouse, SPEC)
    failing_sync.position.save(format_position(99))
    monkeypatch.setattr(failing_sync.position, "save", crash)
    with pytest.raises(SimulatedCrash):
        failing_sync.run()
    source.commit((5, 1, 1, 1, "a"))
    sync = TableSync(source, warehouse, SPEC)
    assert sync.run().mode is SyncMode.REPLAY
    assert_rows(sync.replica.read().select("id"), [(2,)])


def test_retry_is_idempotent_if_merge_crashes_before_saving_position(
    loaded, source, warehouse, monkeypatch
):
    source.commit((5, 1, 2, 3, "b"), (5, 2, 1, 1, "a"), (5, 3, 2, None, "no key"))
    monkeypatch.setattr(loaded.position, "save", crash)
    with pytest.raises(SimulatedCrash):
        loaded.run()
    sync = TableSync(source, warehouse, SPEC)
    assert sync.position.load() == ZERO_POSITION and sync.run().mode is SyncMode.MERGE
    assert_rows(
        sync.replica.read().select("id", "v"), [(2, "a"), (3, "b"), (None, "no key")]
    )


def test_new_column_is_rejected_unless_allow_new_columns_is_set(
    loaded, source, warehouse
):
    source.payload = "id bigint, v string, extra int"
    source.commit((5, 1, 4, 1, "b", 7))
    with pytest.raises(SchemaMismatchError):
        loaded.run()
    assert (
        loaded.position.load() == ZERO_POSITION
        and loaded.replica.table.version().number == 1
    )
    TableSync(source, warehouse, replace(SPEC, allow_new_columns=True)).run()
    assert_rows(loaded.replica.read().select("id", "extra"), [(1, 7), (2, None)])


def test_log_gap_fails_sync_until_reload(loaded, source):
    source.commit((9, 1, 4, 1, "b"))
    source.floor, source.rows = 8, [(1, "b")]
    with pytest.raises(LogGapError):
        loaded.run()
    assert loaded.position.load() == ZERO_POSITION
    loaded.reload()
    assert loaded.run().mode is SyncMode.IDLE
    assert_rows(loaded.replica.read().select("id", "v"), [(1, "b")])


def test_filtered_replica_never_stores_excluded_columns(
    spark, source, warehouse, tmp_path
):
    sync = TableSync(
        source, warehouse, replace(SPEC, columns=["id"], row_filter="v = 'a'")
    )
    sync.run()
    source.commit((5, 1, 3, 1, "a"), (5, 1, 4, 1, None), (5, 2, 2, 3, "a"))
    sync.run()
    assert_rows(sync.replica.read().select("id"), [(2,), (3,)])
    assert all(
        "v" not in spark.read.parquet(str(path)).columns
        for path in tmp_path.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "flaw",
    [
        {"primary_key": "other"},
        {"target_table": None},
        {"row_filter": "v = 'a'", "trust_update_mask": True},
    ],
)
def test_invalid_spec_is_rejected_before_any_write(source, warehouse, tmp_path, flaw):
    with pytest.raises(ConfigurationError):
        TableSync(source, warehouse, replace(SPEC, **flaw))
    assert not list(tmp_path.iterdir())


def test_table_failures_are_isolated_but_fail_the_run(spark, source, warehouse):
    other_source = InMemorySource(spark, [(7, "other")])
    other_source.end = 4
    specs = [
        replace(SPEC, target_table="bad key", primary_key="other"),
        replace(SPEC, target_table="unreachable", connection_id="down"),
        replace(SPEC, target_table="inactive", active=False),
        SPEC,
        replace(SPEC, connection_id="other"),
        replace(SPEC, connection_id="other", target_dataset="more"),
    ]
    report = sync_tables(
        specs,
        {"db": source, "other": other_source}.__getitem__,
        warehouse,
        count_rows=True,
    )
    assert [
        (outcome.mode, outcome.replica_rows, outcome.saved_lsn)
        for outcome in report.outcomes
    ] == [
        ("failed", None, None),
        ("failed", None, None),
        ("load", 2, ZERO_POSITION),
        ("failed", None, None),
        ("load", 1, format_position(4)),
    ]
    with pytest.raises(SyncFailedError, match="already writes"):
        report.raise_for_failures()


def test_connection_filter_does_not_open_other_connections(source, warehouse):
    specs = [replace(SPEC, connection_id="down", target_table="elsewhere"), SPEC]
    report = sync_tables(
        specs, {"db": source}.__getitem__, warehouse, connection_id="db"
    )
    report.raise_for_failures()
    assert [outcome.spec for outcome in report.outcomes] == [SPEC]


@pytest.mark.parametrize("copies", [0, 200], ids=["no hot key", "a hot key"])
def test_large_replica_is_clustered_to_limit_rewrites_for_recent_keys(
    spark, tmp_path, copies
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, 0)
    session.conf.set(HOT_KEY_ROWS.name, 20)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    source = InMemorySource(
        session, [(key, "a") for key in [*range(400), *[0] * copies]]
    )
    sync = TableSync(source, Warehouse(session, str(tmp_path)), SPEC)
    sync.run()
    source.commit(*((1, key, 4, key, "b") for key in range(380, 420)))
    sync.run()
    rewritten_df, _ = sync.replica.table.difference(1, 2)
    assert rewritten_df.count() <= 60 and sync.replica.read().count() == 420


def test_scattered_merge_does_not_increase_write_amplification_of_later_narrow_merges(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    source = InMemorySource(session, [(key, "a") for key in range(4000)])
    sync = TableSync(source, Warehouse(session, str(tmp_path)), SPEC)
    sync.run(sync_time=day(1))
    for lsn, keys in [(1, range(0, 4000, 100)), (2, range(1210, 1230))]:
        source.commit(*((lsn, key, 4, key, "b") for key in keys))
        sync.run(sync_time=day(1 + lsn))
    rewritten_df, _ = sync.replica.table.difference(2, 3)
    assert rewritten_df.count() <= 4000 / 4 and sync.replica.read().count() == 4000


@pytest.mark.parametrize(
    "compacted", [False, True], ids=["full feed", "compacted feed"]
)
def test_replay_preserves_null_key_rows_from_earlier_runs(either, tmp_path, compacted):
    source = InMemorySource(either, [(1, "a")])
    sync = TableSync(source, Warehouse(either, str(tmp_path)), SPEC)
    sync.run()
    for change in [(1, 1, 2, 2, "b"), (2, 1, 2, None, "x"), (3, 1, 2, None, "y")]:
        source.commit(change)
        sync.run()
    if compacted:
        source.log = source.log[:1]
    sync.position.clear()
    assert sync.run().mode is SyncMode.REPLAY
    assert_rows(
        sync.replica.read().select("id", "v"),
        [(1, "a"), (2, "b"), (None, "x"), (None, "y")],
    )


def test_lsn_bound_must_be_within_log_of_single_connection(loaded, source, warehouse):
    source.commit((5, 1, 4, 1, "b"))
    (outcome,) = sync_tables(
        [SPEC], lambda _: source, warehouse, bound=format_position(100)
    ).outcomes
    assert (
        "the log ends at" in outcome.error and loaded.position.load() == ZERO_POSITION
    )
    multi_connection_specs = [
        SPEC,
        replace(SPEC, connection_id="other", target_table="U"),
    ]
    with pytest.raises(ConfigurationError, match="single connection"):
        sync_tables(
            multi_connection_specs,
            lambda _: source,
            warehouse,
            bound=format_position(5),
        )


def test_small_merge_writes_single_file_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50)
    source = InMemorySource(session)
    sync = TableSync(source, Warehouse(session, str(tmp_path)), SPEC)
    sync.run()
    source.commit(*((1, key, 2, key, "a") for key in range(500)))
    sync.run()
    assert len(sync.replica.table.version().file_sizes) == 1
