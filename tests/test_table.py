from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from mirrorlog.errors import ConcurrentWriteError, SchemaMismatchError
from mirrorlog.session import create_small_df
from mirrorlog.sinks.files import Folder, path_segment
from mirrorlog.sinks.table import Table
from tests.comparing import assert_rows


def rows(spark, *values):
    return create_small_df(spark, values, "id bigint, part string, v string").coalesce(
        1
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark))
    assert table.read().dtypes == rows(spark).dtypes and table.read().count() == 0


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "a", "old")), {"step": 1})
    failing_df = (
        rows(spark, (2, "a", "new"))
        .repartition(2)
        .withColumn("v", raise_error("v").cast("string"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, {"step": 2})
    assert_rows(table.read(), [(1, "a", "old")])
    assert table.mark("step") == 1


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "a", "old")))
    snapshot_df = table.read()
    table.replace(rows(spark, (1, "a", "new")))
    assert_rows(snapshot_df, [(1, "a", "old")])


def test_merge_rewrites_only_files_with_matching_keys(strained, tmp_path):
    table = Table(strained, str(tmp_path / "a folder 100%"), ["part"])
    for row in [
        (1, "a/b c%41", "old"),
        (2, "a/b c%41", "old"),
        (None, None, "old"),
        (3, "z", "old"),
    ]:
        table.append(rows(strained, row))
    base_version = table.version()
    keys_df = rows(strained, (1, "", ""), (None, "", ""), (3, "", ""))
    table.merge(
        keys_df,
        ["id"],
        lambda df: df.withColumn("v", lit("new")),
        among=expr("NOT part <=> 'z'"),
    )

    assert_rows(
        table.read(),
        [
            (1, "a/b c%41", "new"),
            (2, "a/b c%41", "old"),
            (None, None, "new"),
            (3, "z", "old"),
        ],
    )
    removed_df, added_df = table.difference(
        base_version.number, base_version.number + 1
    )
    assert_rows(removed_df.select("id", "v"), [(1, "old"), (None, "old")])
    assert_rows(added_df.select("id", "v"), [(1, "new"), (None, "new")])


def test_merge_avoids_writing_one_file_per_task_per_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"])
    records = [(key, str(key % 12), "x") for key in range(240)]
    table.replace(rows(spark, *records))
    table.merge(rows(spark, *records), ["id"], lambda df: df.repartition(8, "id"))
    assert len(table.version().file_sizes) < 12 + 8
    assert_rows(table.read(), records)


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(rows(spark))
    with pytest.raises(SchemaMismatchError):
        table.append(rows(spark).drop("v"))


def test_merge_is_rejected_when_concurrent_writer_commits_first(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    other_writer = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "a", "first")))

    def simulate_concurrent_write(existing_df):
        other_writer.append(rows(spark, (2, "a", "rival")))
        return existing_df.limit(0)

    with pytest.raises(ConcurrentWriteError):
        table.merge(rows(spark), ["id"], simulate_concurrent_write)
    assert_rows(table.read(), [(1, "a", "first"), (2, "a", "rival")])


def test_compaction_leaves_one_sorted_file_per_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"])
    records = [(3, "a", "x"), (1, "a", "x"), (2, "a", "x"), (9, "b", "x")]
    for row in records:
        table.append(rows(spark, row), {"step": 7})
    assert table.compact(["id"]) == 3
    assert [row.id for row in table.read().filter("part = 'a'").collect()] == [1, 2, 3]
    assert len(table.version().file_sizes) == 2 and table.mark("step") == 7
    assert table.compact(["id"]) == 0
    assert table.compact(["id"], everything=True) == 2
    assert_rows(table.read(), records)


def test_retire_retains_recent_versions_and_files_from_earlier_runs(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(rows(spark, (1, "a", "earlier run")))
    table = Table(spark, str(tmp_path))
    for value in ("retired", "previous", "current"):
        table.replace(rows(spark, (1, "a", value)))
    assert len(table.superseded_files()) == 2
    assert table.retire() == 1
    assert_rows(
        spark.read.parquet(*table.superseded_files()), [(1, "a", "earlier run")]
    )
    assert_rows(table.read(3), [(1, "a", "previous")])


def test_versions_are_listed_once_across_multiple_commits(spark, tmp_path, monkeypatch):
    listings, last_name = [], Folder.last_name
    monkeypatch.setattr(
        Folder, "last_name", lambda *args: listings.append(1) or last_name(*args)
    )
    table = Table(spark, str(tmp_path))
    for key in range(3):
        table.append(rows(spark, (key, "a", "x")), {"step": key})
    assert (
        table.version().number,
        table.mark("step"),
        table.read().count(),
        len(listings),
    ) == (3, 2, 3, 1)


def test_folder_listing_returns_all_file_names_and_sizes(spark, tmp_path):
    file_sizes = {"plain": 1, "a b; c=d, é": 22, "empty": 0}
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    assert Folder(spark, str(tmp_path)).sizes("*") == file_sizes


def test_path_segments_are_safe_and_unique():
    names = ["", ".", "..", "a/b", "a%2Fb", "a~2Fb", "~", "*", "a=b", "a:b", "麺"]
    segments = [path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert all(
        Path("root", segment).name == segment and not set(segment) & set(".*=:%")
        for segment in segments
    )
