import json
from pathlib import Path

import pytest

from mirrorlog import Warehouse
from mirrorlog.cli import main
from mirrorlog.functions.positions import ZERO_POSITION
from mirrorlog.jobs import JOBS
from mirrorlog.sources.parquet import append_to_feed
from tests.building import make_raw_feed
from tests.comparing import assert_rows

EXAMPLE = str(Path(__file__).parents[1] / "examples" / "tables.yaml")


@pytest.fixture
def warehouse(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("WAREHOUSE", str(tmp_path))
    monkeypatch.setenv("EXTRACTS", small_dir)
    monkeypatch.delenv("POS_URL", raising=False)
    return Warehouse(spark, str(tmp_path))


def test_missing_credentials_fail_run_without_blocking_other_connections(
    warehouse, capsys
):
    assert main(["sync", EXAMPLE]) == 1
    assert (
        "outlets.menu: failed, the environment variable POS_URL is not set"
        in capsys.readouterr().out
    )
    assert warehouse.replica("books", "ledger").exists()


def test_reports_unknown_config_key(tmp_path, caplog):
    config_path = tmp_path / "tables.json"
    config_path.write_text(
        json.dumps(
            {"warehouse": "unused", "connections": {}, "tables": [{"primry_key": "id"}]}
        )
    )
    assert main(["sync", str(config_path)]) == 1
    assert "primry_key" in caplog.text


def test_streams_feed_files_when_another_table_fails(spark, tmp_path, capsys):
    append_to_feed(make_raw_feed(spark, [(1, 1, 2, 1, "a")]), f"{tmp_path}/feed")
    extracts = {
        "T": {"changes": f"{tmp_path}/feed"},
        "LOST": {"changes": f"{tmp_path}/nowhere", "schema": "id int"},
    }
    table_defaults = {
        "connection_id": "db",
        "target_dataset": "data",
        "primary_key": "id",
    }
    config = {
        "warehouse": str(tmp_path),
        "connections": {
            "db": {
                "type": "parquet",
                "commit_log": f"{tmp_path}/commits",
                "tables": extracts,
            }
        },
        "tables": [
            {**table_defaults, "source_table": name, "target_table": name}
            for name in extracts
        ],
    }
    (tmp_path / "tables.json").write_text(json.dumps(config))
    assert main(["stream", f"{tmp_path}/tables.json"]) == 1
    assert_rows(
        Warehouse(spark, str(tmp_path))
        .guarded_replica("data", "T")
        .read()
        .select("id", "v"),
        [(1, "a")],
    )

    assert main(["reload", f"{tmp_path}/tables.json", "data", "T"]) == 0
    assert (
        main(
            [
                "compact",
                f"{tmp_path}/tables.json",
                "data",
                "T",
                "--everything",
                "--keep-versions",
                "1",
            ]
        )
        == 0
    )
    assert (
        "/guarded/data/T/" in capsys.readouterr().out
        and not (tmp_path / "replicas").exists()
    )
    assert_rows(spark.table("data.T").select("id", "v"), [(1, "a")])


def test_upto_option_requires_connection_option(warehouse, caplog):
    assert main(["sync", EXAMPLE, "--upto", ZERO_POSITION]) == 1
    assert "needs --connection" in caplog.text


def test_stream_rejects_unsupported_options(warehouse, caplog):
    assert main(["stream", EXAMPLE, "--connection", "acc"]) == 1
    assert "needs scheduled runs" in caplog.text
