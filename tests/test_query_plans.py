"""Test physical plan properties whose performance impact is only visible on large tables."""

import re
from types import SimpleNamespace

import pytest

from mirrorlog.errors import ConfigurationError
from mirrorlog.jobs import audit, exports, history, steps
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.session import new_workspace_path, get_shared_dir
from mirrorlog.sinks import table as table_module


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_lsn_range_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(steps.change_range_scan(spark, small_dir))
    assert (
        "GreaterThan(raw_start_lsn" in plan and "LessThanOrEqual(raw_start_lsn" in plan
    )


def test_latest_per_key_partially_deduplicates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(steps.latest_per_key(spark, small_dir))
    assert "row_number(), 1, Partial" in plan and count_shuffles(plan) == 1


def test_merge_deduplicates_batch_once_before_hex_encoding(
    spark, small_dir, plan_of, monkeypatch
):
    plans, save = [], ScratchStore.save
    monkeypatch.setattr(
        ScratchStore,
        "save",
        lambda scratch, df: plans.append(plan_of(df)) or save(scratch, df),
    )
    merge_plan = plan_of(steps.cdc_merge(spark, small_dir))
    (dedup_plan,) = plans
    assert (
        count_shuffles(dedup_plan) == 1
        and "Window" not in merge_plan
        and "sale_changes" not in merge_plan
    )
    assert dedup_plan.index("hex(") > dedup_plan.rindex(") Exchange")


def test_affected_file_lookup_pushes_down_key_ranges(
    strained, tmp_path, plan_of, monkeypatch
):
    plans, match_keys = [], table_module.match_keys
    monkeypatch.setattr(
        table_module,
        "match_keys",
        lambda df, *args: plans.append(plan_of(df)) or match_keys(df, *args),
    )
    table = table_module.Table(strained, str(tmp_path))
    table.replace(strained.range(1000))
    table.merge(strained.range(700, 702), ["id"], lambda existing_df: existing_df)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(id,700\)", *plans)


@pytest.mark.parametrize(
    "job", [history.price_history, history.column_audit_trail, audit.before_image_check]
)
def test_deduplication_and_windows_share_one_shuffle_and_sort(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert (
        count_shuffles(plan) == 1
        and len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
    )


@pytest.mark.parametrize(
    "job",
    [history.price_history, history.bill_line_history, audit.consistent_cut_totals],
)
def test_unused_text_columns_are_pruned(spark, small_dir, plan_of, job):
    schemas = re.findall("ReadSchema: .*", plan_of(job(spark, small_dir)))
    assert schemas and not any(
        "note" in schema or "description" in schema for schema in schemas
    )


def test_json_is_parsed_once_without_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(exports.export_schema_drift(spark, small_dir))
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_workspace_path_is_under_configured_checkpoint_dir(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_cluster_without_shared_dir_raises_configuration_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
