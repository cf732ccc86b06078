"""Test jobs on small synthetic inputs against hand-computed results, covering nulls, duplicates and boundary values."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mirrorlog.functions.positions import ZERO_POSITION, format_position
from mirrorlog.jobs import audit, exports, history, monitoring, replication, steps
from mirrorlog.jobs.chain import FIRST_CUTOFF, SECOND_CUTOFF, SNAPSHOT_POSITION
from mirrorlog.operators.diff import reconcile
from mirrorlog.session import TASK_ROWS
from tests.building import feed
from tests.comparing import assert_rows

SNAPSHOT, FIRST, SECOND = (
    int(position, 16) for position in (SNAPSHOT_POSITION, FIRST_CUTOFF, SECOND_CUTOFF)
)
NAN = float("nan")


def change(
    lsn: int,
    operation: int,
    key: int | None = None,
    seqval: int | None = None,
    mask=b"\xff",
    **payload,
) -> dict:
    envelope = {
        "raw_start_lsn": lsn.to_bytes(10),
        "raw_seqval": (seqval or key or 0).to_bytes(10),
    }
    return {
        **envelope,
        "raw_operation": operation,
        "raw_update_mask": mask,
        **make_row(key, **payload),
    }


def make_row(key: int | None, **payload) -> dict:
    return {"pr_key": key, "pr_key_ledger": key, **payload}


def commit(
    connection_id: str, lsn: int, end: str = "01 00:00", begin: str | None = None
) -> dict:
    timestamps = {
        "tran_begin_time": begin and january(begin),
        "tran_end_time": january(end),
    }
    return {"connection_id": connection_id, "start_lsn": lsn.to_bytes(10), **timestamps}


def january(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a function that runs a job on the given rows, with all other input tables empty."""

    def run_job(job, **tables):
        for path in Path(small_dir).glob("*.parquet"):
            rows = pa.Table.from_pylist(
                tables.get(path.stem, []), pq.ParquetDataset(path).schema
            )
            pq.write_table(rows, tmp_path / path.name)
        return job(spark, str(tmp_path))

    return run_job


def test_column_audit_trail(run):
    paid_update = change(SNAPSHOT + 1, 4, 1, status="paid", note="", total_amount=5)
    result_df = run(
        history.column_audit_trail,
        sale_snapshot=[make_row(1, status="open", card_token=b"\xab")] * 2,
        sale_changes=[
            change(SNAPSHOT, 4, 1, status="not after the snapshot"),
            *[paid_update] * 2,
            change(SNAPSHOT + 1, 1, 2, status="first entry"),
            change(
                SNAPSHOT + 2,
                2,
                2,
                status="first entry",
                tran_date=january("05 01:02:03"),
            ),
        ],
    )
    assert_rows(
        result_df.select("pr_key", "column_name", "old_value", "new_value"),
        [
            (1, "status", "open", "paid"),
            (1, "note", None, ""),
            (1, "total_amount", None, "5.00"),
            (1, "card_token", "ab", None),
            (2, "tran_date", None, "2024-01-05 01:02:03"),
        ],
    )


def test_status_transitions(run):
    result_df = run(
        history.status_transitions,
        sale_changes=[
            *[change(1, 2, 1, status="open")] * 2,
            change(2, 4, 1, status="open"),
            change(3, 4, 1, status="only within a transaction"),
            change(3, 4, 1, seqval=2),
            change(4, 1, 1, status="open"),
        ],
        log_commits=[
            commit("pos", 1),
            commit("pos", 2, "01 00:01"),
            commit("pos", 3, "01 00:01:30.5"),
            commit("acc", 4),
        ],
    )
    assert_rows(
        result_df, [("open", "unknown", 1, 90.5), ("unknown", "deleted", 1, None)]
    )


def test_edits_after_payment(run):
    result_df = run(
        history.edits_after_payment,
        sale_snapshot=[make_row(2, status="paid")],
        sale_changes=[
            change(5, 4, 1, status="paid"),
            change(1, 1, 3, status="paid"),
            change(1, 4, 4, status="Paid"),
        ],
        sale_detail_changes=[
            change(5, 4, 10, fr_key=1),
            *[change(6, 4, 10, fr_key=1)] * 2,
            change(7, 1, 10, fr_key=1),
            change(SNAPSHOT, 4, 20, fr_key=2),
            change(SNAPSHOT + 1, 2, 21, fr_key=2),
            *(
                change(9, 4, line, fr_key=bill)
                for line, bill in [(30, 3), (40, 4), (50, None)]
            ),
        ],
    )
    expected = [
        (1, format_position(5), 2, 1, 1, format_position(7)),
        (2, SNAPSHOT_POSITION, 1, 0, 1, format_position(SNAPSHOT + 1)),
    ]
    assert_rows(result_df, expected)


def test_ledger_restatement(run):
    close_date = date(2024, 1, 15)
    after_close_date = date(2024, 1, 16)
    result_df = run(
        history.ledger_restatement,
        ledger_changes=[
            *[change(FIRST, 2, 1, account_id="a", tran_date=close_date, amount=10)] * 2,
            change(
                FIRST + 1, 4, 1, account_id="a", tran_date=after_close_date, amount=10
            ),
            change(FIRST + 1, 2, 2, tran_date=close_date, amount=3),
            change(1, 2, 3, account_id="A", tran_date=close_date),
            change(1, 2, 4, account_id="undated", amount=9),
        ],
    )
    assert_rows(
        result_df,
        [(None, "a", 10, 0, -10), (None, None, 0, 3, 3), (None, "A", 0, 0, 0)],
    )


def test_replica_as_of_time(run):
    result_df = run(
        history.replica_as_of_time,
        sale_detail_snapshot=[
            make_row(1, note="old"),
            make_row(2),
            *[make_row(3, note="untouched")] * 2,
        ],
        sale_detail_changes=[
            change(4, 1, 2),
            change(5, 4, 1),
            change(6, 4, 1, note="too late"),
        ],
        log_commits=[
            commit("pos", 4, "25 00:00"),
            commit("pos", 5, "20 13:00"),
            commit("pos", 6, "20 13:00:00.000001"),
            commit("acc", 9),
        ],
    )
    as_of_lsn = format_position(5)
    assert_rows(
        result_df.select("pr_key", "note", "cdc_start_lsn", "as_of_lsn"),
        [(1, None, as_of_lsn, as_of_lsn), (3, "untouched", ZERO_POSITION, as_of_lsn)],
    )


def test_orphan_line_check(run):
    result_df = run(
        audit.orphan_line_check,
        sale_snapshot=[make_row(1), make_row(5)],
        sale_changes=[
            change(SECOND, 1, 1),
            change(SECOND, 2, 2),
            change(SECOND + 1, 2, 3),
            change(SECOND + 1, 1, 5),
        ],
        sale_detail_snapshot=[
            *[make_row(10, amount=7)] * 2,
            *(make_row(10 + bill, fr_key=bill) for bill in range(1, 7)),
        ],
        sale_detail_changes=[change(SECOND + 9, 1, 16, fr_key=6)],
    )
    assert_rows(
        result_df,
        [
            (10, None, 7, "null_key"),
            (11, 1, None, "deleted"),
            (13, 3, None, "lagging"),
            (14, 4, None, "never_seen"),
        ],
    )


def test_consistent_cut_totals(run):
    result_df = run(
        audit.consistent_cut_totals,
        sale_snapshot=[
            make_row(1, total_amount=5),
            make_row(2),
            *[make_row(3, total_amount=4)] * 2,
            make_row(4),
        ],
        sale_detail_snapshot=[
            *[make_row(10, fr_key=1, amount=2)] * 2,
            make_row(20, fr_key=2, amount=1),
            make_row(21, fr_key=2),
        ],
        sale_detail_changes=[
            change(5, 2, 11, fr_key=1, amount=3),
            change(6, 2, 30, fr_key=3, amount=4),
        ],
        log_commits=[commit("pos", 5), commit("acc", 6)],
    )
    assert_rows(result_df, [(2, None, 2, 1, -1), (3, 4, 0, 0, 4)])


def test_ledger_bill_reconciliation(run):
    def make_paid_bill(
        key: int, amount: int | None, tran_date=january("01 00:00")
    ) -> dict:
        return make_row(key, status="paid", total_amount=amount, tran_date=tran_date)

    result_df = run(
        audit.ledger_bill_reconciliation,
        sale_snapshot=[
            make_paid_bill(1, 5),
            make_paid_bill(2, None),
            make_paid_bill(3, 5),
            make_paid_bill(4, 5, datetime(2023, 12, 31, 23, 59)),
            make_paid_bill(5, 5, None),
        ],
        ledger_changes=[
            *[change(1, 2, 1, sale_key=1, amount=5, voucher_id=1)] * 2,
            change(1, 2, 2, sale_key=1, amount=-5, voucher_id=1),
            change(1, 2, 3, sale_key=3, amount=5, voucher_id=2),
            change(1, 2, 4, sale_key=3, amount=5, voucher_id=3),
            change(1, 2, 5, sale_key=4, amount=-5),
            change(1, 2, 6, amount=9),
        ],
    )
    assert_rows(
        result_df,
        [
            (2, "unposted", 0, None, None),
            (3, "amount_differs", 5, 10, 2),
            (4, "no_paid_bill", None, 0, 0),
        ],
    )


def test_unbalanced_vouchers(run):
    result_df = run(
        audit.unbalanced_vouchers,
        ledger_changes=[
            *[change(1, 2, 1, voucher_id=1, amount=5)] * 2,
            change(5, 2, 2, voucher_id=1, amount=-5),
            change(2, 2, 3, voucher_id=2, amount=7),
            change(3, 2, 4, voucher_id=2),
            change(6, 2, 5, voucher_id=2, amount=-7),
            change(1, 2, 6, amount=1),
        ],
        log_commits=[commit("acc", 5), commit("pos", 6)],
    )
    assert_rows(result_df, [(2, 2, 7, format_position(3))])


def test_declared_key_check(run):
    result_df = run(
        audit.declared_key_check,
        sale_snapshot=[make_row(1), make_row(1), make_row(2)],
        menu_item_snapshot=[
            {"item_id": item_id, "workstation_id": outlet}
            for item_id, outlet in [("a", 1), ("a", 2), ("A", 1)]
        ],
    )
    assert_rows(
        result_df,
        [
            ("sale_snapshot", "pr_key", 2, 2, 0, 0, True),
            ("sale_snapshot", "workstation_id,tran_date", 2, 1, 1, 2, False),
            ("sale_detail_snapshot", "pr_key", 0, 0, 0, 0, True),
            ("sale_detail_snapshot", "fr_key,item_id", 0, 0, 0, 0, True),
            ("menu_item_snapshot", "item_id", 3, 2, 1, 0, False),
            ("menu_item_snapshot", "item_id,workstation_id", 3, 3, 0, 0, True),
        ],
    )


def test_snapshot_handover_check(run):
    result_df = run(
        audit.snapshot_handover_check,
        sale_detail_snapshot=[
            *[make_row(1, discount_rate=NAN)] * 2,
            make_row(2, note="later"),
            make_row(3, note=""),
            make_row(6),
        ],
        sale_detail_changes=[
            change(SNAPSHOT, 2, 1, discount_rate=NAN),
            *(change(SNAPSHOT, 1 if key == 4 else 2, key) for key in (2, 3, 3, 4, 5)),
            change(SNAPSHOT + 1, 4, 2, note="later"),
            change(SNAPSHOT + 1, 1, 5),
            change(SNAPSHOT + 1, 2, 6),
        ],
    )
    expected = [
        (1, True, "exact"),
        (2, True, "ahead"),
        (3, True, "conflict"),
        (4, False, "exact"),
        (5, False, "ahead"),
    ]
    assert_rows(result_df, [(key, SNAPSHOT_POSITION, *rest) for key, *rest in expected])


def test_reconcile_replica_with_source(spark):
    def make_table_df(lsn: int, *rows):
        return feed(
            spark,
            [(lsn, 1, 2, *values) for values in rows],
            "id int, outlet int, rate double",
        )

    replica_df = make_table_df(
        1, (1, None, NAN), (2, 1, None), (3, 1, 0.5), (4, 1, 0.5)
    )
    source_df = make_table_df(2, (1, None, NAN), (2, 1, 0.0), (3, 2, 0.5), (5, 2, None))
    assert_rows(
        reconcile(replica_df, source_df, ["id"], by="outlet"),
        [(None, 1, 0, 0, 0), (1, 0, 1, 0, 1), (2, 0, 1, 1, 0)],
    )


def test_merge_outcomes(run):
    result_df = run(
        steps.merge_outcomes,
        sale_detail_snapshot=[
            *[make_row(1, amount=1)] * 2,
            make_row(2, amount=2),
            make_row(3, amount=3),
        ],
        sale_detail_changes=[
            change(SNAPSHOT, 1, 1),
            *[change(SNAPSHOT + 1, 1, 2, amount=2)] * 2,
            *(change(SNAPSHOT + 1, operation, 3) for operation in (2, 1)),
            change(SNAPSHOT + 1, 4, 4, amount=4),
            change(SNAPSHOT + 1, 1, 5, amount=5),
        ],
    )
    assert_rows(
        result_df,
        [
            (1, "keep", 0, 1, 1),
            (2, "delete", 1, 2, None),
            (3, "update", 2, 3, None),
            (4, "insert", 1, None, 4),
            (5, "ignore", 1, None, None),
        ],
    )


def test_column_subset_sync(run):
    result_df = run(
        replication.column_subset_sync,
        stock_changes=[
            *(change(FIRST, 2, key, mask=b"", unit_cost=1) for key in (1, 1, 2, 3)),
            change(FIRST + 1, 4, 1, mask=b"\x17\x28", unit_cost=9),
            change(FIRST + 1, 4, 2, mask=b"\x00\x10"),
            change(FIRST + 1, 1, 3, mask=b""),
        ],
    )
    assert_rows(
        result_df,
        [
            (1, None, None, 1, FIRST_CUTOFF),
            (2, None, None, None, format_position(FIRST + 1)),
        ],
    )


def test_out_of_order_arrivals(run):
    def make_line(
        line_id: int, hour: int, lsn: str, operation: int, area: str = "a"
    ) -> dict:
        fields = {
            "__$start_lsn": lsn.zfill(20),
            "__$seqval": ZERO_POSITION,
            "__$operation": operation,
        }
        text = json.dumps(
            {**fields, "area_id": area, "dinner_table_id": "t", "workstation_id": 1}
        )
        return {
            "line_id": line_id,
            "file_name": str(hour),
            "landed_at": january(f"01 0{hour}:00"),
            "line_text": text,
        }

    lines = [
        make_line(1, 1, "0A", 1),
        make_line(2, 1, "05", 4),
        make_line(3, 2, "0a", 1),
        make_line(4, 2, "09", 4),
        make_line(5, 2, "01", 4, "A"),
    ]
    result_df = run(
        exports.out_of_order_arrivals,
        dinner_table_export=[
            *lines,
            make_line(6, 3, "09", 1),
            make_line(7, 0, "ff", 9),
        ],
    )
    late_arrival = ("a", "t", 1, format_position(9), format_position(10))
    assert_rows(result_df, [(4, *late_arrival, True), (6, *late_arrival, False)])


def test_change_volume_alerts(run):
    counts_by_day = {1: 0, 2: 1, 3: 9, 4: 10}
    changes = [
        change(day, 2, key + 1)
        for day in range(1, 32)
        for key in range(counts_by_day.get(day, 5))
    ]
    result_df = run(
        monitoring.change_volume_alerts,
        stock_changes=changes * 2,
        log_commits=[commit("acc", day, f"{day:02d} 12:59:59") for day in range(1, 32)],
    )
    assert result_df.count() == 3 * 744
    assert_rows(
        result_df.filter("alert IS NOT NULL"),
        [
            ("stock_changes", january("01 12:00"), 0, 5, 0, "low"),
            ("stock_changes", january("04 12:00"), 10, 5, 0, "high"),
        ],
    )


def test_change_volume_rollup(run):
    result_df = run(
        monitoring.change_volume_rollup,
        ledger_changes=[
            *[change(1, 2, 1)] * 2,
            change(1, 1, 2),
            change(2, 3, 1),
            change(3, 4, 1),
        ],
        log_commits=[
            commit("acc", 1, "05 09:59:59.999999"),
            commit("acc", 2, "05 10:00"),
            commit("pos", 3),
        ],
    )
    assert_rows(
        result_df.drop("feed"),
        [
            ("hour", january("05 09:00"), 1, 0, 1, 1),
            ("hour", january("05 10:00"), 0, 0, 0, 1),
            ("day", january("05 00:00"), 1, 0, 1, 2),
            ("total", None, 1, 1, 1, 3),
        ],
    )


@pytest.mark.parametrize("per_transaction", [2, 500], ids=["even", "huge transactions"])
def test_change_volume_rollup_scales_partitions_with_change_count(
    run, cramped, capsys, per_transaction
):
    num_partitions = 10 * cramped.sparkContext.defaultParallelism
    num_changes = num_partitions * TASK_ROWS.get(cramped) // 2
    num_transactions = num_changes // per_transaction
    result_df = run(
        lambda _, data_dir: monitoring.change_volume_rollup(cramped, data_dir),
        stock_changes=[
            change(n // per_transaction + 1, 2, n) for n in range(num_changes)
        ]
        * 2,
        log_commits=[commit("acc", n + 1, "05 09:30") for n in range(num_transactions)],
    )
    periods = [
        ("hour", january("05 09:00")),
        ("day", january("05 00:00")),
        ("total", None),
    ]
    assert_rows(
        result_df.drop("feed"),
        [(*period, num_changes, 0, 0, num_transactions) for period in periods],
    )
    result_df.explain()
    assert f" {num_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_log_bounds(run):
    high_lsn = 2**79
    result_df = run(
        monitoring.log_bounds,
        sale_changes=[change(5, 2, 1), *[change(high_lsn, 4, 1)] * 2],
        log_commits=[commit("pos", 5)],
    )
    assert_rows(
        result_df.filter("feed IN ('sale_changes', 'bom_changes')"),
        [
            (
                "sale_changes",
                "pos",
                format_position(5),
                format_position(high_lsn),
                format_position(5),
                3,
                2,
                2,
            ),
            ("bom_changes", "acc", None, None, ZERO_POSITION, 0, 0, 0),
        ],
    )


def test_restated_business_days(run):
    late_date = january("03 23:59:59")
    on_time_date = january("04 00:00")
    result_df = run(
        monitoring.restated_business_days,
        sale_changes=[
            *[change(1, 1, 1, tran_date=late_date)] * 2,
            change(1, 2, 1, tran_date=late_date),
            change(1, 2, 2, tran_date=on_time_date),
            change(1, 2, 3),
            change(2, 2, 4, tran_date=late_date),
        ],
        log_commits=[commit("pos", 1, "05 00:00")],
    )
    assert_rows(result_df, [(date(2024, 1, 5), date(2024, 1, 3), 2, 1, 1)])


def test_sync_backlog_handles_many_specs(run):
    def make_spec(
        spec_id: int, saved_lsn: str, source_table: str = "dbo.STOCK"
    ) -> dict:
        state = json.dumps({"last_lsn": saved_lsn})
        return {
            "spec_id": spec_id,
            "connection_id": "acc",
            "source_table": source_table,
            "state_json": state,
        }

    lsn_9, lsn_10, max_lsn = map(format_position, (9, 10, 11))
    unknown_source_specs = [
        make_spec(spec_id, ZERO_POSITION, "dbo.stock") for spec_id in range(4, 10_010)
    ]
    result_df = run(
        monitoring.sync_backlog,
        table_specs=[
            make_spec(0, lsn_9),
            make_spec(1, lsn_10.upper()),
            make_spec(2, max_lsn),
            make_spec(3, "0a"),
            *unknown_source_specs,
        ],
        stock_changes=[change(10, 2, 1), *[change(11, 4, 1)] * 2, change(12, 4, 1)],
        log_commits=[commit("acc", 10, "02 00:00"), commit("acc", 11, "03 00:00")],
    )
    assert_rows(
        result_df,
        [
            (0, lsn_9, max_lsn, 2, january("02 00:00"), True),
            (1, lsn_10, max_lsn, 1, january("03 00:00"), False),
            (2, max_lsn, max_lsn, 0, None, False),
            (3, None, max_lsn, 2, january("02 00:00"), False),
        ],
    )


def test_sync_interval_costs(run):
    result_df = run(
        monitoring.sync_interval_costs,
        sale_changes=[
            *[change(1, 2, 1)] * 2,
            change(2, 4, 1),
            change(2, 2, 2),
            change(3, 4, 1),
            change(4, 2, 3),
        ],
        log_commits=[
            commit("pos", 1, "01 00:04:59"),
            commit("pos", 2, "01 00:05"),
            commit("pos", 3, "01 01:00"),
        ],
    )
    empty_feed_rows = [
        (name, minutes, 0, 0, 0, 0)
        for name in ("sale_detail_changes", "stock_changes")
        for minutes in (5, 60, 1440)
    ]
    active_feed_rows = [
        ("sale_changes", *metrics)
        for metrics in [(5, 4, 3, 4, 2), (60, 4, 2, 3, 2), (1440, 4, 1, 2, 2)]
    ]
    assert_rows(result_df, active_feed_rows + empty_feed_rows)


@pytest.mark.parametrize("changes_per_row", [2, 500], ids=["even", "hot rows"])
def test_sync_interval_costs_scales_partitions_with_change_count(
    run, cramped, capsys, changes_per_row
):
    num_partitions = 5 * cramped.sparkContext.defaultParallelism
    num_changes = num_partitions * TASK_ROWS.get(cramped)
    result_df = run(
        lambda _, data_dir: monitoring.sync_interval_costs(cramped, data_dir),
        sale_changes=[
            change(n + 1, 4, n // changes_per_row) for n in range(num_changes)
        ],
        log_commits=[
            commit("pos", n + 1, "01 00:05" if n % 2 else "01 00:00")
            for n in range(num_changes)
        ],
    )
    num_keys = num_changes // changes_per_row
    expected = [
        (5, num_changes, 2, 2 * num_keys, num_keys),
        (60, num_changes, 1, num_keys, num_keys),
        (1440, num_changes, 1, num_keys, num_keys),
    ]
    assert_rows(result_df.filter("change_count > 0").drop("feed"), expected)
    result_df.explain()
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
        == [str(num_partitions)] * 2
    )


def test_transaction_summary(run):
    result_df = run(
        monitoring.transaction_summary,
        sale_changes=[change(1, 1, 1, workstation_id=7)] * 2,
        sale_detail_changes=[change(1, 1, 1, workstation_id=7), change(1, 2, 2)],
        menu_item_changes=[change(2, 4), change(3, 4)],
        log_commits=[
            commit("pos", 1, "01 00:00:01.25", begin="01 00:00"),
            commit("pos", 2),
            commit("acc", 3),
        ],
    )
    assert_rows(
        result_df,
        [
            (format_position(1), 1, 2, 0, 2, 1, january("01 00:00:01.25"), 1.25),
            (format_position(2), 0, 0, 1, 0, 0, january("01 00:00"), None),
            (format_position(3), 0, 0, 1, 0, 0, None, None),
        ],
    )


def test_update_mask_usage(run):
    result_df = run(
        monitoring.update_mask_usage,
        sale_changes=[
            *[change(1, 4, 1, mask=b"\x04\x40")] * 2,
            change(2, 4, 1, mask=b"\x40"),
            change(3, 2, 1),
        ],
    )
    assert_rows(
        result_df.filter("update_count > 0"),
        [("sale_changes", "status", 7, 2, 1.0), ("sale_changes", "note", 11, 1, 0.5)],
    )
    assert_rows(
        result_df.filter("feed = 'bom_changes' AND column_no = 1"),
        [("bom_changes", "pr_key", 1, 0, None)],
    )


@pytest.mark.parametrize(
    ("floor", "expected"),
    [
        (None, [(1, "snapshot", "merge"), (2, "early", "merge"), (3, "late", "merge")]),
        (
            SNAPSHOT,
            [(1, "snapshot", "merge"), (2, "early", "merge"), (3, "late", "merge")],
        ),
        (SNAPSHOT + 1, [(3, "late", "reload"), (4, "extract", "reload")]),
        (SECOND + 1, [(1, "snapshot", "stopped")]),
    ],
)
def test_reload_after_log_gap(run, floor, expected):
    result_df = run(
        replication.reload_after_log_gap,
        sale_snapshot=[make_row(1, note="snapshot")],
        sale_extract=[make_row(4, note="extract")] * 2,
        sale_changes=[
            change(SECOND, 2, 2, note="early"),
            change(SECOND + 1, 2, 3, note="late"),
            change(SECOND + 2, 1, 3),
        ],
        log_commits=[commit("pos", SECOND + 1)],
        capture_instances=[
            {
                "connection_id": "pos",
                "capture_instance": "dbo_SALE",
                "min_lsn": floor and floor.to_bytes(10),
            }
        ],
    )
    saved_lsn = (
        SNAPSHOT_POSITION if floor == SECOND + 1 else format_position(SECOND + 1)
    )
    assert_rows(
        result_df.select("pr_key", "note", "sync_mode", "saved_lsn"),
        [(*row, saved_lsn) for row in expected],
    )
