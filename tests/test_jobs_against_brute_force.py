"""Test jobs that have no single-statement SQL equivalent against plain Python implementations or exact values."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

from mirrorlog.jobs import lineage, monitoring, replication, streams
from tests.comparing import assert_rows

ZERO_LSN = "0" * 20
SOURCES = {
    (connection, f"dbo.{name.upper()}"): name
    for connection, names in {
        "pos": ["sale", "sale_detail", "menu_item"],
        "acc": ["ledger", "stock", "bom"],
    }.items()
    for name in names
}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_change_log(data_dir: str, name: str) -> list[dict]:
    """Return a table's deduplicated changes in log order, with the hex-encoded LSN added as `lsn`."""
    raw_rows = read_rows(data_dir, f"{name}_changes")
    changes = {
        (row["raw_start_lsn"], row["raw_seqval"], row["raw_operation"]): row
        for row in raw_rows
    }
    return [
        {**changes[position], "lsn": position[0].hex()} for position in sorted(changes)
    ]


def read_commit_times(data_dir: str, connection: str) -> dict:
    commits = read_rows(data_dir, "log_commits")
    return {
        row["start_lsn"].hex(): row["tran_end_time"]
        for row in commits
        if row["connection_id"] == connection
    }


def read_current_rows(data_dir: str, name: str) -> list[dict]:
    latest_by_key = {
        row["pr_key"]: row
        for row in read_rows(data_dir, f"{name}_snapshot")
        + read_change_log(data_dir, name)
    }
    return [row for row in latest_by_key.values() if row.get("raw_operation") != 1]


def get_keys_after_merge(
    existing_keys: list[tuple], changes: list[dict], key_columns: list[str]
) -> list[tuple]:
    latest_operations = {
        tuple(change[name] for name in key_columns): change.get("raw_operation")
        for change in changes
    }
    unmatched_keys = [
        key for key in existing_keys if None in key or key not in latest_operations
    ]
    return unmatched_keys + [
        key for key, operation in latest_operations.items() if operation != 1
    ]


def read_active_specs(data_dir: str):
    """Yield (spec, source name, key columns) for each active spec, or (spec, None, None) if it is invalid."""
    seen_targets = set()
    for spec in sorted(
        read_rows(data_dir, "table_specs"), key=lambda row: row["spec_id"]
    ):
        target = (spec["target_dataset"], spec["target_table"])
        name = SOURCES.get((spec["connection_id"], spec["source_table"]))
        key_columns = [(column or "").lower() for column in spec["primary_key"] or []]
        payload_columns = (
            {
                c
                for c in read_rows(data_dir, f"{name}_changes")[0]
                if not c.startswith("raw_")
            }
            if name
            else set()
        )
        is_valid = (
            key_columns
            and set(key_columns) <= payload_columns
            and None not in target
            and target not in seen_targets
        )
        seen_targets.add(target)
        if spec["active"] is not False:
            yield (spec, name, key_columns) if is_valid else (spec, None, None)


def test_multi_table_sync(setting):
    _, data_dir = setting
    expected = []
    for spec, name, key_columns in read_active_specs(data_dir):
        if name is None:
            expected.append((spec["spec_id"], "failed", None, None, None, True))
            continue
        max_lsn = max(
            read_commit_times(data_dir, spec["connection_id"]), default=ZERO_LSN
        )
        snapshot = (
            read_rows(data_dir, f"{name}_snapshot")
            if spec["connection_id"] == "pos"
            else []
        )
        initial_keys = get_keys_after_merge([], snapshot, key_columns)
        final_keys = get_keys_after_merge(
            initial_keys,
            [
                change
                for change in read_change_log(data_dir, name)
                if change["lsn"] <= max_lsn
            ],
            key_columns,
        )
        expected.append(
            (spec["spec_id"], "ok", len(initial_keys), len(final_keys), max_lsn, True)
        )
    assert_rows(replication.multi_table_sync(*setting), expected)


def test_connection_sync(setting):
    _, data_dir = setting
    max_lsn = max(read_commit_times(data_dir, "acc"))
    expected = []
    for spec, name, key_columns in read_active_specs(data_dir):
        if spec["connection_id"] != "acc":
            continue
        if name is None:
            expected.append((spec["spec_id"], "failed", None, None))
            continue
        has_valid_state = re.fullmatch(
            r'\{"last_lsn": "[0-9a-fA-F]{20}"\}', spec["state_json"] or ""
        )
        saved_lsn = (
            json.loads(spec["state_json"])["last_lsn"].lower()
            if has_valid_state
            else ""
        )
        log = read_change_log(data_dir, name)
        pending = [change for change in log if saved_lsn < change["lsn"] <= max_lsn]
        final_keys = get_keys_after_merge(
            get_keys_after_merge(
                [],
                [change for change in log if change["lsn"] <= saved_lsn],
                key_columns,
            ),
            pending,
            key_columns,
        )
        mode = (
            "replay"
            if not saved_lsn
            else "idle" if saved_lsn >= max_lsn else "merge" if pending else "advance"
        )
        expected.append(
            (spec["spec_id"], mode, len(final_keys), max(saved_lsn, max_lsn))
        )
    assert_rows(replication.connection_sync(*setting), expected)


def test_stream_sync(setting):
    replica_df = streams.stream_sync(*setting)
    payload_columns = replica_df.columns[: replica_df.columns.index("cdc_start_lsn")]
    expected = [
        (
            *(row[name] for name in payload_columns),
            row.get("lsn", ZERO_LSN),
            row.get("raw_seqval", bytes(10)).hex(),
            row.get("raw_operation", 2),
            row.get("raw_update_mask", bytes(1)).hex(),
        )
        for row in read_current_rows(setting[1], "sale_detail")
    ]
    assert_rows(
        replica_df.filter("sync_date = date(sync_time)").drop("sync_time", "sync_date"),
        expected,
    )


def test_sampled_replica_is_unbiased_deterministic_and_keeps_all_bill_lines(setting):
    bills = read_current_rows(setting[1], "sale")
    lines = read_current_rows(setting[1], "sale_detail")
    sampled_keys = {
        row.bill_key for row in replication.sampled_replica(*setting).collect()
    }
    expected = [
        (
            bill["pr_key"],
            line.get("pr_key"),
            bill["workstation_id"],
            bill["total_amount"],
            line.get("amount"),
        )
        for bill in bills
        if bill["pr_key"] in sampled_keys
        for line in [line for line in lines if line["fr_key"] == bill["pr_key"]] or [{}]
    ]
    assert_rows(replication.sampled_replica(*setting), expected)
    groups = defaultdict(list)
    for bill in bills:
        for group in ("all", bill["workstation_id"]):
            groups[group].append(bill["pr_key"] in sampled_keys)
    for flags in groups.values():
        assert abs(sum(flags) - len(flags) / 10) <= 2 * math.sqrt(len(flags)) + 2


def find_transactions_sharing_rows(data_dir: str) -> dict[str, set[str]]:
    """Map each transaction to all transactions that changed at least one of the same rows."""
    lsns_by_row = defaultdict(set)
    for name in ("sale", "sale_detail"):
        for change in read_change_log(data_dir, name):
            lsns_by_row[name, change["pr_key"]].add(change["lsn"])
    neighbours = defaultdict(set)
    for lsns in lsns_by_row.values():
        for lsn in lsns:
            neighbours[lsn] |= lsns
    return neighbours


def test_transaction_groups(setting):
    neighbours = find_transactions_sharing_rows(setting[1])
    component_roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            lsn = stack.pop()
            if lsn not in component_roots:
                component_roots[lsn] = root
                stack += neighbours[lsn]
    sizes = Counter(component_roots.values())
    assert_rows(
        lineage.transaction_groups(*setting),
        [(lsn, root, sizes[root]) for lsn, root in component_roots.items()],
    )


def test_bad_transaction_impact(setting):
    neighbours = find_transactions_sharing_rows(setting[1])
    hops = {}
    distance = 0
    frontier = {
        lsn
        for lsn in neighbours
        if "0001ff38000000000000" <= lsn < "0001ff40000000000000"
    }
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            neighbour
            for lsn in frontier
            for neighbour in neighbours[lsn]
            if neighbour > lsn
        } - hops.keys()
        distance += 1
    assert distance > 2
    assert_rows(lineage.bad_transaction_impact(*setting), hops.items())


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_approx_changed_keys(setting):
    keys = defaultdict(set)
    for connection, name in [("pos", "sale"), ("pos", "sale_detail"), ("acc", "stock")]:
        commit_times = read_commit_times(setting[1], connection)
        for change in read_change_log(setting[1], name):
            if change["lsn"] in commit_times:
                keys[f"{name}_changes", commit_times[change["lsn"]].date()].add(
                    change["pr_key"]
                )
    rows = monitoring.approx_changed_keys(*setting).collect()
    assert sorted((row.feed, row.commit_day) for row in rows) == sorted(keys)
    for feed, day, day_keys, week_keys in rows:
        assert is_close_count(day_keys, len(keys[feed, day]))
        assert is_close_count(
            week_keys,
            len(set().union(*(keys[feed, day - timedelta(n)] for n in range(7)))),
        )


def test_approx_hot_keys(setting):
    estimates = {
        tuple(row[:3]): row.estimated_rows
        for row in monitoring.approx_hot_keys(*setting).collect()
    }
    for feed in ("stock_changes", "sale_detail_changes"):
        rows = read_rows(setting[1], feed)
        for column in ("pr_key", "workstation_id", "item_id"):
            for value, count in Counter(
                str(row[column]) for row in rows if row[column] is not None
            ).items():
                estimate = estimates.pop((feed, column, value), None)
                if estimate is None:
                    assert count < 0.01 * len(rows)
                else:
                    assert count >= 0.005 * len(rows) >= abs(estimate - count)
    assert not estimates


def test_approx_upload_delay(setting):
    commit_times = read_commit_times(setting[1], "pos")
    delays = defaultdict(list)
    for change in read_change_log(setting[1], "sale_detail"):
        if (
            change["raw_operation"] in (2, 4)
            and change["modified_at"]
            and change["lsn"] in commit_times
        ):
            delays[change["workstation_id"]].append(
                (commit_times[change["lsn"]] - change["modified_at"]).total_seconds()
            )
    rows = monitoring.approx_upload_delay(*setting).collect()
    assert len(rows) == len(delays)
    for outlet, count, *estimates in rows:
        sorted_delays = sorted(delays[outlet])
        assert count == len(sorted_delays)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, count) - 1]
            )


def test_approx_column_profile(setting):
    profile = {
        tuple(row[:2]): row[2:]
        for row in monitoring.approx_column_profile(*setting).collect()
    }
    for table in ("sale_snapshot", "sale_detail_snapshot", "menu_item_snapshot"):
        rows = read_rows(setting[1], table)
        for column in rows[0]:
            values = [repr(row[column]) for row in rows if row[column] is not None]
            row_count, null_count, distinct_count = profile.pop((table, column))
            assert (row_count, null_count) == (len(rows), len(rows) - len(values))
            assert is_close_count(distinct_count, len(set(values))) and (
                distinct_count == 0
            ) == (not values)
    assert not profile
