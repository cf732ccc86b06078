"""Generate a small edge-case dataset with the schemas of the restaurant chain's tables.

All data is synthetic, including the deliberately malformed JSON. Operations are randomly ordered, a third of each
feed is skewed to one hot key, changes fall exactly on run cutoff LSNs, commit times are non-monotonic, and
transactions, renames and recipes form long dependency chains.
"""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mirrorlog.jobs.chain import FIRST_CUTOFF, SECOND_CUTOFF, SNAPSHOT_POSITION

_LOG_START, _LOG_END, _FEED_END = (
    int(prefix.ljust(20, "0"), 16) for prefix in ("0001ff", "000200ed", "000200f0")
)
_BOUNDARY_LSNS = [
    int(position, 16)
    for position in (
        SNAPSHOT_POSITION,
        FIRST_CUTOFF,
        SECOND_CUTOFF,
        "0001ff40".ljust(20, "0"),
    )
]
_TEXTS = ["", " ", "nan", "None", 'two\nlines "quoted"', "麺茶 😀", "x" * 3000]
_CODES = ["A", "a", "A ", "1", "12", "é", ""]
_OUTLETS = [1, 1, 3, 23, -7, 2**40]


def _encode_lsn(lsn: int) -> bytes:
    return lsn.to_bytes(10, "big")


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        random_lsns = [self.random.randrange(_LOG_START, _FEED_END) for _ in range(150)]
        self.lsns = sorted(
            [
                *random_lsns,
                *(
                    boundary + offset
                    for boundary in _BOUNDARY_LSNS
                    for offset in (-1, 0, 1)
                ),
            ]
        )
        self.seqvals = count(0x70)

    def pick(self, *values):
        """Return a random element of `values`, or None with 10% probability."""
        return None if self.random.random() < 0.1 else self.random.choice(values)

    def decimal(self) -> Decimal | None:
        return self.pick(*map(Decimal, ["0", "0.01", "-2.5", "7", "99999999.99"]))

    def moment(self) -> datetime | None:
        half_hour_time = datetime(2024, 1, 1) + timedelta(
            minutes=30 * self.random.randrange(-4, 30)
        )
        random_time = datetime(2024, 1, 1) + timedelta(
            microseconds=self.random.randrange(31 * 86_400_000_000)
        )
        # In America/New_York, the first timestamp falls in a DST gap and the second in a DST overlap.
        edge_cases = [
            datetime(2024, 3, 10, 2, 30),
            datetime(2023, 11, 5, 1, 30),
            datetime(1969, 12, 31, 23, 45, 0, 1),
        ]
        return self.pick(
            half_hour_time,
            half_hour_time,
            random_time,
            random_time,
            self.random.choice(edge_cases),
        )

    def key(self, num_keys: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randrange(num_keys)

    def change(self, payload: dict, lsn: int, seqval: int, operation: int) -> dict:
        return {
            "raw_start_lsn": _encode_lsn(lsn),
            "raw_seqval": _encode_lsn(seqval),
            "raw_operation": operation,
            "raw_update_mask": self.random.choice(
                [b"", b"\x08", b"\x17\x28", self.random.randbytes(12)]
            ),
            **payload,
        }

    def feed(
        self,
        make_row: Callable[[], dict],
        keys: list[str],
        num_statements: int,
        extra_changes=(),
    ) -> list[dict]:
        """Generate a shuffled feed of random statements (one to three changes each), `extra_changes` and duplicates."""
        changes = list(extra_changes)
        for _ in range(num_statements):
            lsn = (
                self.random.choice(self.lsns)
                if self.random.random() < 0.8
                else self.lsns[100]
            )
            seqval, base_row = next(self.seqvals), make_row()
            for operation in self.random.choice(
                [[1], [2], [2], [3], [4], [4], [3, 4], [1, 2], [1, 3, 4]]
            ):
                same_key = {**make_row(), **{key: base_row[key] for key in keys}}
                changes.append(
                    self.change(
                        self.random.choice([base_row, same_key, make_row()]),
                        lsn,
                        seqval,
                        operation,
                    )
                )
        changes += (
            self.random.choices(changes, k=len(changes) // 10) + [changes[-1]] * 40
        )
        self.random.shuffle(changes)
        return changes

    def snapshot(self, rows: list[dict], keys: list[str]) -> list[dict]:
        unique_rows = list(
            {tuple(row[key] for key in keys): row for row in rows}.values()
        )
        return unique_rows + self.random.choices(unique_rows, k=5)

    def bill(self) -> dict:
        return {
            "pr_key": self.key(90),
            "workstation_id": self.pick(*_OUTLETS),
            "tran_date": self.moment(),
            "cashier_id": self.pick(1, 2),
            "channel": self.pick("dine_in", "delivery"),
            "guests": self.pick(-1, 1, 40),
            "status": self.pick(
                "open", "open", "paid", "paid", "Paid", "void", "deleted"
            ),
            "total_amount": self.decimal(),
            "gift_code": self.pick(2**53 + 1, 2**63 - 1),
            "card_token": self.pick(b"", b"\x00\xab", b"\xff"),
            "note": self.pick(*_TEXTS),
            "modified_at": self.moment(),
        }

    def line(self) -> dict:
        return {
            "pr_key": self.key(150),
            "fr_key": self.pick(self.key(100)),
            "workstation_id": self.pick(*_OUTLETS),
            "item_id": self.pick(*_CODES),
            "quantity": self.decimal(),
            "unit_price": self.decimal(),
            "discount_rate": self.pick(0.0, 0.1, float("nan"), float("inf")),
            "amount": self.decimal(),
            "status": self.pick("ordered", "void"),
            "note": self.pick(*_TEXTS),
            "modified_at": self.moment(),
        }

    def menu_item(self) -> dict:
        return {
            "item_id": self.pick(*_CODES),
            "workstation_id": self.pick(*_OUTLETS[:4]),
            "item_name": self.pick(*_TEXTS),
            "unit_price": self.pick(Decimal(1), Decimal(2)),
            "is_active": self.pick(True, False),
            "thumbnail": self.pick(b"", b"\x89PNG"),
            "modified_at": self.moment(),
        }

    def entry(self) -> dict:
        return {
            "pr_key_ledger": self.key(80),
            "voucher_id": self.pick(1, 2, 3),
            "sale_key": self.pick(self.key(90)),
            "workstation_id": self.pick(*_OUTLETS),
            "tran_date": self.pick(
                date(2024, 1, 15), date(2024, 1, 16), date(2001, 1, 1)
            ),
            "account_id": self.pick(*_CODES),
            "amount": self.pick(self.decimal(), Decimal("999999999999999.9999")),
            "description": self.pick(*_TEXTS),
            "modified_at": self.moment(),
        }

    def balance(self) -> dict:
        return {
            "pr_key": self.key(40),
            "workstation_id": self.pick(*_OUTLETS),
            "item_id": self.pick(*_CODES),
            "quantity": self.decimal(),
            "unit_cost": self.decimal(),
            "modified_at": self.moment(),
        }

    def recipe_line(self) -> dict:
        item = self.random.randrange(14)
        return {
            "pr_key": self.key(160),
            "workstation_id": self.pick(*_OUTLETS[:4]),
            "item_id": self.pick(f"S{item}"),
            "material_id": self.pick(
                f"S{item + self.random.choice([-2, 0, 1, 1, 2, 2, 3, 4, 5])}"
            ),
            "quantity": self.pick(Decimal("0.5"), Decimal(0), Decimal(3)),
        }

    def deep_recipes(self) -> list[dict]:
        """Generate a deep BOM chain ending in raw materials, and a long cycle with one incoming edge."""
        chain = [f"C{level}" for level in range(25)]
        cycle = self.random.sample([f"O{index}" for index in range(20)], 20)
        edges = [
            *pairwise(chain),
            *((code, "salt") for code in chain[:-1]),
            *pairwise(["tail", *cycle, cycle[0]]),
        ]
        lines = [
            {
                "pr_key": key,
                "workstation_id": 9,
                "item_id": item,
                "material_id": material,
                "quantity": Decimal("1.5"),
            }
            for key, (item, material) in enumerate(edges, 1000)
        ]
        return [
            self.change(line, self.lsns[0], next(self.seqvals), 2) for line in lines
        ]

    def linked_transactions(self) -> list[dict]:
        """Generate transactions that each share a line item with the next, first in LSN order, then in random order."""
        ascending_lsns = [
            _BOUNDARY_LSNS[3] - 2,
            *(_BOUNDARY_LSNS[3] + offset for offset in range(10, 14)),
        ]
        lsn_chain = ascending_lsns + self.random.sample(
            range(_BOUNDARY_LSNS[1] + 10, _BOUNDARY_LSNS[1] + 50), 40
        )
        return [
            self.change({**self.line(), "pr_key": key}, lsn, next(self.seqvals), 4)
            for key, lsn_pair in enumerate(pairwise(lsn_chain), 1000)
            for lsn in lsn_pair
        ]

    def commits(self) -> list[dict]:
        rows = []
        for connection_id in ("pos", "acc"):
            for lsn in self.lsns:
                days = (lsn - _LOG_START) / 2**52 + self.random.choice([0, 0, 0, -6, 3])
                end = datetime(2024, 1, 1) + timedelta(
                    days=self.random.choice([days, days, round(days)])
                )
                if lsn <= _LOG_END and self.random.random() < 0.95:
                    times = {
                        "tran_begin_time": self.pick(end - timedelta(seconds=0.25)),
                        "tran_end_time": end,
                    }
                    rows.append(
                        {
                            "start_lsn": _encode_lsn(lsn),
                            "connection_id": connection_id,
                            **times,
                        }
                    )
        return rows

    def export_line(self, line_id: int) -> dict:
        convert_case = self.random.choice([str.lower, str.upper])
        fields = {
            "__$start_lsn": convert_case(
                _encode_lsn(self.random.choice(self.lsns[::12])).hex()
            ),
            "__$seqval": convert_case(
                _encode_lsn(self.random.choice([0xAB, 0x9C])).hex()
            ),
            "__$operation": self.random.randint(1, 4),
            "area_id": self.random.choice(["1", "12"]),
            "dinner_table_id": self.random.choice(["23", "3"]),
            "workstation_id": self.random.choice(_OUTLETS),
            "caption": self.pick(*_TEXTS),
            "seats": self.pick(-1, 4, 2**31 - 1),
            "status": self.pick("free", "\\"),
            "min_spend": self.pick(10, 12.5, "12.5", [1], {"a": 1}, True),
        }
        name = self.random.choice(list(fields))
        if self.random.random() < 0.3:
            fields[name] = self.random.choice(
                [None, "4", 2.0, 5, 2**31, 2**63, True, [], "0" * 19, "0" * 20 + "\n"]
            )
        elif self.random.random() < 0.1:
            del fields[name]
        text = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
        if self.random.random() < 0.1:
            text = self.random.choice(
                [
                    None,
                    "",
                    "  ",
                    "\t",
                    text[:-9],
                    text + "x",
                    text * 2,
                    f"[{text}]",
                    "null",
                ]
            )
        landed_at = datetime(2024, 1, 1) + timedelta(
            days=self.random.randrange(0, 32, 3)
        )
        return {
            "line_id": line_id,
            "file_name": f"{landed_at:%d}.jsonl",
            "landed_at": landed_at,
            "line_text": text,
        }


def _build_specs() -> list[dict]:
    def state_json(lsn: str) -> str:
        return json.dumps({"last_lsn": lsn})

    rows = [
        (
            "pos",
            "dbo.SALE",
            "a/../b",
            "SALE *",
            ["PR_KEY", "pr_key"],
            None,
            state_json(SNAPSHOT_POSITION.upper()),
        ),
        (
            "pos",
            "dbo.MENU_ITEM",
            "outlets",
            "ITEM",
            ["Item_Id", "WORKSTATION_ID"],
            True,
            f'["{FIRST_CUTOFF}"]',
        ),
        (
            "acc",
            "dbo.STOCK",
            "books",
            "ITEM",
            ["workstation_id", "item_id"],
            True,
            state_json(FIRST_CUTOFF),
        ),
        (
            "acc",
            "dbo.LEDGER",
            "books",
            "",
            ["PR_KEY_LEDGER"],
            True,
            '{"last_lsn": 12345678901234567890}',
        ),
        ("acc", "dbo.BOM", "books", "ahead", ["PR_KEY"], True, state_json("f" * 20)),
        ("acc", "dbo.BOM", "books", "taken", ["PR_KEY"], False, state_json("0" * 20)),
        ("acc", "dbo.STOCK", "books", "taken", ["PR_KEY"], True, None),
        ("acc", "dbo.STOCK", None, "STOCK", ["PR_KEY"], True, None),
        ("acc", "dbo.STOCK", "bad", "envelope key", ["raw_seqval"], True, None),
        ("acc", "dbo.STOCK", "bad", "null in key", ["PR_KEY", None], True, None),
        ("acc", "dbo.STOCK", "bad", "no key", None, True, None),
        ("acc", "dbo.SALE", "bad", "other connection", ["PR_KEY"], True, None),
        ("ACC", "dbo.STOCK", "bad", "misspelt connection", ["PR_KEY"], True, None),
    ]
    columns = [
        "connection_id",
        "source_table",
        "target_dataset",
        "target_table",
        "primary_key",
        "active",
        "state_json",
    ]
    return [
        {"spec_id": spec_id, **dict(zip(columns, row, strict=True))}
        for spec_id, row in enumerate(rows)
    ][::-1]


def _build_capture_instances() -> list[dict]:
    """Build capture instances where the sale table's highest `min_lsn` equals the LSN of its later extract."""
    min_lsns = [
        ("pos", None),
        ("pos", _encode_lsn(1)),
        ("pos", bytes.fromhex(SECOND_CUTOFF)),
        ("acc", b"\xff" * 10),
    ]
    return [
        {
            "instance_id": instance_id,
            "connection_id": connection_id,
            "capture_instance": "dbo_SALE",
            "min_lsn": min_lsn,
        }
        for instance_id, (connection_id, min_lsn) in enumerate(min_lsns)
    ]


def write_edge_case_tables(output_dir: Path, schemas_from: str, seed: int = 1) -> None:
    """Write the tables to `output_dir`, using the schemas of the matching tables in the `schemas_from` directory."""
    gen = _DataGenerator(seed)
    menu_key = ["item_id", "workstation_id"]
    line_changes = gen.feed(gen.line, ["pr_key"], 400, gen.linked_transactions())
    tables = {
        "sale_snapshot": gen.snapshot([gen.bill() for _ in range(70)], ["pr_key"]),
        "sale_changes": gen.feed(gen.bill, ["pr_key"], 300),
        "sale_detail_snapshot": gen.snapshot(
            [gen.line() for _ in range(40)] + line_changes[:150], ["pr_key"]
        ),
        "sale_detail_changes": line_changes,
        "menu_item_snapshot": gen.snapshot(
            [gen.menu_item() for _ in range(30)], menu_key
        ),
        "menu_item_changes": gen.feed(gen.menu_item, ["workstation_id"], 500),
        "ledger_changes": gen.feed(gen.entry, ["pr_key_ledger"], 250),
        "stock_changes": gen.feed(gen.balance, ["pr_key"], 400),
        "bom_changes": gen.feed(gen.recipe_line, ["pr_key"], 350, gen.deep_recipes()),
        "log_commits": gen.commits(),
        "dinner_table_export": [gen.export_line(line_id) for line_id in range(600)],
        "table_specs": _build_specs(),
        "sale_extract": gen.snapshot([gen.bill() for _ in range(80)], ["pr_key"]),
        "capture_instances": _build_capture_instances(),
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{schemas_from}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
