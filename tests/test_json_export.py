"""Test JSON export parsing and sync. All input lines are synthetic, and most are deliberately malformed."""

import math

import pytest

from mirrorlog.plans.export_sync import ExportSync
from mirrorlog.session import create_small_df
from mirrorlog.sources.json_export import ExportSchema, profile_json_fields, parse_lines
from tests.building import SimulatedCrash, crash, day
from tests.comparing import assert_rows

SCHEMA = ExportSchema(
    key={"id": "bigint"},
    values={"name": "string", "seats": "int", "open": "boolean"},
    extras={"spend": "double"},
)
LSN_JSON = '"' + "0" * 18 + 'aB"'


def line(
    extra_fields: str = "", *, lsn: str = LSN_JSON, operation: str = "2", key: str = "1"
) -> str:
    return f'{{"__$start_lsn":{lsn},"__$seqval":{LSN_JSON},"__$operation":{operation},"id":{key}{extra_fields}}}'


def make_lines_df(spark, lines):
    return create_small_df(
        spark, [("file", text) for text in lines], "file_name string, line_text string"
    )


LINES_BY_REASON = {
    None: [
        line(),
        f" {line()}\t",
        line(',"name":null,"seats":-0,"open":false,"other":{"id":[]},"spend":"x"'),
        line(',"Seats":"names match exactly"'),
        line(',"seats":"many","seats":2'),
        line(key="-9223372036854775808"),
        line(',"name":"' + '\\"' * 40_000 + '"'),
    ],
    "blank": [None, "", "   "],
    "bad_json": [
        "\t",
        "null",
        '"text"',
        line()[:-1],
        line() + "x",
        line() + line(),
        line() + "," + line(),
        line() + ',{"end":0}]',
        f"[{line()}]",
        line().replace('"', "'"),
        line(","),
        line(',"spend":NaN'),
        line(',"name":"\\x"'),
        line(key="01"),
        '{"name":"' + '\\"' * 40_000,
    ],
    "bad_position": [
        "{}",
        line(lsn="null"),
        line(lsn="1" * 20),
        line(lsn='"' + "0" * 20 + '\\n"', operation="9"),
    ],
    "bad_operation": [
        line(operation=code) for code in ("0", "5", '"2"', "2.0", "2e0", "true", "null")
    ],
    "bad_key": [
        line(key=key)
        for key in ('"1"', "1.0", "1E2", "9223372036854775808", "null", "[1]")
    ],
    "bad_type": [
        line(f",{field}")
        for field in ('"seats":2147483648', '"seats":"4"', '"name":7', '"open":1')
    ],
}


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    expected = [
        (text, reason) for reason, lines in LINES_BY_REASON.items() for text in lines
    ]
    parsed_df = parse_lines(
        make_lines_df(spark, [text for text, _ in expected]), SCHEMA
    )
    assert_rows(parsed_df.select("line_text", "reason"), expected)


def test_parse_lines_decodes_values_and_nulls_extras_on_type_mismatch(spark):
    lines = [
        line(',"n\\u0061me":"s\\u00e9\\ud83d\\ude00\\":\\\\","spend":1e2'),
        line(',"name":"","spend":"12"'),
        line(',"name":"null","spend":1e999'),
    ]
    assert_rows(
        parse_lines(make_lines_df(spark, lines), SCHEMA).selectExpr(
            "name", "spend", "right(cdc_start_lsn, 2)"
        ),
        [('sé😀":\\', 100.0, "ab"), ("", None, "ab"), ("null", math.inf, "ab")],
    )


def test_profile_json_fields_distinguishes_all_json_types(spark):
    text = (
        '{"a":1,"a":"1","b":2.0,"c":1e2,"d":'
        + "9" * 60
        + ',"e":[],"f":{"g":1},"":true,"id":null}'
    )
    lines_df = create_small_df(
        spark,
        [(text, day(1)), (text + "x", day(2))],
        "line_text string, at timestamp_ntz",
    )
    expected_types = {
        "a": "string",
        "b": "number",
        "c": "number",
        "d": "integer",
        "e": "array",
        "f": "object",
        "": "boolean",
    }
    assert_rows(
        profile_json_fields(lines_df, SCHEMA, "at"),
        [
            (name, json_type, 1, day(1), day(1), name == "id")
            for name, json_type in {**expected_types, "id": "null"}.items()
        ],
    )


def test_quarantine_is_idempotent_on_restart_and_ties_are_broken_across_batches(
    spark, tmp_path, monkeypatch
):
    sync = ExportSync.under(spark, str(tmp_path), SCHEMA)
    first_batch_df = make_lines_df(spark, ["oops", "oops", line(',"name":"b"')])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sync.replica, "merge", crash)
        sync(first_batch_df, "0")
    sync(first_batch_df, "0")
    sync(make_lines_df(spark, [line(',"name":"c"')]), "1")
    sync(make_lines_df(spark, [line(',"name":"a"')]), "2")
    assert_rows(sync.quarantine.read(), [("file", "bad_json", "oops")] * 2)
    assert_rows(sync.replica.read().select("id", "name"), [(1, "c")])
