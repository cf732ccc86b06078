from datetime import datetime

import pytest
from pyspark.sql.functions import col

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.columns import resolve_columns
from mirrorlog.functions.masks import has_bit
from mirrorlog.functions.positions import (
    ZERO_POSITION,
    LogRange,
    format_position,
    parse_position,
)
from mirrorlog.functions.times import period_start, seconds_between, to_second_text
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows


def test_resolve_columns_is_case_insensitive():
    assert resolve_columns("ID", ["Id", "v"]) == ["Id"]
    assert resolve_columns(["V", "id", "v"], ["Id", "v"]) == ["v", "Id"]


@pytest.mark.parametrize("declared", [None, [], "other", ["id", None], ["id "]])
def test_resolve_columns_rejects_invalid_declarations(declared):
    with pytest.raises(ConfigurationError):
        resolve_columns(declared, ["id"])


@pytest.mark.parametrize(
    "text",
    [None, 7, "", "0" * 19, "0" * 21, "0" * 20 + "\n", "0x" + "0" * 18, "٠" * 20],
)
def test_parse_position_requires_exactly_twenty_hex_digits(text):
    assert parse_position(text) is None


def test_log_range_rejects_invalid_position():
    with pytest.raises(ValueError, match="not a position"):
        LogRange(upto="0001FF38000000000000")


def test_log_range_compares_lsns_as_unsigned_80_bit_values(spark):
    lsns = [1, 0x7F, 0x80, 2**63, 2**64 + 1, 2**79, 2**80 - 1]
    df = create_small_df(
        spark,
        [(i, lsn.to_bytes(10)) for i, lsn in enumerate(lsns)],
        "place int, lsn binary",
    )

    def get_matching_indices(log_range: LogRange) -> list[int]:
        return sorted(
            row.place for row in df.filter(log_range.holds(col("lsn"))).collect()
        )

    subranges = LogRange().cut_at(format_position(0x7F), format_position(2**79))
    assert [get_matching_indices(subrange) for subrange in subranges] == [
        [0, 1],
        [2, 3, 4, 5],
        [6],
    ]
    assert get_matching_indices(
        LogRange.starting_at(format_position(2**63), format_position(2**63))
    ) == [3]
    assert get_matching_indices(LogRange.starting_at(ZERO_POSITION)) == list(range(7))


def test_has_bit_indexes_from_least_significant_bit_for_any_mask_length(spark):
    cases = [
        (mask, bit)
        for mask in ["", "00", "17", "0100", "a5" + "00" * 16 + "01"]
        for bit in range(150)
    ]
    df = create_small_df(spark, cases, "mask string, bit int")
    expected = [
        (mask, bit, bool(int(mask or "0", 16) >> bit & 1)) for mask, bit in cases
    ]
    assert_rows(df.withColumn("set", has_bit(col("mask"), col("bit"))), expected)


def test_time_arithmetic_ignores_daylight_saving(strained):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 44, 59, 500000)
    df = create_small_df(
        strained,
        [(new_york_dst_gap_time, datetime(2024, 3, 10, 4))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows(
        df.select(
            seconds_between("a", "b"),
            period_start("a", 30),
            period_start("a", 1440),
            to_second_text("a"),
        ),
        [
            (
                4500.5,
                datetime(2024, 3, 10, 2, 30),
                datetime(2024, 3, 10),
                "2024-03-10 02:44:59",
            )
        ],
    )
