from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from mirrorlog.operators.normalise import (
    hex_encode_binary_columns,
    normalise,
    normalise_snapshot,
    cast_to_stored_types,
    rename_envelope,
    with_sync_date,
    with_sync_time,
)
from mirrorlog.session import create_small_df
from tests.building import feed
from tests.comparing import assert_rows


def test_source_prefix_is_replaced_anywhere_in_column_name(spark):
    df = create_small_df(spark, [], "`__$start_lsn` int, `a__$b` int, raw_material int")
    assert rename_envelope(df).columns == ["cdc_start_lsn", "acdc_b", "raw_material"]


def test_binary_column_is_hex_encoded_when_first_value_is_null(spark):
    df = create_small_df(
        spark,
        [(None, "nan"), (b"", "None"), (b"\x00\xab", None)],
        "`a.b` binary, text string",
    )
    assert_rows(
        hex_encode_binary_columns(df), [(None, "nan"), ("", "None"), ("00ab", None)]
    )


def test_system_columns_and_zoned_timestamps_are_cast_to_stored_types(strained):
    df = strained.sql(
        "SELECT 4 AS cdc_operation, NULL AS cdc_end_lsn, TIMESTAMP '2024-07-01 12:00:00' AS t, 1 AS n"
    )
    cast_df = cast_to_stored_types(df)
    assert [dtype for _, dtype in cast_df.dtypes] == [
        "bigint",
        "string",
        "timestamp_ntz",
        "int",
    ]
    assert_rows(cast_df, [(4, None, datetime(2024, 7, 1, 12), 1)])


def test_snapshot_rows_become_inserts_at_position_zero_with_values_preserved(spark):
    values = (Decimal("1234567890123456789012345678.0123456789"), 2**53 + 1, [1, None])
    schema = "`unit price` decimal(38,10), `order` bigint, rn array<int>"
    df = create_small_df(spark, [values, (None, None, None)], schema)
    envelope = ("0" * 20, "0" * 20, 2, "00")
    assert_rows(
        normalise_snapshot(df), [values + envelope, (None, None, None, *envelope)]
    )


def test_normalise_is_idempotent(spark):
    normalised_df = feed(spark, [(255, 1, 4, 7, "x")])
    assert normalised_df.columns == [
        "id",
        "v",
        "cdc_start_lsn",
        "cdc_seqval",
        "cdc_operation",
        "cdc_update_mask",
    ]
    assert_rows(
        normalise(normalised_df), [(7, "x", "0" * 18 + "ff", "0" * 19 + "1", 4, "03")]
    )


def test_explicit_sync_time_is_independent_of_session_time_zone(strained):
    sync_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    assert_rows(
        with_sync_date(with_sync_time(strained.range(1), sync_time)),
        [(0, sync_time, date(2024, 3, 10))],
    )


def test_sync_time_defaults_to_now_and_is_stable_across_actions(spark):
    df = with_sync_time(spark.range(1))
    assert abs(
        df.first().sync_time.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=5)
    assert df.first() == df.first()
