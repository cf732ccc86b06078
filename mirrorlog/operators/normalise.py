"""Normalise source rows to the format used for staging and storage.

Conversions depend only on the schema, never on the data, so all batches of a table get the same types
and decimals, large integers and nulls are preserved.
"""

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from mirrorlog.functions.columns import quote
from mirrorlog.functions.envelope import (
    END_LSN,
    ENVELOPE,
    INSERT,
    LSN,
    MASK,
    OPERATION,
    SEQVAL,
    SOURCE_PREFIX,
    STORED_PREFIX,
    SYNC_DATE,
    SYNC_TIME,
    source_name,
)
from mirrorlog.functions.positions import POSITION_BYTES
from mirrorlog.functions.times import timestamp_ntz_literal

# Storage types of the system columns that the sync adds to a table.
SYSTEM_TYPES = {
    LSN: "string",
    END_LSN: "string",
    SEQVAL: "string",
    OPERATION: "bigint",
    MASK: "string",
    SYNC_TIME: "timestamp_ntz",
}

# Snapshot rows are inserts at log position zero, so any real change supersedes them.
SNAPSHOT_ENVELOPE = {
    LSN: bytes(POSITION_BYTES),
    SEQVAL: bytes(POSITION_BYTES),
    OPERATION: INSERT,
    MASK: bytes(1),
}


def with_snapshot_envelope(snapshot: DataFrame) -> DataFrame:
    """Add CDC envelope columns to snapshot rows so they share a code path with raw changes."""
    return snapshot.withColumns(
        {source_name(name): lit(value) for name, value in SNAPSHOT_ENVELOPE.items()}
    )


class _Field(NamedTuple):
    """A column being normalised, with the SQL expression that derives it from the source row."""

    name: str
    type: str
    sql: str


def _get_fields(rows: DataFrame) -> list[_Field]:
    return [_Field(name, column_type, quote(name)) for name, column_type in rows.dtypes]


def _select_fields(rows: DataFrame, fields: Iterable[_Field]) -> DataFrame:
    return rows.selectExpr(*(f"{field.sql} AS {quote(field.name)}" for field in fields))


def _rename_field(field: _Field) -> _Field:
    return field._replace(name=field.name.replace(SOURCE_PREFIX, STORED_PREFIX))


def _hex_encode_field(field: _Field) -> _Field:
    return (
        field._replace(type="string", sql=f"lower(hex({field.sql}))")
        if field.type == "binary"
        else field
    )


def _cast_field(field: _Field) -> _Field:
    target_type = SYSTEM_TYPES.get(
        field.name, "timestamp_ntz" if field.type == "timestamp" else field.type
    )
    return (
        field
        if target_type == field.type
        else field._replace(type=target_type, sql=f"CAST({field.sql} AS {target_type})")
    )


def rename_envelope(rows: DataFrame) -> DataFrame:
    """Replace the source's `__$` prefix with `cdc_`, since few query engines accept it in column names."""
    return _select_fields(rows, map(_rename_field, _get_fields(rows)))


def hex_encode_binary_columns(rows: DataFrame) -> DataFrame:
    """Encode all binary columns, including payload columns, as lower-case hex."""
    return _select_fields(rows, map(_hex_encode_field, _get_fields(rows)))


def cast_to_stored_types(rows: DataFrame) -> DataFrame:
    """Cast system columns to their storage types and timestamps to `timestamp_ntz`, keeping the wall-clock time."""
    return _select_fields(rows, map(_cast_field, _get_fields(rows)))


def normalise(raw_changes: DataFrame) -> DataFrame:
    """Rename, hex-encode and cast in one projection, returning the payload in table order followed by the envelope."""
    fields = [
        _cast_field(_hex_encode_field(_rename_field(field)))
        for field in _get_fields(raw_changes)
    ]
    payload = [field for field in fields if field.name not in ENVELOPE]
    return _select_fields(
        raw_changes,
        payload
        + [field for name in ENVELOPE for field in fields if field.name == name],
    )


def normalise_snapshot(snapshot: DataFrame) -> DataFrame:
    return normalise(with_snapshot_envelope(snapshot))


def current_sync_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone. It is read once per run so task retries write identical rows."""
    return spark.sql("VALUES (localtimestamp())").first()[0]


def with_sync_time(rows: DataFrame, sync_time: datetime | None = None) -> DataFrame:
    """Add the run's sync timestamp to all rows, defaulting to the current time."""
    return rows.withColumn(
        SYNC_TIME,
        timestamp_ntz_literal(sync_time or current_sync_time(rows.sparkSession)),
    )


def with_sync_date(rows: DataFrame) -> DataFrame:
    """Add the sync date column used to partition replicas."""
    return rows.withColumn(SYNC_DATE, to_date(SYNC_TIME))
