"""Arithmetic on timestamps without a time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` convert through the session time zone, which shifts results
around daylight-saving transitions. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    minute,
    substring_index,
    to_date,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _exact_seconds(start_col: str, end_col: str) -> Column:
    return (col(end_col) - col(start_col)).cast("decimal(20,6)")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds from `start_col` to `end_col`, including fractional seconds."""
    return _exact_seconds(start_col, end_col).cast("double")


def microseconds_between(start_col: str, end_col: str) -> Column:
    return (_exact_seconds(start_col, end_col) * 1_000_000).cast("long")


def period_start(time: str, minutes: Column | int) -> Column:
    """Floor `time` to the start of its interval, using intervals of `minutes` aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    offset = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return to_date(time).cast("timestamp_ntz") + offset


def to_second_text(time: str) -> Column:
    """Format `time` as 'yyyy-MM-dd HH:mm:ss'."""
    return substring_index(col(time).cast("string"), ".", 1)
