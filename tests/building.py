"""Test helpers for building small change feeds and sources. A change is a `(lsn, seqval, operation, *payload)` tuple."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.positions import LogRange, format_position
from mirrorlog.operators.normalise import normalise
from mirrorlog.session import create_small_df

PAYLOAD_SCHEMA = "id bigint, v string"


def day(day_of_month: int) -> datetime:
    return datetime(2024, 2, day_of_month)


def make_raw_feed(
    spark: SparkSession,
    changes: Iterable[Sequence],
    payload_schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    rows = [
        (lsn.to_bytes(10), seqval.to_bytes(10), operation, b"\x03", *values)
        for lsn, seqval, operation, *values in changes
    ]
    envelope_schema = "`__$start_lsn` binary, `__$seqval` binary, `__$operation` int, `__$update_mask` binary"
    return create_small_df(spark, rows, f"{envelope_schema}, {payload_schema}")


def feed(
    spark: SparkSession,
    changes: Iterable[Sequence],
    payload_schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    return normalise(make_raw_feed(spark, changes, payload_schema))


def replay_changes(changes: Iterable[Sequence]) -> list[tuple]:
    """Apply changes sequentially in log order and return the resulting `(id, v)` rows."""
    table = {}
    for _, _, operation, key, value in sorted(changes, key=lambda change: change[:3]):
        if operation == 1:
            table.pop(key, None)
        else:
            table[key] = value
    return list(table.items())


class InMemorySource:
    """A fake source with a single table, `dbo.T`, that tests can modify between runs."""

    is_live = True

    def __init__(
        self,
        spark: SparkSession,
        rows: Iterable[Sequence] = (),
        payload_schema: str = PAYLOAD_SCHEMA,
    ) -> None:
        self.spark = spark
        self.rows = list(rows)
        self.payload = payload_schema
        self.log: list[Sequence] = []
        self.end = 0
        self.floor: int | None = None

    def commit(self, *changes: Sequence) -> None:
        self.log += changes
        self.end = max(change[0] for change in self.log)

    def columns(self, table: str) -> list[str]:
        if table != "dbo.T":
            raise ConfigurationError(f"no table {table}")
        return create_small_df(self.spark, [], self.payload).columns

    def snapshot(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        return create_small_df(self.spark, self.rows, self.payload)

    def snapshot_position(self, table: str) -> None:
        return None

    def changes(self, table: str, lsn_range: LogRange) -> DataFrame:
        return make_raw_feed(self.spark, self.log, self.payload).filter(
            lsn_range.holds(col("__$start_lsn"))
        )

    def commits(self, lsn_range: LogRange) -> DataFrame:
        """Return a commit log in which the transaction at LSN n commits on day n."""
        rows = {
            (format_position(change[0]), None, day(change[0])) for change in self.log
        }
        schema = (
            "cdc_start_lsn string, begin_time timestamp_ntz, commit_time timestamp_ntz"
        )
        return create_small_df(self.spark, rows, schema)

    def log_end(self) -> str:
        return format_position(self.end)

    def oldest_position(self, table: str) -> str | None:
        return min((format_position(change[0]) for change in self.log), default=None)

    def retention_floor(self, table: str) -> str | None:
        return None if self.floor is None else format_position(self.floor)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_arguments, **_keywords) -> None:
    raise SimulatedCrash
