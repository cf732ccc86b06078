"""Parallel JDBC reads from a live database with change data capture (CDC).

Expects SQL Server's CDC tables: `cdc.<schema>_<table>_CT` for each table's changes,
`cdc.lsn_time_mapping` for transactions, and `cdc.change_tables` for the minimum retained LSNs.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DecimalType, IntegralType

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.envelope import (
    COMMIT_TIME,
    ENVELOPE,
    LSN,
    SOURCE_PREFIX,
    source_name,
)
from mirrorlog.functions.positions import (
    WHOLE_LOG,
    ZERO_POSITION,
    LogRange,
    format_position,
    to_hex,
)

logger = logging.getLogger(__name__)

_COMMIT_LOG = '"cdc"."lsn_time_mapping"'
_CAPTURE_INSTANCES = '"cdc"."change_tables"'


@dataclass(frozen=True)
class Dialect:
    """Database-specific formats for SQL literals that have no JDBC escape syntax."""

    binary_literal: str
    text_literal: str

    def literal(self, value: object) -> str:
        match value:
            case str():
                return self.text_literal.format(value.replace("'", "''"))
            case bytes() | bytearray():
                return self.binary_literal.format(value.hex())
            case datetime():
                return f"{{ts '{value.isoformat(' ')}'}}"
            case date():
                return f"{{d '{value}'}}"
        return str(value)


SQL_SERVER = Dialect(binary_literal="0x{}", text_literal="N'{}'")
STANDARD_SQL = Dialect(binary_literal="X'{}'", text_literal="'{}'")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_table_name(table: str) -> str:
    return ".".join(map(_quote_identifier, table.split(".")))


def capture_instance(table: str) -> str:
    """Return the CDC capture instance name for `schema.table`."""
    return table.replace(".", "_")


def _get_change_table_name(table: str) -> str:
    return f'"cdc".{_quote_identifier(capture_instance(table) + "_CT")}'


def compute_equal_width_boundaries(
    lower: int, upper: int, num_partitions: int
) -> list[int]:
    """Return sorted boundaries that split `lower` to `upper` into at most `num_partitions` equal-width ranges."""
    return sorted(
        {
            lower + (upper - lower) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )


@dataclass(frozen=True)
class JdbcSource:
    """A `ChangeSource` that opens up to `connections` JDBC connections per read.

    `properties` are Spark JDBC options, such as `user` and `password`. Snapshot partitions are not read at a
    consistent point in time. This is safe because a sync records its LSN first, and the next run applies
    all changes after that LSN.
    """

    is_live: ClassVar[bool] = True

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> Dialect:
        return SQL_SERVER if self.url.startswith("jdbc:sqlserver:") else STANDARD_SQL

    def columns(self, table: str) -> list[str]:
        return [
            name
            for name in self._read(_get_change_table_name(table)).columns
            if not name.startswith(SOURCE_PREFIX)
        ]

    def snapshot(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        return self._read(
            _quote_table_name(table),
            self._snapshot_pieces(_quote_table_name(table), keys),
        )

    def snapshot_position(self, table: str) -> None:
        return None

    def changes(self, table: str, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        changes_df = self._read_range(
            _get_change_table_name(table), source_name(LSN), lsn_range
        )
        envelope = set(map(source_name, ENVELOPE))
        return changes_df.drop(
            *(
                c
                for c in changes_df.columns
                if c.startswith(SOURCE_PREFIX) and c not in envelope
            )
        )

    def commits(self, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        commits_df = self._read_range(_COMMIT_LOG, "start_lsn", lsn_range)
        return commits_df.select(
            to_hex("start_lsn"), "tran_begin_time", "tran_end_time"
        ).toDF(LSN, "begin_time", COMMIT_TIME)

    def log_end(self) -> str:
        (max_lsn,) = self._one_row(
            f'SELECT MAX("start_lsn") AS "log_end" FROM {_COMMIT_LOG}'
        )
        return max_lsn.hex() if max_lsn else ZERO_POSITION

    def oldest_position(self, table: str) -> str | None:
        return self.retention_floor(table)

    def retention_floor(self, table: str) -> str | None:
        instance = capture_instance(table).replace("'", "''")
        row = self._one_row(
            f"""SELECT "start_lsn" FROM {_CAPTURE_INSTANCES} WHERE "capture_instance" = '{instance}'"""
        )
        if row is None:
            raise ConfigurationError(
                f"the database does not capture the changes of {table!r}"
            )
        return row[0].hex() if row[0] else None

    def range_condition(self, column: str, lsn_range: LogRange) -> str:
        """Build a SQL predicate for `lsn_range` that can use the database index on `column`."""
        bounds = ((">", lsn_range.after), ("<=", lsn_range.upto))
        literal = self.dialect.binary_literal.format
        return (
            " AND ".join(
                f"{_quote_identifier(column)} {op} {literal(lsn)}"
                for op, lsn in bounds
                if lsn
            )
            or "1=1"
        )

    def _read_range(self, relation: str, column: str, lsn_range: LogRange) -> DataFrame:
        min_lsn, max_lsn = self._extremes(
            relation, column, self.range_condition(column, lsn_range)
        )
        boundaries = (
            compute_equal_width_boundaries(
                int(min_lsn.hex(), 16), int(max_lsn.hex(), 16), self.connections
            )
            if min_lsn
            else []
        )
        subranges = lsn_range.cut_at(*map(format_position, boundaries))
        return self._read(
            relation, [self.range_condition(column, subrange) for subrange in subranges]
        )

    def _snapshot_pieces(self, relation: str, keys: Sequence[str]) -> list[str] | None:
        """Build range predicates on a key column, preferably a numeric one, that cover each row exactly once.

        Only key columns are safe: a concurrent update to another column could move a row between partitions mid-read.
        """
        schema = self._read(relation).schema
        numeric_keys = [
            key
            for key in keys
            if isinstance(schema[key].dataType, IntegralType | DecimalType)
        ]
        if numeric_keys:
            lower, upper = self._extremes(relation, numeric_keys[0])
            boundaries = (
                compute_equal_width_boundaries(int(lower), int(upper), self.connections)
                if lower is not None
                else []
            )
            return _build_partition_predicates(
                _quote_identifier(numeric_keys[0]), boundaries
            )
        if keys:
            return _build_partition_predicates(
                _quote_identifier(keys[0]),
                self._quantiles(relation, _quote_identifier(keys[0])),
            )
        logger.warning(
            "%s is read over one connection, since no key was given to divide it by",
            relation,
        )
        return None

    def _quantiles(self, relation: str, column: str) -> list[str]:
        """Return quantiles of any column type as SQL literals, computed in the database to respect its collation."""
        (row_count,) = self._one_row(
            f'SELECT SUM(CAST(1 AS BIGINT)) AS "n" FROM {relation}'
        )
        offset = max(0, int(row_count or 0) // self.connections - 1)
        boundaries = []
        while len(boundaries) < self.connections - 1:
            predicate = (
                f"{column} > {boundaries[-1]}"
                if boundaries
                else f"{column} IS NOT NULL"
            )
            boundary_row = self._one_row(
                f"SELECT {column} FROM {relation} WHERE {predicate} ORDER BY {column}"
                f" OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if boundary_row is None:
                break
            boundaries.append(self.dialect.literal(boundary_row[0]))
        return boundaries

    def _extremes(self, relation: str, column: str, condition: str = "1=1") -> Row:
        name = _quote_identifier(column)
        return self._one_row(
            f'SELECT MIN({name}) AS "lo", MAX({name}) AS "hi" FROM {relation} WHERE {condition}'
        )

    def _one_row(self, query: str) -> Row | None:
        return self._read(f"({query}) answer").first()

    def _read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


def _build_partition_predicates(
    column: str, boundaries: Sequence[int | str]
) -> list[str] | None:
    if not boundaries:
        return None
    inner_predicates = [
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"({column} <= {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} > {boundaries[-1]}",
    ]
