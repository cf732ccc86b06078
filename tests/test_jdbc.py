"""Tests for the JDBC source, run in-process against the Derby engine bundled with Spark."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from mirrorlog import JdbcSource, LogRange, SyncMode, TableSpec, TableSync, Warehouse
from mirrorlog.errors import ConfigurationError, LogGapError
from mirrorlog.functions.positions import ZERO_POSITION, format_position
from tests.comparing import assert_rows

LSN_SQL_TYPE = "CHAR(10) FOR BIT DATA"
PAYLOAD_DDL = '"Id" BIGINT, "unit price" DECIMAL(31, 10), "at" TIMESTAMP, "token" VARCHAR(8) FOR BIT DATA'
PRICE = Decimal("123456789012345678901.0123456789")
SPEC = TableSpec("db", "dbo.T", "data", "T", "ID", soft_delete=True)


class Database:
    def __init__(self, spark) -> None:
        java = spark._jvm.java
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        self.execute = (
            java.sql.DriverManager.getConnection(f"{url};create=true")
            .createStatement()
            .execute
        )
        self.source = JdbcSource(spark, url, connections=4)
        cdc_columns_ddl = (
            f'"__$start_lsn" {LSN_SQL_TYPE}, "__$end_lsn" {LSN_SQL_TYPE}, "__$seqval" {LSN_SQL_TYPE}, "__$operation" INT,'
            ' "__$update_mask" VARCHAR(128) FOR BIT DATA'
        )
        time_columns_ddl = '"tran_begin_time" TIMESTAMP, "tran_end_time" TIMESTAMP'
        self.execute(f'CREATE TABLE "dbo"."T" ({PAYLOAD_DDL})')
        self.execute(
            f'CREATE TABLE "cdc"."dbo_T_CT" ({cdc_columns_ddl}, {PAYLOAD_DDL}, "__$command_id" INT)'
        )
        self.execute(
            f'CREATE TABLE "cdc"."lsn_time_mapping" ("start_lsn" {LSN_SQL_TYPE}, {time_columns_ddl})'
        )
        self.execute(
            f'CREATE TABLE "cdc"."change_tables" ("capture_instance" VARCHAR(99), "start_lsn" {LSN_SQL_TYPE})'
        )
        self.execute(
            f"""INSERT INTO "cdc"."change_tables" VALUES ('dbo_T', X'{ZERO_POSITION}')"""
        )

    def insert(self, *keys: int | str) -> None:
        for key in keys:
            self.execute(
                f"""INSERT INTO "dbo"."T" VALUES ({key}, {PRICE}, '2024-03-10 02:30:00.123456', X'00AB')"""
            )

    def capture(
        self, lsn: int, operation: int, key: int, *, committed: bool = True
    ) -> None:
        lsn_literal = f"X'{format_position(lsn)}'"
        self.execute(
            f"""INSERT INTO "cdc"."dbo_T_CT"
                VALUES ({lsn_literal}, NULL, {lsn_literal}, {operation}, X'0F', {key}, 1, NULL, NULL, 1)"""
        )
        if committed:
            self.execute(
                f"""INSERT INTO "cdc"."lsn_time_mapping" VALUES ({lsn_literal}, NULL, '2024-01-05 00:00:00')"""
            )


@pytest.fixture
def database(spark):
    return Database(spark)


def test_partitioned_snapshot_read_preserves_all_rows_and_values(database):
    database.insert("NULL", *range(-5, 30), 2**53 + 1)
    snapshot_df = database.source.snapshot("dbo.T", ["Id"])
    assert snapshot_df.rdd.getNumPartitions() == 4
    values = (PRICE, datetime(2024, 3, 10, 2, 30, 0, 123456), b"\x00\xab")
    assert_rows(
        snapshot_df, [(key, *values) for key in [None, *range(-5, 30), 2**53 + 1]]
    )


@pytest.mark.parametrize(
    ("kind", "literal"),
    [
        ("VARCHAR(9)", "'O''é {}'"),
        ("DATE", "'2024-01-{}'"),
        ("TIMESTAMP", "'2024-01-01 00:00:00.{}'"),
        (LSN_SQL_TYPE, "X'{}'"),
    ],
)
def test_snapshot_with_non_numeric_key_is_partitioned_evenly(database, kind, literal):
    database.execute(f'CREATE TABLE "dbo"."CODES" ("code" {kind})')
    values = ["NULL", *(literal.format(number) for number in range(10, 30))]
    database.execute(
        f'INSERT INTO "dbo"."CODES" VALUES {", ".join(f"({value})" for value in values)}'
    )
    snapshot_df = database.source.snapshot("dbo.CODES", ["code"])
    assert_rows(
        snapshot_df.selectExpr("spark_partition_id() AS piece")
        .groupBy("piece")
        .count(),
        enumerate([6, 5, 5, 5]),
    )
    assert snapshot_df.distinct().count() == len(values)


def test_change_range_read_is_partitioned_across_connections(database):
    lsns = [2**72 * step for step in range(120, 140)]
    for key, lsn in enumerate(lsns):
        database.capture(lsn, 2, key)
    changes_df = database.source.changes(
        "dbo.T", LogRange(format_position(lsns[2]), format_position(lsns[15]))
    )
    assert changes_df.rdd.getNumPartitions() == 4
    assert_rows(changes_df.select("Id"), [(key,) for key in range(3, 16)])


def test_sync_starts_from_empty_log_and_fails_after_log_purge(
    spark, database, tmp_path
):
    database.insert(1, 2)
    sync = TableSync(database.source, Warehouse(spark, str(tmp_path)), SPEC)
    assert sync.run().saved_lsn == ZERO_POSITION

    database.capture(0x7F, 1, 1)
    database.capture(0x80, 2, 3)
    database.capture(0x81, 2, 4, committed=False)
    assert sync.run().mode is SyncMode.MERGE
    assert_rows(
        sync.replica.read().select("Id", "token", "deleted_at"),
        [(1, None, datetime(2024, 1, 5)), (2, "00ab", None), (3, None, None)],
    )

    database.capture(0x99, 2, 5)
    database.execute(
        f"""UPDATE "cdc"."change_tables" SET "start_lsn" = X'{format_position(0x90)}'"""
    )
    with pytest.raises(LogGapError):
        sync.run()


def test_rejects_table_without_capture_instance(database):
    with pytest.raises(ConfigurationError):
        database.source.retention_floor("dbo.O'THER")


def test_sql_server_source_uses_native_binary_literals_and_hides_password(spark):
    # The URL and password are dummy test values.
    source = JdbcSource(
        spark, "jdbc:sqlserver://example.invalid", {"password": "made-up"}
    )
    assert (
        source.range_condition("lsn", LogRange(upto=ZERO_POSITION))
        == f'"lsn" <= 0x{ZERO_POSITION}'
    )
    assert "made-up" not in repr(source)
