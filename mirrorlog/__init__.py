"""Change data capture on Spark: keep analytical tables in sync with an operational database's transaction log."""

from mirrorlog.functions.positions import LogRange
from mirrorlog.plans.specs import TableSpec
from mirrorlog.plans.sync_job import RunReport, sync_tables
from mirrorlog.plans.table_sync import SyncMode, TableSync
from mirrorlog.session import build_session
from mirrorlog.sinks.warehouse import Warehouse
from mirrorlog.sources.jdbc import JdbcSource
from mirrorlog.sources.parquet import Extract, ParquetSource
from mirrorlog.streaming.table_stream import TableStream, follow_tables

__all__ = [
    "Extract",
    "JdbcSource",
    "LogRange",
    "ParquetSource",
    "RunReport",
    "SyncMode",
    "TableSpec",
    "TableStream",
    "TableSync",
    "Warehouse",
    "build_session",
    "follow_tables",
    "sync_tables",
]
