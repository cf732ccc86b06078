"""Streaming jobs that maintain replicas, history tables and change archives."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mirrorlog.functions.envelope import LOG_ORDER, SYNC_DATE, SYNC_TIME
from mirrorlog.functions.positions import LogRange
from mirrorlog.functions.times import timestamp_ntz_literal
from mirrorlog.jobs.chain import (
    ACCOUNTING_TABLES,
    DINING_TABLES,
    IN_ORDER,
    LINES,
    MENU,
    OUT_OF_ORDER,
    STOCK,
    ChainDataset,
    ChainTable,
)
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.plans.export_sync import ExportSync
from mirrorlog.session import new_workspace_path
from mirrorlog.sinks.table import Table
from mirrorlog.streaming.journal import ChangeArchive
from mirrorlog.streaming.replay import ReplayedSource, replay_feed, replay_lines
from mirrorlog.streaming.replication import HistorySink
from mirrorlog.streaming.table_stream import TableStream, follow_tables


def _replicate_via_streams(
    chain: ChainDataset, tables: Sequence[ChainTable], log_ranges: Sequence[LogRange]
) -> dict[ChainTable, DataFrame]:
    """Replay the change feeds one log range at a time, run the streams after each, and return the replicas."""
    warehouse = chain.warehouse()
    replay = ReplayedSource(
        chain.source(tables[0].connection), new_workspace_path(chain.spark, "inbox")
    )
    streams = [TableStream(replay.source, warehouse, table.spec()) for table in tables]
    for log_range in log_ranges:
        replay.land([table.source_table for table in tables], log_range)
        follow_tables(streams)
    return {
        table: stream.replica.read()
        for table, stream in zip(tables, streams, strict=True)
    }


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the bill lines replica from a change stream, starting from the initial snapshot."""
    return _replicate_via_streams(ChainDataset(spark, data_dir), [LINES], IN_ORDER)[
        LINES
    ]


def stream_multi_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all accounting replicas in one streaming job, handling late-arriving changes in each feed."""
    chain = ChainDataset(spark, data_dir)
    replicas = _replicate_via_streams(chain, ACCOUNTING_TABLES, OUT_OF_ORDER)
    output_columns = ["workstation_id", "modified_at", *LOG_ORDER]
    return chain.per_feed(
        replicas,
        lambda table: replicas[table].selectExpr(
            f"{table.keys[0]} AS row_key", *output_columns
        ),
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dining table JSON exports as they arrive, including `min_spend`, which only newer records have."""
    root = new_workspace_path(spark, "dining-table-stream")
    sync = ExportSync.under(
        spark, root, replace(DINING_TABLES, extras={"min_spend": "double"})
    )
    lines = ChainDataset(spark, data_dir).export_lines()
    before_jan_11, before_jan_21 = (
        col("landed_at") < timestamp_ntz_literal(datetime(2024, 1, day))
        for day in (11, 21)
    )
    replay_lines(
        [
            lines.filter(before_jan_11),
            lines.filter(~before_jan_11 & before_jan_21),
            lines.filter(~before_jan_21),
        ],
        sync,
        root,
    )
    return sync.replica.read().drop(SYNC_TIME, SYNC_DATE)


def stream_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the menu history table from a stream, inserting late-arriving changes between existing versions."""
    chain = ChainDataset(spark, data_dir)
    root = new_workspace_path(spark, "menu-history")
    history = HistorySink(Table(spark, f"{root}/history"), MENU.keys)
    columns = [*MENU.keys, "item_name", "unit_price", "is_active", *LOG_ORDER]
    replay_feed(
        [chain.changes(MENU, log_range).select(*columns) for log_range in OUT_OF_ORDER],
        history,
        root,
        prepare=lambda stream: filter_not_null(stream, MENU.keys),
    )
    return history.read()


def stream_change_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated stock changes with their commit times, preserving them past the source's retention."""
    chain = ChainDataset(spark, data_dir)
    root = new_workspace_path(spark, "stock-archive")
    archive = ChangeArchive(
        spark, f"{root}/archive", chain.source(STOCK.connection).commits
    )
    replay_feed(
        [chain.changes(STOCK, log_range) for log_range in IN_ORDER], archive, root
    )
    return archive.table.read()
