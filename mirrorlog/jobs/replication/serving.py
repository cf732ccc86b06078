"""Jobs for replicas shared with other readers and writers: catalog publishing, reloads and erasure requests."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mirrorlog.errors import LogGapError
from mirrorlog.functions.envelope import LOG_ORDER, LSN, SYNC_DATE, is_delete
from mirrorlog.functions.positions import ZERO_POSITION, LogRange
from mirrorlog.jobs.chain import (
    BILLS,
    FIRST_CUTOFF,
    MENU,
    SECOND_CUTOFF,
    SNAPSHOT_POSITION,
    STOCK,
    ChainDataset,
    run_time,
)
from mirrorlog.operators.frames import union_all, union_labelled
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.plans.erasure import IS_ERASED, Erasure
from mirrorlog.plans.table_sync import SyncMode, TableSync
from mirrorlog.session import map_concurrently
from mirrorlog.sinks.table import Table
from mirrorlog.streaming.journal import ChangeJournal

logger = logging.getLogger(__name__)

_PUBLISHED_TABLES = {"outlets.SALE": BILLS, "outlets.ITEM": MENU, "books.ITEM": STOCK}


def published_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three replicas as `dataset.table` and return their statistics, queried with SQL after each run."""
    chain = ChainDataset(spark, data_dir)
    scratch = ScratchStore(spark)
    warehouse = chain.warehouse(publish=True)

    def sync_and_compute_stats(name: str) -> DataFrame:
        table, (dataset, target) = _PUBLISHED_TABLES[name], name.split(".")
        spec = replace(
            table.spec(staged=False), target_dataset=dataset, target_table=target
        )
        sync = TableSync(chain.source(table.connection), warehouse, spec)
        run_stats = []
        for run_no, bound in enumerate(
            [ZERO_POSITION, FIRST_CUTOFF, chain.feed_end(table)], 1
        ):
            sync.run(bound, run_time(run_no))
            daily_stats = spark.sql(
                f"""SELECT {run_no} AS run_no, '{name}' AS target_name, {SYNC_DATE}, count(*) AS row_count,
                           max(modified_at) AS last_modified, max({LSN}) AS last_lsn
                    FROM {name} GROUP BY {SYNC_DATE}"""
            )
            run_stats.append(scratch.save(daily_stats))
        return union_all(run_stats)

    return union_all(map_concurrently(spark, sync_and_compute_stats, _PUBLISHED_TABLES))


def reload_after_log_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the bills, falling back to a reload from a newer extract if the source has purged required changes.

    `sync_mode` reports whether the sync merged, reloaded, or stopped because the extract was also too old.
    """
    chain = ChainDataset(spark, data_dir)
    warehouse = chain.warehouse()
    spec = BILLS.spec(staged=False)
    source = replace(
        chain.source(BILLS.connection),
        capture_instances=chain.path("capture_instances"),
    )
    extract = replace(
        source.tables[spec.source_table],
        snapshot=chain.path("sale_extract"),
        snapshot_position=SECOND_CUTOFF,
    )
    sync = TableSync(source, warehouse, spec)
    extract_sync = TableSync(
        replace(source, tables={spec.source_table: extract}), warehouse, spec
    )
    sync.run(SNAPSHOT_POSITION, run_time(1))

    outcome = "stopped"
    for mode, run_sync in (
        (SyncMode.MERGE, sync.run),
        (SyncMode.RELOAD, extract_sync.reload),
    ):
        try:
            run_sync(sync_time=run_time(2))
        except LogGapError as error:
            logger.warning("no %s: %s", mode, error)
        else:
            outcome = mode.value
            break
    bills = sync.replica.read().select(*source.columns(spec.source_table), LSN)
    return bills.withColumns(
        {"sync_mode": lit(outcome), "saved_lsn": lit(sync.position.load())}
    )


def card_erasure(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> DataFrame:
    """Erase cardholder data from the bill replica and archive between two runs, and return the rows stored in both.

    `requests` contains a hex `card_token` per cardholder and defaults to the cards on bills deleted so far.
    The second run replays part of the first run's log range without restoring any erased data.
    """
    chain = ChainDataset(spark, data_dir)
    erasure = Erasure(
        Table(spark, chain.folder("erasure-requests")),
        "card_token",
        ["card_token", "gift_code", "note"],
    )
    sync = TableSync(
        chain.source(BILLS.connection), chain.warehouse(), BILLS.spec(), erasure.scrub
    )
    archive = ChangeJournal(Table(spark, chain.folder("bill-archive")))

    def archive_and_merge(run_no: int, log_range: LogRange) -> None:
        archive.admit(erasure.scrub(chain.changes(BILLS, log_range)), f"run {run_no}")
        sync.merge_range(log_range, run_time(run_no))
        sync.position.save(log_range.upto)

    sync.run(ZERO_POSITION, run_time(1))
    archive_and_merge(1, LogRange(ZERO_POSITION, SECOND_CUTOFF))
    erasure.request(
        archive.table.read().filter(is_delete()) if requests is None else requests
    )
    tables = [sync.replica.table, sync.staging, archive.table]
    for paths_to_delete in map_concurrently(
        spark, lambda table: erasure.erase(table, BILLS.keys), tables
    ):
        for path in paths_to_delete:
            logger.warning("to complete the erasure, delete %s", path)
    archive_and_merge(
        2, LogRange(FIRST_CUTOFF, max(SECOND_CUTOFF, chain.feed_end(BILLS)))
    )

    columns = [*sync.source.columns(BILLS.source_table), *LOG_ORDER, IS_ERASED]
    stored_rows = {
        "replica": sync.replica.read().select(*columns),
        "archive": archive.table.read().select(*columns),
    }
    return union_labelled(stored_rows, "stored_in")
