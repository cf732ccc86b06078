"""Compaction jobs that reduce the size and read cost of stored feeds and replicas."""

import logging

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.positions import WHOLE_LOG
from mirrorlog.jobs.chain import (
    FIRST_CUTOFF,
    LINES,
    SECOND_CUTOFF,
    SNAPSHOT_POSITION,
    STOCK,
    ChainDataset,
    run_time,
)
from mirrorlog.operators.feeds import compact_feed
from mirrorlog.session import create_small_df
from mirrorlog.sinks.table import Table

logger = logging.getLogger(__name__)


def feed_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoff_lsn: str = SECOND_CUTOFF,
    workspace: str | None = None,
) -> DataFrame:
    """Write a compacted stock feed that produces the same table state at `cutoff_lsn` and at every later LSN."""
    chain = ChainDataset(spark, data_dir, workspace)
    older_changes, recent_changes = (
        chain.changes(STOCK, log_range) for log_range in WHOLE_LOG.cut_at(cutoff_lsn)
    )
    compacted_table = Table(spark, chain.folder("stock-feed"))
    compacted_table.replace(compact_feed(older_changes, recent_changes, STOCK.keys))
    return compacted_table.read()


def replica_compaction(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compact the bill line replica between its third and fourth runs, and return it after the fourth.

    Small files are rewritten into larger files sorted by key. Files of all but the last two versions are retired,
    which lets a reader that started before compaction finish. Superseded files from earlier calls are listed in the
    `files-to-delete` table for storage cleanup. Compaction does not change the replica's rows.
    """
    chain = ChainDataset(spark, data_dir, workspace)
    sync = chain.table_sync(LINES, staged=False)
    for run_no, bound in enumerate([SNAPSHOT_POSITION, FIRST_CUTOFF, SECOND_CUTOFF], 1):
        sync.run(bound, run_time(run_no))
    num_compacted = sync.replica.table.compact(sort_by=sync.keys)
    num_retired = sync.replica.table.retire(keep_versions=2)
    paths_to_delete = sync.replica.table.superseded_files(keep_versions=2)
    Table(spark, chain.folder("files-to-delete")).replace(
        create_small_df(spark, zip(paths_to_delete), "path string")
    )
    logger.info(
        "compacted %d small files, retired %d and listed %d superseded ones",
        num_compacted,
        num_retired,
        len(paths_to_delete),
    )
    sync.run(chain.feed_end(LINES), run_time(4))
    return sync.replica.read()
