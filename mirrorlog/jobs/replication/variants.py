"""Replication variants: soft deletes, row and column filters, out-of-order batches and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mirrorlog.functions.envelope import (
    ENVELOPE,
    LSN,
    SYNC_DATE,
    SYNC_TIME,
    payload_columns,
)
from mirrorlog.functions.positions import WHOLE_LOG, ZERO_POSITION
from mirrorlog.jobs.chain import (
    BILLS,
    EARLY,
    FIRST_CUTOFF,
    LATE,
    LINES,
    MIDDLE,
    STOCK,
    ChainDataset,
    ChainTable,
    run_time,
)
from mirrorlog.operators.normalise import with_sync_time
from mirrorlog.plans.backfill import backfill


def _sync_in_two_runs(chain: ChainDataset, table: ChainTable, **options) -> DataFrame:
    """Run the initial load, sync to the first cutoff and then to the end of the feed, and return the replica."""
    sync = chain.table_sync(table, staged=False, **options)
    for run_no, bound in enumerate(
        [ZERO_POSITION, FIRST_CUTOFF, chain.feed_end(table)], 1
    ):
        sync.run(bound, run_time(run_no))
    return sync.replica.read()


def soft_delete_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Replicate the bills with soft deletes, retaining deleted rows with a deletion timestamp."""
    chain = ChainDataset(spark, data_dir, workspace)
    bills = _sync_in_two_runs(chain, BILLS, soft_delete=True)
    return bills.drop(*ENVELOPE, SYNC_TIME, SYNC_DATE)


def filtered_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Replicate only paid bills, without ever storing the cashier, gift code, card or note columns."""
    columns = [
        "pr_key",
        "workstation_id",
        "tran_date",
        "channel",
        "guests",
        "total_amount",
    ]
    chain = ChainDataset(spark, data_dir, workspace)
    paid_bills = _sync_in_two_runs(
        chain, BILLS, columns=columns, row_filter="status = 'paid'"
    )
    return paid_bills.select(*columns, LSN)


def column_subset_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Replicate the stock cost columns, skipping the frequent updates that change only the quantity."""
    columns = ["pr_key", "workstation_id", "item_id", "unit_cost"]
    chain = ChainDataset(spark, data_dir, workspace)
    costs = _sync_in_two_runs(chain, STOCK, columns=columns, trust_update_mask=True)
    return costs.select(*columns, LSN)


def out_of_order_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock replica from out-of-order and duplicate batches. The result matches an in-order sync."""
    chain = ChainDataset(spark, data_dir)
    replica = chain.guarded_replica(STOCK)
    for run_no, log_range in enumerate([LATE, EARLY, MIDDLE, EARLY], 1):
        replica.merge(with_sync_time(chain.changes(STOCK, log_range), run_time(run_no)))
    return replica.read().drop(SYNC_TIME, SYNC_DATE)


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    num_chunks: int = 2,
    workspace: str | None = None,
) -> DataFrame:
    """Backfill the bill line snapshot between two sync runs of a replica initially built from the log alone.

    `origin` indicates whether a row's values come from the log or from the snapshot.
    """
    chain = ChainDataset(spark, data_dir, workspace)
    replica = chain.guarded_replica(LINES)
    earlier_range, later_range = WHOLE_LOG.cut_at(FIRST_CUTOFF)
    replica.merge(with_sync_time(chain.changes(LINES, earlier_range), run_time(1)))
    backfill(
        replica, chain.raw_snapshot(LINES), "pr_key", num_chunks, sync_time=run_time(2)
    )
    replica.merge(with_sync_time(chain.changes(LINES, later_range), run_time(3)))
    lines = replica.read()
    origin = when(col(LSN) == ZERO_POSITION, "snapshot").otherwise("log")
    return lines.select(*payload_columns(lines), LSN, origin.alias("origin"))
