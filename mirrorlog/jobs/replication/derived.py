"""Analytics and development tables derived from the bill and bill line replicas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from mirrorlog.functions.positions import WHOLE_LOG, ZERO_POSITION
from mirrorlog.jobs.chain import (
    BILLS,
    FIRST_CUTOFF,
    LINES,
    SECOND_CUTOFF,
    ChainDataset,
    run_time,
)
from mirrorlog.operators.frames import union_all
from mirrorlog.plans.derived import JoinSide, IncrementalJoin, IncrementalAggregate
from mirrorlog.plans.table_sync import SyncMode
from mirrorlog.sinks.table import Table

_LINE_COLUMN_MAPPING = {
    "pr_key": "line_key",
    "fr_key": "bill_key",
    "item_id": "item_id",
    "quantity": "quantity",
    "amount": "amount",
}
_BILL_COLUMN_MAPPING = {
    "pr_key": "bill_key",
    "workstation_id": "workstation_id",
    "tran_date": "tran_date",
    "channel": "channel",
    "status": "bill_status",
}


def _get_revenue_contributions(bills: DataFrame) -> DataFrame:
    return bills.filter("status = 'paid'").selectExpr(
        "workstation_id",
        "date(tran_date) AS business_day",
        "1L AS bill_count",
        "CAST(coalesce(total_amount, 0) AS decimal(38,2)) AS revenue",
    )


def maintained_daily_revenue(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally aggregate paid bill counts and revenue per outlet and day over four sync runs.

    Returns one row per run and update. A bill that is corrected, voided, backdated or deleted is retracted from
    the day it was previously counted in.
    """
    chain = ChainDataset(spark, data_dir, workspace)
    sync = chain.table_sync(
        BILLS,
        columns=["workstation_id", "tran_date", "status", "total_amount"],
        staged=False,
    )
    daily_revenue = IncrementalAggregate(
        Table(spark, chain.folder("daily-revenue")),
        base=sync.replica.table,
        groups=["workstation_id", "business_day"],
        count="bill_count",
        contributions=_get_revenue_contributions,
    )
    updates = []
    for run_no, log_range in enumerate(
        WHOLE_LOG.cut_at(ZERO_POSITION, FIRST_CUTOFF, SECOND_CUTOFF), 1
    ):
        result = sync.run(log_range.upto or chain.feed_end(BILLS), run_time(run_no))
        changed_keys = (
            chain.changes(BILLS, log_range).select(*BILLS.keys)
            if result.mode is SyncMode.MERGE
            else None
        )
        updates.append(
            daily_revenue.refresh(changed_keys).select(lit(run_no).alias("run_no"), "*")
        )
    return union_all(updates)


def maintained_bill_lines(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally maintain a denormalised table of lines joined to their bills from both feeds, and return it."""
    chain = ChainDataset(spark, data_dir, workspace)
    incremental_join = IncrementalJoin(
        Table(spark, chain.folder("bill-lines")),
        children=JoinSide(
            chain.table_sync(LINES, columns=list(_LINE_COLUMN_MAPPING), staged=False),
            _LINE_COLUMN_MAPPING,
        ),
        parents=JoinSide(
            chain.table_sync(BILLS, columns=list(_BILL_COLUMN_MAPPING), staged=False),
            _BILL_COLUMN_MAPPING,
        ),
    )
    end_lsn = max(FIRST_CUTOFF, chain.feed_end(BILLS), chain.feed_end(LINES))
    for run_no, bound in enumerate([ZERO_POSITION, FIRST_CUTOFF, end_lsn], 1):
        incremental_join.run(bound, run_time(run_no))
    return incremental_join.read()


def is_sampled(key: str, fraction: float) -> Column:
    """Return a hash-based predicate that samples about `fraction` of the keys, consistently across runs and tables."""
    num_buckets = 2**32
    return pmod(xxhash64(key), num_buckets) < int(fraction * num_buckets)


def sampled_replica(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    workspace: str | None = None,
) -> DataFrame:
    """Write a sample of about `fraction` of the current bills with all their lines, and return the two joined."""
    chain = ChainDataset(spark, data_dir, workspace)
    root = chain.folder("sample")
    bills = Table(spark, f"{root}/bills")
    lines = Table(spark, f"{root}/lines")
    bills.replace(chain.current(BILLS).filter(is_sampled("pr_key", fraction)))
    sampled_bills = bills.read().selectExpr(
        "pr_key AS bill_key", "workstation_id", "total_amount"
    )
    candidate_lines = chain.current(LINES).filter(is_sampled("fr_key", fraction))
    lines.replace(
        candidate_lines.join(sampled_bills, expr("fr_key = bill_key"), "left_semi")
    )
    sampled_lines = lines.read().selectExpr(
        "fr_key AS bill_key", "pr_key AS line_key", "amount"
    )
    # Spark can split a skewed partition (a bill with many lines) in an inner join, but not in a left join from bills.
    bills_without_lines = sampled_bills.join(
        sampled_lines.select("bill_key").distinct(), "bill_key", "left_anti"
    )
    return (
        sampled_lines.join(sampled_bills, "bill_key")
        .unionByName(bills_without_lines, allowMissingColumns=True)
        .select("bill_key", "line_key", "workstation_id", "total_amount", "amount")
    )
