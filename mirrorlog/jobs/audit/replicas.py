"""Consistency and reconciliation checks across replicated tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    max_by,
    struct,
    when,
)

from mirrorlog.functions.envelope import LOG_ORDER, LSN, is_live
from mirrorlog.functions.times import timestamp_ntz_literal
from mirrorlog.jobs.chain import BILLS, LEDGER, LINES, SECOND_CUTOFF, ChainDataset
from mirrorlog.operators.skew import HotKeys, salted_join


def orphan_line_check(
    spark: SparkSession, data_dir: str, bills_synced_to: str = SECOND_CUTOFF
) -> DataFrame:
    """Return lines with no matching bill in the lagging bills replica, with a reason for each.

    Only 'lagging' resolves once the replica catches up; 'null_key', 'deleted' and 'never_seen' are true orphans.
    """
    chain = ChainDataset(spark, data_dir)
    sort_key = struct(*LOG_ORDER)
    bills_df = (
        chain.entries(BILLS)
        .groupBy(col("pr_key").alias("fr_key"))
        .agg(
            max_by(is_live(), when(col(LSN) <= bills_synced_to, sort_key)).alias(
                "in_replica"
            ),
            max_by(is_live(), sort_key).alias("in_source"),
        )
    )
    reason = expr("""
        CASE WHEN fr_key IS NULL THEN 'null_key'
             WHEN in_source THEN 'lagging'
             WHEN NOT in_source THEN 'deleted'
             ELSE 'never_seen'
        END""")
    hot_keys = HotKeys.find(chain.entries(LINES), ["fr_key"])
    return (
        salted_join(
            chain.current(LINES).select("pr_key", "fr_key", "amount"),
            bills_df,
            ["fr_key"],
            hot_keys,
            "left",
        )
        .filter("in_replica IS NOT TRUE")
        .select(
            col("pr_key").alias("line_key"), "fr_key", "amount", reason.alias("reason")
        )
    )


def consistent_cut_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills whose total differs from the sum of their lines, reading both tables as of the end of the log."""
    chain = ChainDataset(spark, data_dir)
    end_lsn = chain.source(BILLS.connection).log_end()
    line_totals_df = (
        chain.current(LINES, upto=end_lsn)
        .groupBy(col("fr_key").alias("pr_key"))
        .agg(count("*").alias("line_count"), F.sum("amount").alias("line_total"))
    )
    return (
        chain.current(BILLS, upto=end_lsn)
        .join(line_totals_df, "pr_key", "left")
        .selectExpr(
            "pr_key",
            "total_amount",
            "coalesce(line_count, 0) AS line_count",
            "CAST(coalesce(line_total, 0) AS decimal(38,2)) AS line_total",
        )
        .withColumn("difference", expr("coalesce(total_amount, 0) - line_total"))
        .filter("difference != 0")
    )


def unbalanced_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vouchers whose debits and credits differ at the end of the log, for example due to a missing entry."""
    chain = ChainDataset(spark, data_dir)
    return (
        chain.current(LEDGER, upto=chain.source(LEDGER.connection).log_end())
        .filter("voucher_id IS NOT NULL")
        .groupBy("voucher_id")
        .agg(
            count("*").alias("entry_count"),
            F.sum("amount").cast("decimal(38,4)").alias("imbalance"),
            F.max(LSN).alias("last_lsn"),
        )
        .filter("imbalance != 0")
    )


def ledger_bill_reconciliation(
    spark: SparkSession, data_dir: str, ledger_opened: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return paid bills that are unposted or posted with a different amount, and postings without a paid bill."""
    chain = ChainDataset(spark, data_dir)
    billed_df = (
        chain.current(BILLS)
        .filter(
            (col("status") == "paid")
            & (col("tran_date") >= timestamp_ntz_literal(ledger_opened))
        )
        .selectExpr("pr_key AS bill_key", "coalesce(total_amount, 0) AS billed")
    )
    posted_df = (
        chain.current(LEDGER)
        .filter("sale_key IS NOT NULL")
        .groupBy(col("sale_key").alias("bill_key"))
        .agg(
            expr("CAST(sum(greatest(amount, 0)) AS decimal(38,4)) AS posted"),
            count_distinct("voucher_id").alias("voucher_count"),
        )
    )
    finding = when(isnull("posted"), "unposted").when(isnull("billed"), "no_paid_bill")
    return (
        billed_df.join(posted_df, "bill_key", "full")
        .filter("NOT billed <=> posted")
        .select(
            "bill_key",
            finding.otherwise("amount_differs").alias("finding"),
            "billed",
            "posted",
            "voucher_count",
        )
    )
