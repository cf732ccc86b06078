"""Change history of the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mirrorlog.jobs.chain import FIRST_CUTOFF, LEDGER, ChainDataset
from mirrorlog.operators.frames import union_labelled


def ledger_restatement(
    spark: SparkSession,
    data_dir: str,
    period_end: date = date(2024, 1, 15),
    reported_at: str = FIRST_CUTOFF,
) -> DataFrame:
    """Compare a closed period's balances at LSN `reported_at` with its current balances, per outlet and account."""
    chain = ChainDataset(spark, data_dir)
    states = {
        "reported": chain.current(LEDGER, upto=reported_at),
        "present": chain.current(LEDGER),
    }
    balances = [
        expr(f"coalesce(sum(amount) FILTER (WHERE state = '{state}'), 0)")
        .cast("decimal(38,4)")
        .alias(f"{state}_balance")
        for state in states
    ]
    return (
        union_labelled(states, "state")
        .filter(col("tran_date") <= period_end)
        .groupBy("workstation_id", "account_id")
        .agg(*balances)
        .withColumn("restated_by", expr("present_balance - reported_balance"))
    )
