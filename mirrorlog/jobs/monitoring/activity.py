"""Change activity by column, transaction and business day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    to_date,
    when,
)

from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    COMMIT_DAY,
    COMMIT_TIME,
    LOG_ORDER,
    LSN,
    MASK,
    has_operation,
    is_delete,
)
from mirrorlog.functions.masks import has_bit
from mirrorlog.functions.positions import to_hex
from mirrorlog.functions.times import seconds_between
from mirrorlog.jobs.chain import (
    ALL_TABLES,
    BILLS,
    LINES,
    MENU,
    POS_TABLES,
    ChainDataset,
)
from mirrorlog.operators.commits import with_commit_time
from mirrorlog.operators.latest import deduplicate_changes
from mirrorlog.operators.skew import repartition_unless_skewed, deduplicate_if_skewed
from mirrorlog.session import create_small_df


def update_mask_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and fraction of each table's updates whose mask marks each column as changed."""
    chain = ChainDataset(spark, data_dir)
    # A table has few distinct update masks, so aggregate first to decode each only once.
    mask_counts = (
        chain.feeds(ALL_TABLES, *LOG_ORDER, MASK)
        .filter(has_operation(AFTER_UPDATE))
        .distinct()
        .groupBy("feed", MASK)
        .count()
    )
    table_columns = create_small_df(
        spark,
        [
            (table.feed, name, ordinal)
            for table in ALL_TABLES
            for ordinal, name in enumerate(
                chain.source(table.connection).columns(table.source_table), 1
            )
        ],
        "feed string, column_name string, column_no int",
    )
    update_count = F.sum(
        when(has_bit(to_hex(MASK), col("column_no") - 1), col("count")).otherwise(0)
    )
    return (
        table_columns.join(mask_counts, "feed", "left")
        .groupBy(*table_columns.columns)
        .agg(
            update_count.alias("update_count"),
            (update_count / F.sum("count")).alias("update_share"),
        )
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each POS transaction: changes per table, delete and outlet counts, commit time and duration."""
    chain = ChainDataset(spark, data_dir)
    tables_by_metric = {
        "bill_changes": BILLS,
        "line_changes": LINES,
        "menu_changes": MENU,
    }
    transactions = (
        repartition_unless_skewed(
            chain.feeds(POS_TABLES, "workstation_id", *LOG_ORDER), [LSN]
        )
        .distinct()
        .groupBy(LSN)
        .agg(
            *(
                count_if(col("feed") == table.feed).alias(name)
                for name, table in tables_by_metric.items()
            ),
            count_if(is_delete()).alias("delete_count"),
            count_distinct("workstation_id").alias("workstation_count"),
        )
    )
    return (
        transactions.join(chain.source("pos").raw_commits(), LSN, "left")
        .withColumns(
            {
                LSN: to_hex(LSN),
                "duration_seconds": seconds_between("begin_time", COMMIT_TIME),
            }
        )
        .drop("begin_time")
    )


def restated_business_days(
    spark: SparkSession, data_dir: str, late_days: int = 2
) -> DataFrame:
    """For each commit day, find the business days that must be recomputed because of late changes to bills."""
    chain = ChainDataset(spark, data_dir)
    changes = deduplicate_if_skewed(
        chain.changes(BILLS).select("pr_key", "tran_date", *LOG_ORDER)
    )
    late_changes = (
        with_commit_time(changes, chain.commits(BILLS.connection), "inner")
        .withColumn("business_day", to_date("tran_date"))
        .filter(datediff(COMMIT_DAY, "business_day") >= late_days)
    )
    return (
        deduplicate_changes(late_changes, COMMIT_DAY, "business_day", "pr_key")
        .groupBy(COMMIT_DAY, "business_day")
        .agg(
            count("*").alias("change_count"),
            count_distinct("pr_key").alias("bill_count"),
            count_if(is_delete()).alias("delete_count"),
        )
    )
