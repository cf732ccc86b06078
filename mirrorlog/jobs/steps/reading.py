"""Steps that read snapshots, changes and LSN bounds from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from mirrorlog.functions.envelope import LSN, source_name
from mirrorlog.functions.positions import ZERO_POSITION, LogRange, to_hex
from mirrorlog.jobs.chain import (
    ALL_TABLES,
    CONNECTIONS,
    LINES,
    SNAPSHOT_POSITION,
    ChainDataset,
)
from mirrorlog.operators.frames import union_labelled


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the bill line snapshot, as the initial load does."""
    return ChainDataset(spark, data_dir).raw_snapshot(LINES)


def change_range_scan(
    spark: SparkSession, data_dir: str, saved_lsn: str = SNAPSHOT_POSITION
) -> DataFrame:
    """Read the bill line changes after `saved_lsn`, up to the end of the log."""
    chain = ChainDataset(spark, data_dir)
    return chain.changes(
        LINES, LogRange(saved_lsn, chain.source(LINES.connection).log_end())
    )


def max_lsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's maximum LSN, which is the upper bound of its next run."""
    chain = ChainDataset(spark, data_dir)
    end_lsn = coalesce(to_hex(F.max(LSN)), lit(ZERO_POSITION)).alias("max_lsn")
    return union_labelled(
        {name: chain.source(name).raw_commits().agg(end_lsn) for name in CONNECTIONS},
        "connection_id",
    )


def min_lsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's minimum LSN, where a replay starts if the state record is lost."""
    chain = ChainDataset(spark, data_dir)
    start_lsn = to_hex(F.min(source_name(LSN))).alias("min_lsn")
    return chain.per_feed(
        ALL_TABLES, lambda table: chain.raw_changes(table).agg(start_lsn)
    )
