"""Load the dining tables from exported JSON lines."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.envelope import SYNC_DATE, SYNC_TIME
from mirrorlog.jobs.chain import DINING_TABLES, ChainDataset, run_time
from mirrorlog.plans.export_sync import ExportSync
from mirrorlog.session import new_workspace_path
from mirrorlog.sinks.table import Table
from mirrorlog.sources.json_export import get_invalid_lines, parse_lines, read_lines
from mirrorlog.streaming.replay import land_lines


def export_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored lines to text files and sync the dining tables from them, quarantining invalid lines."""
    root = new_workspace_path(spark, "dining-tables")
    land_lines(ChainDataset(spark, data_dir).export_lines(), f"{root}/inbox")
    sync = ExportSync.under(spark, root, DINING_TABLES)
    sync(read_lines(spark, f"{root}/inbox"), batch_id="inbox", sync_time=run_time(1))
    return sync.replica.read().drop(SYNC_TIME, SYNC_DATE)


def export_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to a quarantine table so they can be resent."""
    chain = ChainDataset(spark, data_dir, workspace)
    parsed = parse_lines(chain.export_lines(), DINING_TABLES)
    quarantine = Table(spark, chain.folder("quarantine"))
    quarantine.replace(get_invalid_lines(parsed, "line_id", "file_name"))
    return quarantine.read()
