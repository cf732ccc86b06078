"""Menu price history."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.envelope import INSERT, LOG_ORDER, has_operation
from mirrorlog.jobs.chain import AFTER_SNAPSHOT, LINES, MENU, ChainDataset
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.operators.history import build_value_periods
from mirrorlog.operators.latest import earliest_per_key
from mirrorlog.operators.temporal_join import as_of_join


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price validity periods of each menu row. Updates to other columns do not end a period."""
    entries = filter_not_null(
        ChainDataset(spark, data_dir).entries(MENU, AFTER_SNAPSHOT), MENU.keys
    )
    return build_value_periods(entries, MENU.keys, "unit_price")


def price_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inserted bill line's unit price with the list price in effect when it was ordered."""
    chain = ChainDataset(spark, data_dir)
    inserts = chain.changes(LINES).filter(has_operation(INSERT))
    inserts = inserts.select("pr_key", *MENU.keys, "unit_price", *LOG_ORDER)
    menu = chain.entries(MENU).select(*MENU.keys, "unit_price", *LOG_ORDER)
    joined = as_of_join(
        earliest_per_key(inserts, LINES.keys),
        menu,
        MENU.keys,
        "listed",
        probes_like=inserts,
    )
    return joined.selectExpr(
        "pr_key",
        "workstation_id",
        "item_id",
        "unit_price",
        "listed IS NOT NULL AS is_listed",
        "listed.unit_price AS list_price",
        "unit_price - listed.unit_price AS price_gap",
    )
