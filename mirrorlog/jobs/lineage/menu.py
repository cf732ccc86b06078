"""Lineage of menu item IDs across key changes."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.jobs.chain import MENU, ChainDataset
from mirrorlog.operators.dependencies import find_key_changes, with_final_code


def item_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each menu item ID change to its final ID, to link historical records to the current item."""
    outlet_keys = ["workstation_id"]
    key_changes = find_key_changes(
        ChainDataset(spark, data_dir).changes(MENU), outlet_keys, "item_id"
    )
    return with_final_code(key_changes, outlet_keys).withColumnsRenamed(
        {
            "old_code": "old_item_id",
            "new_code": "new_item_id",
            "final_code": "final_item_id",
        }
    )
