"""Bill-of-materials explosion and cycle detection for the replicated recipes. Each outlet has its own recipes."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.jobs.chain import RECIPES, ChainDataset
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.operators.graphs import find_cyclic_components, sum_path_weights
from mirrorlog.operators.scratch import ScratchStore


def _get_recipe_edges(chain: ChainDataset) -> DataFrame:
    """Return the current recipe lines as edges from an outlet's item to its material."""
    return filter_not_null(
        chain.current(RECIPES), ["workstation_id", "item_id", "material_id"]
    ).selectExpr(
        "struct(workstation_id, item_id AS code) AS src",
        "struct(workstation_id, material_id AS code) AS dst",
        "double(quantity) AS weight",
    )


def recipe_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw materials needed per unit of each item, expanding nested recipes to any depth.

    Items that are in a cycle or depend on one cannot be fully expanded and are excluded.
    """
    edges = filter_not_null(
        _get_recipe_edges(ChainDataset(spark, data_dir)), ["weight"]
    )
    return sum_path_weights(edges, ScratchStore(spark)).selectExpr(
        "src.workstation_id",
        "src.code AS item_id",
        "dst.code AS material_id",
        "weight AS total_quantity",
        "depth AS max_depth",
    )


def recipe_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with circular recipe dependencies, grouped by strongly connected component."""
    return find_cyclic_components(
        _get_recipe_edges(ChainDataset(spark, data_dir)), ScratchStore(spark)
    ).selectExpr(
        "node.workstation_id",
        "node.code AS item_id",
        "leader.code AS group_item_id",
        "size AS group_size",
    )
