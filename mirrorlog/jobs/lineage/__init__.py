"""Lineage and transitive dependencies of transactions, keys and recipes."""

from mirrorlog.jobs.lineage.menu import item_key_lineage
from mirrorlog.jobs.lineage.recipes import recipe_cycles, recipe_explosion
from mirrorlog.jobs.lineage.transactions import (
    bad_transaction_impact,
    transaction_groups,
)

__all__ = [
    "bad_transaction_impact",
    "item_key_lineage",
    "recipe_cycles",
    "recipe_explosion",
    "transaction_groups",
]
