"""Reduce a change feed to one change per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.functions.envelope import LOG_ORDER, is_live


def _top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: list[Column]
) -> DataFrame:
    # Spark plans `row_number() = 1` as a window group limit before and after the shuffle. Each input task emits
    # one row per key, so a hot key costs no more than any other.
    rank = row_number().over(Window.partitionBy(*quote_all(keys)).orderBy(*order_by))
    return rows.withColumn("__rank", rank).filter("__rank = 1").drop("__rank")


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per key in log order, including deletes. Null keys are treated as equal.

    Among rows with the same log position, the one with the highest `tie_breakers` values is kept.
    """
    return _top_per_key(
        changes, keys, [desc(name) for name in quote_all([*LOG_ORDER, *tie_breakers])]
    )


def earliest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest change per key in log order."""
    return _top_per_key(changes, keys, [asc(name) for name in LOG_ORDER])


def latest_per_text_key(changes: DataFrame, key_aliases: dict[str, str]) -> DataFrame:
    """Like `latest_per_key`, but group by the key columns cast to strings, which are added under their `key_aliases`.

    Columns are cast individually rather than concatenated, so ('1', '23') and ('12', '3') do not collide.
    """
    string_keys = {
        alias: col(quote(key)).cast("string") for key, alias in key_aliases.items()
    }
    return latest_per_key(changes.withColumns(string_keys), list(string_keys))


def get_current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table state after `changes`. Deletes are filtered out last so that deleted rows do not reappear."""
    return latest_per_key(changes, keys).filter(is_live())


def deduplicate_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate changes, keeping only `columns` and the log position.

    Duplicates are identical in every column, so `distinct` is sufficient. It runs as a hash aggregate that removes
    duplicates before the shuffle, and it distributes a hot key's changes across all tasks.
    """
    return changes.select(*quote_all(dict.fromkeys([*columns, *LOG_ORDER]))).distinct()
