"""Helpers for source column names, which may contain spaces, dots or SQL keywords.

Names that begin with two underscores are reserved for the library's helper columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from mirrorlog.errors import ConfigurationError


def quote(name: str) -> str:
    """Quote `name` with backticks so Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def resolve_columns(
    requested: str | Sequence[str] | None, available: Sequence[str]
) -> list[str]:
    """Resolve one or more column names against `available`, ignoring case."""
    names = [requested] if isinstance(requested, str) else list(requested or [])
    if not names:
        raise ConfigurationError("no column is named")
    canonical_names = {name.lower(): name for name in available}
    unknown = [
        name
        for name in names
        if not isinstance(name, str) or name.lower() not in canonical_names
    ]
    if unknown:
        raise ConfigurationError(
            f"unknown columns {unknown}; the table has {list(available)}"
        )
    return list(dict.fromkeys(canonical_names[name.lower()] for name in names))


def has_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in quote_all(columns)))


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe join condition on `keys` between two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{key} <=> {right_alias}.{key}" for key in quote_all(keys)
        )
    )
