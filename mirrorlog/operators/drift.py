"""Handle schema drift: batches whose changes have different columns because the source table was altered mid-batch.

Such a batch has the union of all columns, and `MISSING_COLUMNS_COL` lists the ones that each change lacks. This
distinguishes a column that was left unchanged from one that was explicitly set to null.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    explode,
    expr,
    last,
    lit,
    struct,
    when,
)

from mirrorlog.errors import SchemaMismatchError
from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.functions.envelope import LOG_ORDER, payload_columns
from mirrorlog.operators.frames import union_all
from mirrorlog.operators.latest import latest_per_key

MISSING_COLUMNS_COL = "__absent"


def union_with_schema_drift(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas. Raise `SchemaMismatchError` if a column has conflicting types."""
    fields = {}
    for field in (field for df in dfs for field in df.schema):
        existing = fields.setdefault(field.name.lower(), field)
        if existing.dataType.simpleString() != field.dataType.simpleString():
            raise SchemaMismatchError(
                f"the batch has both {existing.simpleString()} and {field.simpleString()}"
            )
    if all(len(df.columns) == len(fields) for df in dfs):
        return union_all(dfs)

    def add_missing_columns(df: DataFrame) -> DataFrame:
        missing_fields = [
            field
            for name, field in fields.items()
            if name not in map(str.lower, df.columns)
        ]
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(
            {
                **null_cols,
                MISSING_COLUMNS_COL: lit(list(map(str.lower, null_cols))).cast(
                    "array<string>"
                ),
            }
        )

    return union_all(map(add_missing_columns, dfs))


def forward_fill_missing_columns(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing columns in each key's latest change from the batch. Earlier changes may be dropped."""
    if MISSING_COLUMNS_COL not in batch.columns:
        return batch
    window = Window.partitionBy(*quote_all(keys)).orderBy(*LOG_ORDER)
    last_values = {
        name: last(
            when(~_is_column_missing(name), array(quote(name))), ignorenulls=True
        ).over(window)
        for name in payload_columns(batch)
        if name not in keys
    }
    still_missing = array_compact(
        array(
            *(when(value.isNull(), name.lower()) for name, value in last_values.items())
        )
    )
    # Only the latest change per key and schema is needed, which keeps every window partition small.
    return latest_per_key(batch, [*keys, MISSING_COLUMNS_COL]).withColumns(
        {
            **{name: value[0] for name, value in last_values.items()},
            MISSING_COLUMNS_COL: still_missing.cast("array<string>"),
        }
    )


def fill_missing_from_stored(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Fill columns missing from the batch or a single change using the key's `stored` row, or null if it has none."""
    missing_cols = [name for name in stored.columns if name not in batch.columns]
    maybe_missing_cols = (
        payload_columns(stored) if MISSING_COLUMNS_COL in batch.columns else []
    )
    fill_cols = [
        name
        for name in stored.columns
        if name in (*missing_cols, *maybe_missing_cols) and name not in keys
    ]
    if not fill_cols:
        return batch.drop(MISSING_COLUMNS_COL)
    lookup = stored.select(struct(*quote_all([*keys, *fill_cols])).alias("__old"))
    join_condition = " AND ".join(
        f"{key} {'<=>' if nulls_match else '='} __old.{key}" for key in quote_all(keys)
    )

    def fill_column(name: str) -> Column:
        stored_value = col("__old")[name]
        return (
            stored_value
            if name in missing_cols
            else when(_is_column_missing(name), stored_value).otherwise(
                col(quote(name))
            )
        )

    joined = batch.join(lookup, expr(join_condition), "left")
    return joined.withColumns({name: fill_column(name) for name in fill_cols}).drop(
        "__old", MISSING_COLUMNS_COL
    )


def validate_condition_columns(condition: str, batch: DataFrame) -> None:
    """Reject a SQL `condition` that references a column missing from any change, since it would be read as null."""
    missing_cols = [
        name
        for (name,) in batch.select(explode(MISSING_COLUMNS_COL)).distinct().collect()
    ]
    try:
        batch.drop(*missing_cols).selectExpr(condition)
    except AnalysisException as error:
        raise SchemaMismatchError(
            f"cannot evaluate {condition!r} on changes that lack {missing_cols}"
        ) from error


def _is_column_missing(name: str) -> Column:
    return array_contains(MISSING_COLUMNS_COL, name.lower())
