"""Merge a batch of changes into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from mirrorlog.errors import SchemaMismatchError
from mirrorlog.functions.columns import (
    null_safe_join_condition,
    quote,
    quote_all,
    resolve_columns,
)
from mirrorlog.functions.envelope import (
    END_LSN,
    LOG_ORDER,
    OPERATION,
    is_delete,
    is_live,
)
from mirrorlog.operators.drift import (
    MISSING_COLUMNS_COL,
    forward_fill_missing_columns,
    fill_missing_from_stored,
)
from mirrorlog.operators.frames import match_keys
from mirrorlog.operators.latest import (
    get_current_rows,
    deduplicate_changes,
    latest_per_key,
)
from mirrorlog.operators.normalise import normalise, rename_envelope
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import repartition_unless_skewed, estimate_size_bytes

# At or above this target-to-batch size ratio, filtering to the changed keys is cheaper than sorting all rows.
_SIZE_RATIO_THRESHOLD = 20


def conform_batch(
    batch: DataFrame, target_schema: StructType, allow_new_columns: bool = False
) -> DataFrame:
    """Match the batch's column name casing to `target_schema`, raising `SchemaMismatchError` if incompatible."""
    target_fields = {field.name.lower(): field for field in target_schema}
    if END_LSN not in target_fields:
        batch = batch.drop(END_LSN)
    column_names = []
    for field in batch.schema:
        target_field = target_fields.get(field.name.lower())
        if (
            target_field is None
            and not allow_new_columns
            and field.name != MISSING_COLUMNS_COL
        ):
            raise SchemaMismatchError(
                f"the batch has a column {field.name!r} that the table lacks"
            )
        if (
            target_field is not None
            and target_field.dataType.simpleString() != field.dataType.simpleString()
        ):
            raise SchemaMismatchError(
                f"the batch has {field.simpleString()}, the table {target_field.simpleString()}"
            )
        column_names.append((target_field or field).name)
    return batch if column_names == batch.columns else batch.toDF(*column_names)


def select_latest_changes(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the latest change per key to merge, omitting keys whose latest change has a null operation."""
    return latest_per_key(forward_fill_missing_columns(batch, keys), keys).filter(
        f"{OPERATION} IS NOT NULL"
    )


def normalise_latest_changes(raw_changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `select_latest_changes`, then normalise. Hex encoding first would double the bytes sorted and shuffled."""
    return normalise(select_latest_changes(rename_envelope(raw_changes), keys))


def merge_changes(
    target: DataFrame,
    batch: DataFrame,
    keys: str | Sequence[str],
    *,
    keep_deletes: bool = False,
) -> DataFrame:
    """Merge the latest change per key from a raw or normalised `batch` into `target`. See `apply_latest_changes`.

    The reduced batch is eagerly materialised to shared storage, so the input is read, sorted and shuffled only once.
    """
    keys = resolve_columns(keys, batch.columns)
    latest_changes = ScratchStore(batch.sparkSession).save(
        normalise_latest_changes(batch, keys)
    )
    return apply_latest_changes(target, latest_changes, keys, keep_deletes=keep_deletes)


def apply_latest_changes(
    target: DataFrame,
    latest_changes: DataFrame,
    keys: Sequence[str],
    *,
    keep_deletes: bool = False,
) -> DataFrame:
    """Apply one change per key to `target`. `latest_changes` is read twice and should be materialised or cached.

    A delete removes the key's row if it exists; any other operation is an upsert. Changes take precedence even over
    newer stored rows. A key containing a null only matches a row previously written by the same change, which keeps
    the merge idempotent. Columns missing from a change keep their stored values, and new columns are null in
    untouched rows. With `keep_deletes`, deletes are stored as tombstones.

    The anti-join does not need the payload of `latest_changes`. Spark broadcasts that side if it is small enough,
    which avoids shuffling the target.
    """
    keys_not_null = " AND ".join(f"stored.{key} IS NOT NULL" for key in quote_all(keys))
    match_condition = null_safe_join_condition("stored", "winner", keys) & (
        expr(keys_not_null) | null_safe_join_condition("stored", "winner", LOG_ORDER)
    )
    untouched_rows = target.alias("stored").join(
        latest_changes.alias("winner"), match_condition, "left_anti"
    )
    upserts = fill_missing_from_stored(
        latest_changes if keep_deletes else latest_changes.filter(is_live()),
        target,
        keys,
    )
    return untouched_rows.unionByName(upserts, allowMissingColumns=True)


def merge_newer(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per key in log order across `target` and `batch`, including deletes.

    The result is independent of batch order, and replaying a change leaves its stored row unchanged. Null keys
    are treated as equal. Columns missing from a change keep their stored values.
    """
    batch = fill_missing_from_stored(
        forward_fill_missing_columns(batch, keys), target, keys, nulls_match=True
    )

    def merge_with_batch(stored: DataFrame) -> DataFrame:
        combined = stored.withColumn("__stored", lit(True)).unionByName(
            batch, allowMissingColumns=True
        )
        return latest_per_key(combined, keys, [*tie_breakers, "__stored"]).drop(
            "__stored"
        )

    if estimate_size_bytes(target) < _SIZE_RATIO_THRESHOLD * estimate_size_bytes(batch):
        return merge_with_batch(target)
    # Most target rows are unchanged, so they can skip the sort, and also the shuffle if the keys are broadcast.
    merged_rows = merge_with_batch(match_keys(target, batch, keys, "left_semi"))
    return match_keys(target, batch, keys, "left_anti").unionByName(
        merged_rows, allowMissingColumns=True
    )


def add_totals(
    stored: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to the stored totals, summing every non-key column and preserving its type."""
    sums = [
        F.sum(quote(field.name)).cast(field.dataType).alias(field.name)
        for field in stored.schema
        if field.name not in keys
    ]
    return stored.unionByName(increments).groupBy(*quote_all(keys)).agg(*sums)


def get_untouched_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that a merge would not touch."""
    return target.join(select_latest_changes(batch, keys), list(keys), "left_anti")


def get_rows_after_deletes(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that remain after applying only the merge's deletes."""
    return target.join(
        select_latest_changes(batch, keys).filter(is_delete()), list(keys), "left_anti"
    )


def get_updated_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows that would overwrite target rows in a merge, regardless of operation code."""
    return get_current_rows(batch, keys).join(target, list(keys), "left_semi")


def get_inserted_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows that a merge would insert, regardless of operation code."""
    return get_current_rows(batch, keys).join(target, list(keys), "left_anti")


def preview_merge(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], watched: str
) -> DataFrame:
    """Return the merge action for each key in `target` or `batch`, with the `watched` column's old and new values."""
    key_columns = quote_all(keys)
    latest_change = F.max(struct(*LOG_ORDER, col(quote(watched)).alias("__new")))
    change_summary = (
        deduplicate_changes(repartition_unless_skewed(batch, keys), *keys, watched)
        .groupBy(*key_columns)
        .agg(count("*").alias("change_count"), latest_change.alias("__last"))
        .select(*key_columns, "change_count", "__last.*")
    )
    stored = target.select(
        *key_columns, col(quote(watched)).alias("__old"), lit(True).alias("__stored")
    )
    in_target = isnotnull("__stored")
    action = (
        when(isnull(OPERATION) & in_target, "keep")
        .when(is_delete() & in_target, "delete")
        .when(is_live() & in_target, "update")
        .when(is_live(), "insert")
        .otherwise("ignore")
    )
    new_value = when(isnull(OPERATION), col("__old")).when(is_live(), col("__new"))
    return stored.join(change_summary, list(keys), "full").select(
        *key_columns,
        action.alias("merge_action"),
        coalesce("change_count", lit(0)).alias("change_count"),
        col("__old").alias(f"old_{watched}"),
        new_value.alias(f"new_{watched}"),
    )
