"""Compact and reshape change feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    DELETE,
    INSERT,
    LOG_ORDER,
    LSN,
    OPERATION,
    SEQVAL,
    has_operation,
    is_live,
    payload_columns,
)
from mirrorlog.operators.latest import (
    get_current_rows,
    deduplicate_changes,
    latest_per_key,
)
from mirrorlog.operators.skew import repartition_unless_skewed


def compute_net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce `changes` to at most one equivalent insert, update or delete per key.

    A key existed beforehand unless its first change is an insert, and exists afterwards unless its last change
    is a delete. Keys that exist neither before nor after are omitted.
    """
    payload = payload_columns(changes)
    log_position = struct(*LOG_ORDER)
    key_summary = (
        deduplicate_changes(repartition_unless_skewed(changes, keys), *payload)
        .groupBy(*quote_all(keys))
        .agg(
            max_by(struct(*quote_all(payload), LSN, OPERATION), log_position).alias(
                "__last"
            ),
            (min_by(OPERATION, log_position) != INSERT).alias("__existed"),
            count("*").alias("change_count"),
        )
        .select("__last.*", "__existed", "change_count")
    )
    existed = col("__existed")
    operation = when(~existed, INSERT).when(is_live(), AFTER_UPDATE).otherwise(DELETE)
    return key_summary.filter(existed | is_live()).select(
        *quote_all(payload),
        operation.alias("net_operation"),
        col(LSN).alias("last_lsn"),
        "change_count"
    )


def compact_feed(
    older_changes: DataFrame, recent_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compact `older_changes` to the latest change per live key and append the deduplicated `recent_changes`."""
    return get_current_rows(older_changes, keys).unionByName(recent_changes.distinct())


def build_compensating_changes(
    earlier_changes: DataFrame,
    faulty_changes: DataFrame,
    later_changes: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Build at most one change per key in `faulty_changes` that rolls it back to its state after `earlier_changes`.

    `changed_since` flags keys that also have `later_changes`, which the rollback would overwrite.
    """
    key_columns = quote_all(keys)
    image = struct(*quote_all(payload_columns(faulty_changes)))
    faulty_state = latest_per_key(faulty_changes, keys).select(
        *key_columns, when(is_live(), image).alias("__left")
    )
    prior_state = get_current_rows(earlier_changes, keys).select(
        *key_columns, image.alias("__wanted")
    )
    keys_changed_since = (
        later_changes.select(*key_columns)
        .distinct()
        .withColumn("__moved_on", lit(True))
    )
    operation = (
        when(isnull("__wanted"), DELETE)
        .when(isnull("__left"), INSERT)
        .otherwise(AFTER_UPDATE)
    )
    return (
        faulty_state.join(prior_state, list(keys), "left")
        .join(keys_changed_since, list(keys), "left")
        .withColumn("__image", coalesce("__wanted", "__left"))
        .filter("__image IS NOT NULL")
        .select(
            "__image.*",
            operation.cast("long").alias(OPERATION),
            isnotnull("__moved_on").alias("changed_since"),
        )
    )


def build_change_events(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one 'create', 'update' or 'delete' event per key and statement, with `before` and `after` images.

    The source logs some updates as a delete and an insert with the same seqval; these also become a single update.
    """
    image = struct(*quote_all(payload_columns(changes)))

    def get_last_image(*operations: int) -> Column:
        return max_by(image, when(has_operation(*operations), col(OPERATION)))

    event_type = (
        when(every(has_operation(INSERT)), "create")
        .when(every(has_operation(DELETE)), "delete")
        .otherwise("update")
    )
    return changes.groupBy(*quote_all(keys), LSN, SEQVAL).agg(
        event_type.alias("event_type"),
        get_last_image(DELETE, BEFORE_UPDATE).alias("before"),
        get_last_image(INSERT, AFTER_UPDATE).alias("after"),
    )
