"""Integrity checks for missing or out-of-order changes, inconsistent snapshots and invalid keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mirrorlog.functions.columns import has_null, null_safe_join_condition, quote_all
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
    is_delete,
    is_live,
    payload_columns,
)
from mirrorlog.operators.latest import latest_per_key
from mirrorlog.operators.timeline import Timeline, first_after, last_before, max_before


def find_sequence_violations(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find changes whose operation is invalid after the key's previous change. Assumes the table started empty."""
    was_live = coalesce(col(f"__before.{OPERATION}") != DELETE, lit(False))
    violation = (
        when(was_live, "insert_of_live")
        .when(is_delete(), "delete_of_absent")
        .otherwise("update_of_absent")
    )
    timeline = Timeline(keys, like=changes)
    return (
        timeline.annotate(
            timeline.collapse(changes), __before=last_before(struct(LSN, OPERATION))
        )
        .filter(has_operation(INSERT) == was_live)
        .select(
            *quote_all(keys),
            *LOG_ORDER,
            violation.alias("fault"),
            col(f"__before.{LSN}").alias("previous_lsn"),
        )
    )


def find_image_violations(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate a feed with before-images, returning one row per change and violation.

    Detects incomplete update pairs and old values that do not match the last image written for the key.
    """
    payload = payload_columns(changes)
    image = struct(*quote_all(payload))
    log_position = struct(*LOG_ORDER)

    def is_unpaired(adjacent_column: str, operation: int) -> Column:
        return ~col(adjacent_column).eqNullSafe(
            struct(LSN, SEQVAL, lit(operation).cast("long").alias(OPERATION))
        )

    pair_violation = when(
        has_operation(BEFORE_UPDATE) & is_unpaired("__next", AFTER_UPDATE),
        "no_after_image",
    ).when(
        has_operation(AFTER_UPDATE) & is_unpaired("__before", BEFORE_UPDATE),
        "no_before_image",
    )
    value_violation = when(
        has_operation(DELETE, BEFORE_UPDATE),
        when(isnull("__written"), "no_earlier_image").when(
            col("__written") != image, "image_differs"
        ),
    )
    timeline = Timeline(keys, like=changes)
    return (
        timeline.annotate(
            timeline.collapse(changes),
            __before=last_before(log_position),
            __next=first_after(log_position),
            __written=last_before(when(has_operation(INSERT, AFTER_UPDATE), image)),
        )
        .select(
            *quote_all(keys),
            *LOG_ORDER,
            explode(array(pair_violation, value_violation)).alias("fault"),
        )
        .filter("fault IS NOT NULL")
    )


def check_snapshot_consistency(
    snapshot: DataFrame,
    earlier_changes: DataFrame,
    later_changes: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Validate a snapshot for each key in `earlier_changes`, the changes up to the snapshot's recorded log position.

    The verdict is 'exact' if the snapshot matches the key's last earlier change, 'ahead' if it matches one of the
    `later_changes` (which the next run applies anyway), and 'conflict' if it matches neither.
    """
    key_columns = quote_all(keys)
    payload_struct = struct(*quote_all(payload_columns(snapshot)))
    # A delete has a null image, so it matches a key that is missing from the snapshot.
    image = when(is_live(), payload_struct)
    expected = latest_per_key(earlier_changes, keys).select(
        *key_columns, LSN, image.alias("__expected")
    )
    actual = snapshot.select(*key_columns, payload_struct.alias("__shown")).distinct()
    later_images = later_changes.select(
        *key_columns, image.alias("__shown"), lit(True).alias("__ahead")
    ).distinct()
    verdict = (
        when(expr("__expected <=> seen.__shown"), "exact")
        .when(col("__ahead"), "ahead")
        .otherwise("conflict")
    )
    return (
        expected.join(actual, list(keys), "left")
        .alias("seen")
        .join(
            later_images.alias("coming"),
            null_safe_join_condition("seen", "coming", [*keys, "__shown"]),
            "left",
        )
        .select(
            *(f"seen.{key}" for key in key_columns),
            col(LSN).alias("expected_lsn"),
            isnotnull("seen.__shown").alias("in_snapshot"),
            verdict.alias("verdict"),
        )
    )


def profile_keys(distinct_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether `keys` form a valid primary key: unique and non-null."""
    return (
        distinct_rows.groupBy(*quote_all(keys))
        .agg(count("*").alias("__rows"), has_null(keys).alias("__has_null"))
        .selectExpr(
            "coalesce(sum(__rows), 0) AS distinct_rows",
            "count(*) AS distinct_keys",
            "count_if(__rows > 1) AS clashing_keys",
            "coalesce(sum(__rows) FILTER (WHERE __has_null), 0) AS null_key_rows",
        )
        .withColumn("is_safe", expr("clashing_keys = 0 AND null_key_rows = 0"))
    )


def find_out_of_order_changes(
    changes: DataFrame, keys: Sequence[str], arrival_column: str, row_id_column: str
) -> DataFrame:
    """Find rows that arrived after a newer change to the same key. `leader` is the newest such change's log position.

    `row_id_column` distinguishes duplicates, so that large numbers of them can still be distributed across tasks.
    """
    log_position = struct(*LOG_ORDER)
    # Arrival ties are broken by log order, so only a strictly earlier arrival can make a row out of order.
    return (
        Timeline(keys, like=changes, order=[arrival_column, *LOG_ORDER, row_id_column])
        .annotate(changes, leader=max_before(log_position))
        .filter(col("leader") > log_position)
        .select(*quote_all(changes.columns), "leader")
    )
