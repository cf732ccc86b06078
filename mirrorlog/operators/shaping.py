"""Row filtering, column projection and soft deletes for replicas that are not exact copies of their source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from mirrorlog.functions.envelope import (
    COMMIT_TIME,
    DELETE,
    INSERT,
    LSN,
    MASK,
    OPERATION,
    has_operation,
    is_delete,
    payload_columns,
)
from mirrorlog.functions.masks import has_any_bit
from mirrorlog.operators.latest import latest_per_key


def filter_updates_by_mask(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop updates whose update mask includes none of `columns`. The batch must still have all payload columns."""
    bit_positions = [payload_columns(batch).index(name) for name in columns]
    return batch.filter(
        has_operation(DELETE, INSERT) | has_any_bit(col(MASK), bit_positions)
    )


def delete_unless(
    batch: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the latest change per key, converted to a delete unless it satisfies `condition`.

    Filtering the batch instead would leave a stale row in the replica if an older version satisfied the condition.
    """
    operation = when(condition, col(OPERATION)).otherwise(DELETE)
    return latest_per_key(batch, keys).withColumn(OPERATION, operation)


def select_payload_columns(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop all payload columns except `columns`."""
    return batch.drop(*(name for name in payload_columns(batch) if name not in columns))


def mark_soft_deletes(
    batch: DataFrame, keys: Sequence[str], commits: DataFrame
) -> DataFrame:
    """Return the latest change per key with an `is_deleted` flag and, for deletes, the commit time as `deleted_at`."""
    latest_changes = latest_per_key(batch, keys).withColumn("is_deleted", is_delete())
    commit_times = commits.select(LSN, col(COMMIT_TIME).alias("deleted_at"))
    # Both branches of the union reuse one shuffle of the batch, and only the deletes are joined.
    deletes = latest_changes.filter("is_deleted").join(commit_times, LSN, "left")
    return latest_changes.filter("is_deleted IS NOT TRUE").unionByName(
        deletes, allowMissingColumns=True
    )
