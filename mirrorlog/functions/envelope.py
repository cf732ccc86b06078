"""The CDC envelope: metadata columns that record each row image's log position and operation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

SOURCE_PREFIX = "__$"
STORED_PREFIX = "cdc_"

LSN = "cdc_start_lsn"
END_LSN = "cdc_end_lsn"
SEQVAL = "cdc_seqval"
OPERATION = "cdc_operation"
MASK = "cdc_update_mask"
ENVELOPE = (END_LSN, LSN, SEQVAL, OPERATION, MASK)

# These columns uniquely identify a change. Sorting by them reproduces the order of changes in the source.
LOG_ORDER = (LSN, SEQVAL, OPERATION)

SYNC_TIME = "sync_time"
SYNC_DATE = "sync_date"
COMMIT_TIME = "commit_time"
COMMIT_DAY = "commit_day"

# Source operation codes. Deletes and before-images contain the row's old values.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4


def source_name(column: str) -> str:
    """Return the source database's name for an envelope column."""
    return SOURCE_PREFIX + column.removeprefix(STORED_PREFIX)


def payload_columns(df: DataFrame) -> list[str]:
    """Return the source table's columns in order, excluding envelope (raw or normalised) and helper columns."""
    metadata_cols = {*ENVELOPE, SYNC_TIME, SYNC_DATE}
    return [
        name
        for name in df.columns
        if name not in metadata_cols and not name.startswith("__")
    ]


def has_operation(*codes: int) -> Column:
    return expr(f"{OPERATION} IN ({', '.join(map(str, codes))})")


def is_delete() -> Column:
    return has_operation(DELETE)


def is_live() -> Column:
    """Return a predicate that matches all operations except deletes."""
    return expr(f"{OPERATION} != {DELETE}")
