"""Join changes to their connection's commit log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import COMMIT_DAY, COMMIT_TIME, LSN
from mirrorlog.functions.positions import ZERO_POSITION, LogRange
from mirrorlog.functions.times import timestamp_ntz_literal
from mirrorlog.operators.skew import HotKeys, salted_join, deduplicate_if_skewed


def with_commit_time(
    changes: DataFrame,
    commits: DataFrame,
    how: str = "left",
    on: Sequence[str] = (LSN,),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `commit_time` and `commit_day`. Both are null past the end of the log; an inner join drops those rows.

    The commit log grows with the feeds, so it gets no broadcast hint. Both sides are shuffled by LSN, and
    the `hot` transactions are salted across several tasks.
    """
    joined = salted_join(
        changes, commits.select(*on, COMMIT_TIME), on, hot or HotKeys(), how
    )
    return joined.selectExpr(
        *quote_all(changes.columns), COMMIT_TIME, f"date({COMMIT_TIME}) AS {COMMIT_DAY}"
    )


def with_commit_time_skew_aware(
    changes: DataFrame, commits: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply `with_commit_time` to a raw feed that may be skewed by one large transaction or one duplicated change."""
    hot_keys = HotKeys.find(changes, [LSN])
    return with_commit_time(
        deduplicate_if_skewed(changes) if hot_keys else changes,
        commits,
        how,
        hot=hot_keys,
    )


def get_lsn_at_time(commits: DataFrame, as_of: datetime) -> str:
    """Return the highest LSN committed at or before `as_of`, or `ZERO_POSITION` if there is none."""
    latest = (
        commits.filter(col(COMMIT_TIME) <= timestamp_ntz_literal(as_of))
        .select(LSN)
        .orderBy(desc(LSN))
        .first()
    )
    return latest[0] if latest else ZERO_POSITION


def get_lsn_range(changes: DataFrame) -> LogRange:
    """Return the smallest LSN range that covers all of `changes`."""
    min_lsn, max_lsn = changes.agg(F.min(LSN), F.max(LSN)).first()
    return (
        LogRange.starting_at(min_lsn, max_lsn)
        if min_lsn
        else LogRange(ZERO_POSITION, ZERO_POSITION)
    )
