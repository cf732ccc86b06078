"""Streaming sinks that maintain running totals or sessions over deduplicated changes.

The journal is committed before the result table, and both record the batch ID. If a failure occurs between the two
commits, the retried batch gets the same changes from the journal and is counted exactly once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval

from mirrorlog.operators.frames import build_range_filter
from mirrorlog.operators.merge import add_totals
from mirrorlog.operators.sessions import merge_sessions, build_partial_sessions
from mirrorlog.sinks.table import BATCH_KEY, Table
from mirrorlog.streaming.journal import ChangeJournal


@dataclass(frozen=True)
class TotalsSink:
    """Maintains running totals by `groups`. `contributions` maps changes to grouping columns and amounts to add."""

    table: Table
    journal: ChangeJournal
    groups: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            return
        deltas = self.contributions(self.journal.admit(batch_df, batch_id))
        self.table.merge(
            deltas,
            self.groups,
            lambda target: add_totals(target, deltas, self.groups),
            marks={BATCH_KEY: batch_id},
        )


@dataclass(frozen=True)
class SessionSink:
    """Sessionizes changes by `keys` on the event-time column `time`. A late change may extend a session or merge two.

    Files are clustered by time, so a batch rewrites only those containing a session near one of its changes.
    """

    table: Table
    journal: ChangeJournal
    keys: Sequence[str]
    time: str
    gap_minutes: int

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            return
        partials = build_partial_sessions(
            self.journal.admit(batch_df, batch_id),
            self.keys,
            self.time,
            self.gap_minutes,
        )
        self.table.merge(
            partials,
            self.keys,
            lambda target: merge_sessions(
                target.unionByName(partials), self.keys, self.gap_minutes
            ),
            among=build_range_filter(partials, "session_start", self._may_join),
            sort_by=["session_end"],
            marks={BATCH_KEY: batch_id},
        )

    def _may_join(self, min_start: Column, max_start: Column) -> Column:
        """Match sessions within one gap of partial sessions starting in this range. A partial spans at most one gap."""
        gap = make_dt_interval(mins=lit(self.gap_minutes))
        return (col("session_end") >= min_start - gap) & (
            col("session_start") <= max_start + gap + gap
        )
