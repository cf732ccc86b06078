"""Emit alerts when a row transitions between levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, when

from mirrorlog.errors import StaleBatchError
from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import LOG_ORDER, payload_columns
from mirrorlog.operators.frames import match_keys
from mirrorlog.operators.merge import merge_newer
from mirrorlog.operators.timeline import Timeline, last_before
from mirrorlog.sinks.table import BATCH_KEY, Table

_PROGRESS_KEY = "reached"


@dataclass(frozen=True, eq=False)
class AlertSink:
    """Appends a row to `table` for each change that causes a level transition listed in `alerts`.

    `level` evaluates to a change's level, or null if the level is unchanged. `levels` is the state table holding
    each key's latest change with a non-null level. Alerts cannot be retracted, so batches must arrive in log order;
    an out-of-order batch fails the stream.
    """

    table: Table
    levels: Table
    keys: Sequence[str]
    level: Column
    alerts: Mapping[tuple[str, str], str]

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.levels.has_batch(batch_id):
            return
        high_watermark = self._check_order(batch_df)
        changes = batch_df.withColumn("level", self.level).filter("level IS NOT NULL")
        # Commit alerts first: a crash between the two commits leaves the state they were derived from unchanged.
        if not self.table.has_batch(batch_id):
            alerts_df = self._with_alert(changes).select(
                *quote_all(payload_columns(batch_df)), "alert", *LOG_ORDER
            )
            self.table.append(alerts_df, {BATCH_KEY: batch_id})
        self.levels.merge(
            changes,
            self.keys,
            lambda target: merge_newer(target, changes, self.keys),
            marks={BATCH_KEY: batch_id, _PROGRESS_KEY: high_watermark},
        )

    def _check_order(self, batch_df: DataFrame) -> str:
        """Validate that the batch arrived in log order and return the new high watermark."""
        high_watermark = self.levels.mark(_PROGRESS_KEY) or ""
        position = concat_ws("/", *LOG_ORDER)
        min_position, max_position = batch_df.agg(
            F.min(position), F.max(position)
        ).first()
        if min_position is not None and min_position < high_watermark:
            raise StaleBatchError(
                f"the batch starts at {min_position}, but alerts were raised up to {high_watermark}"
            )
        return max_position or high_watermark

    def _with_alert(self, changes: DataFrame) -> DataFrame:
        changes_with_state = changes
        if self.levels.exists():
            changes_with_state = changes.unionByName(
                match_keys(self.levels.read(), changes, self.keys)
            )
        alert = coalesce(
            *(
                when(
                    (col("__before") == from_level) & (col("level") == to_level),
                    alert_name,
                )
                for (from_level, to_level), alert_name in self.alerts.items()
            )
        )
        timeline = Timeline(self.keys, like=changes)
        return (
            timeline.annotate(
                timeline.collapse(changes_with_state),
                __before=last_before(col("level")),
            )
            .withColumn("alert", alert)
            .filter("alert IS NOT NULL")
        )
