"""Sync a table from JSON Lines files in a landing zone."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.operators.normalise import with_sync_time
from mirrorlog.sinks.replica import LsnGuardedReplica, replica_table
from mirrorlog.sinks.table import BATCH_KEY, Table
from mirrorlog.sources.json_export import (
    LINE,
    ExportSchema,
    get_invalid_lines,
    parse_lines,
    get_valid_changes,
)


@dataclass(frozen=True)
class ExportSync:
    """Merges valid lines into a replica and quarantines invalid ones. Tolerates late-arriving and duplicate files.

    The raw text breaks ties between conflicting lines at the same log position, so the replica stores the chosen line.
    """

    schema: ExportSchema
    replica: LsnGuardedReplica
    quarantine: Table

    @classmethod
    def under(
        cls, spark: SparkSession, base_path: str, schema: ExportSchema
    ) -> "ExportSync":
        replica = LsnGuardedReplica(
            replica_table(spark, f"{base_path}/replica"), list(schema.key), [LINE]
        )
        return cls(schema, replica, Table(spark, f"{base_path}/quarantine"))

    def __call__(
        self, lines: DataFrame, batch_id: str, sync_time: datetime | None = None
    ) -> None:
        """Apply one batch of lines. Retrying the most recent `batch_id` does not duplicate quarantined lines."""
        parsed = parse_lines(lines, self.schema).persist()
        try:
            if not self.quarantine.has_batch(batch_id):
                self.quarantine.append(
                    get_invalid_lines(parsed, "file_name"), {BATCH_KEY: batch_id}
                )
            self.replica.merge(
                with_sync_time(get_valid_changes(parsed).drop("file_name"), sync_time)
            )
        finally:
            parsed.unpersist()
