"""Helpers for rebuilding a replica from a snapshot and the subsequent change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mirrorlog.errors import ConfigurationError, LogGapError
from mirrorlog.functions.positions import LogRange
from mirrorlog.operators.drift import (
    forward_fill_missing_columns,
    fill_missing_from_stored,
)
from mirrorlog.operators.latest import latest_per_key
from mirrorlog.operators.merge import conform_batch
from mirrorlog.operators.normalise import normalise, normalise_snapshot
from mirrorlog.plans.specs import TableSpec
from mirrorlog.sources.base import ChangeSource


def validate_retention(source: ChangeSource, spec: TableSpec, start_lsn: str) -> None:
    """Raise `LogGapError` if the source may have purged changes after `start_lsn`."""
    min_lsn = source.retention_floor(spec.source_table)
    if min_lsn is not None and min_lsn > start_lsn:
        raise LogGapError(
            f"{spec.source_table} needs the changes after {start_lsn}, but the source only keeps those from"
            f" {min_lsn}; reload the table from a newer snapshot"
        )


def get_reload_lsn(source: ChangeSource, spec: TableSpec) -> str | None:
    """Return the LSN after which changes must be applied to the snapshot, or None if it is read from the live table."""
    snapshot_lsn = source.snapshot_position(spec.source_table)
    if snapshot_lsn is not None:
        validate_retention(source, spec, snapshot_lsn)
    elif not source.is_live:
        raise ConfigurationError(
            f"the stored snapshot of {spec.source_table} needs a snapshot_position to be reloaded"
        )
    return snapshot_lsn


def build_full_load_batch(
    source: ChangeSource, spec: TableSpec, keys: Sequence[str], log_range: LogRange
) -> DataFrame:
    """Build a normalised batch whose latest record per key is its row, or its delete, as of the end of `log_range`."""
    snapshot = normalise_snapshot(source.snapshot(spec.source_table, keys))
    changes = conform_batch(
        normalise(source.changes(spec.source_table, log_range)),
        snapshot.schema,
        spec.allow_new_columns,
    )
    changes = fill_missing_from_stored(
        forward_fill_missing_columns(changes, keys),
        latest_per_key(snapshot, keys),
        keys,
    )
    return snapshot.unionByName(changes, allowMissingColumns=True)
