"""Backfill a table's snapshot into a replica that is already consuming the change log."""

from datetime import datetime

from pyspark.sql import DataFrame

from mirrorlog.operators.frames import compute_balanced_boundaries, split_by_boundaries
from mirrorlog.operators.normalise import normalise_snapshot, with_sync_time
from mirrorlog.sinks.replica import LsnGuardedReplica

_BOUNDARIES_KEY = "backfill_cuts"
_PROGRESS_KEY = "backfill_done"


def backfill(
    replica: LsnGuardedReplica,
    snapshot: DataFrame,
    split_col: str,
    num_chunks: int,
    *,
    pause_after: int | None = None,
    sync_time: datetime | None = None,
) -> bool:
    """Merge `snapshot` in `num_chunks` ranges of the integer key column `split_col`. Return True once all are merged.

    Each chunk is committed with a progress checkpoint. A backfill that failed, or paused after `pause_after`
    chunks to let changes be merged, resumes at the next chunk using its original boundaries. Snapshot rows
    have LSN zero, so they never overwrite a changed row or restore a deleted one.
    """
    metadata = replica.table.version().marks
    boundaries = (
        metadata[_BOUNDARIES_KEY]
        if _BOUNDARIES_KEY in metadata
        else compute_balanced_boundaries(snapshot, split_col, num_chunks)
    )
    chunks = split_by_boundaries(snapshot, split_col, boundaries)
    num_merged = metadata.get(_PROGRESS_KEY, 0)
    for chunk in chunks[num_merged:][:pause_after]:
        num_merged += 1
        replica.merge(
            with_sync_time(normalise_snapshot(chunk), sync_time),
            {_BOUNDARIES_KEY: boundaries, _PROGRESS_KEY: num_merged},
        )
    return num_merged == len(chunks)
