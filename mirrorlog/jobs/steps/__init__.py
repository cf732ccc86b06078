"""Individual sync steps, each applied to a whole table, for inspecting what a run reads and would write."""

from mirrorlog.jobs.steps.merging import (
    cdc_merge,
    latest_per_key,
    merge_composite_key,
    merge_delete,
    merge_insert,
    merge_outcomes,
    merge_untouched,
    merge_update,
    partitioned_create,
    range_replay_merge,
    string_key_dedup,
    tombstone_filter,
)
from mirrorlog.jobs.steps.normalising import (
    binary_to_hex,
    envelope_rename,
    schema_pin,
    snapshot_envelope,
    staging_load,
    sync_date_partition,
    sync_time_stamp,
)
from mirrorlog.jobs.steps.reading import (
    change_range_scan,
    max_lsn,
    min_lsn,
    snapshot_scan,
)

__all__ = [
    "binary_to_hex",
    "cdc_merge",
    "change_range_scan",
    "envelope_rename",
    "latest_per_key",
    "max_lsn",
    "merge_composite_key",
    "merge_delete",
    "merge_insert",
    "merge_outcomes",
    "merge_untouched",
    "merge_update",
    "min_lsn",
    "partitioned_create",
    "range_replay_merge",
    "schema_pin",
    "snapshot_envelope",
    "snapshot_scan",
    "staging_load",
    "string_key_dedup",
    "sync_date_partition",
    "sync_time_stamp",
    "tombstone_filter",
]
