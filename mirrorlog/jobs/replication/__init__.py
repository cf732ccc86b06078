"""Replication jobs, from initial load to compaction, including derived tables and feeds."""

from mirrorlog.jobs.replication.configured import connection_sync, multi_table_sync
from mirrorlog.jobs.replication.derived import (
    maintained_bill_lines,
    maintained_daily_revenue,
    sampled_replica,
)
from mirrorlog.jobs.replication.feeds import (
    change_event_export,
    net_changes,
    undo_range_feed,
)
from mirrorlog.jobs.replication.serving import (
    card_erasure,
    published_replicas,
    reload_after_log_gap,
)
from mirrorlog.jobs.replication.upkeep import feed_compaction, replica_compaction
from mirrorlog.jobs.replication.variants import (
    column_subset_sync,
    filtered_sync,
    out_of_order_sync,
    snapshot_backfill,
    soft_delete_sync,
)

__all__ = [
    "card_erasure",
    "change_event_export",
    "column_subset_sync",
    "connection_sync",
    "feed_compaction",
    "filtered_sync",
    "maintained_bill_lines",
    "maintained_daily_revenue",
    "multi_table_sync",
    "net_changes",
    "out_of_order_sync",
    "published_replicas",
    "reload_after_log_gap",
    "replica_compaction",
    "sampled_replica",
    "snapshot_backfill",
    "soft_delete_sync",
    "undo_range_feed",
]
