"""Operational metrics for the sync: backlog, volume, skew and latency."""

from mirrorlog.jobs.monitoring.activity import (
    restated_business_days,
    transaction_summary,
    update_mask_usage,
)
from mirrorlog.jobs.monitoring.backlog import log_bounds, sync_backlog
from mirrorlog.jobs.monitoring.estimates import (
    approx_changed_keys,
    approx_column_profile,
    approx_hot_keys,
    approx_upload_delay,
)
from mirrorlog.jobs.monitoring.volume import (
    change_volume_alerts,
    change_volume_rollup,
    sync_interval_costs,
)

__all__ = [
    "approx_changed_keys",
    "approx_column_profile",
    "approx_hot_keys",
    "approx_upload_delay",
    "change_volume_alerts",
    "change_volume_rollup",
    "log_bounds",
    "restated_business_days",
    "sync_backlog",
    "sync_interval_costs",
    "transaction_summary",
    "update_mask_usage",
]
