"""Streaming jobs. Each replays a stored feed in three batches, restarting the streaming query for each batch."""

from mirrorlog.jobs.streams.live import (
    stream_account_balances,
    stream_outlet_sessions,
    stream_stockout_alerts,
    stream_transaction_join,
    stream_write_rates,
)
from mirrorlog.jobs.streams.replicas import (
    stream_change_archive,
    stream_export_ingest,
    stream_multi_table_sync,
    stream_sync,
    stream_version_history,
)

__all__ = [
    "stream_account_balances",
    "stream_change_archive",
    "stream_export_ingest",
    "stream_multi_table_sync",
    "stream_outlet_sessions",
    "stream_stockout_alerts",
    "stream_sync",
    "stream_transaction_join",
    "stream_version_history",
    "stream_write_rates",
]
