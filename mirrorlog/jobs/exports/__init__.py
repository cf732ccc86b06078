"""Jobs that process the dining table change feed, which lands as JSON files."""

from mirrorlog.jobs.exports.arrivals import (
    export_schema_drift,
    out_of_order_arrivals,
    replication_lag,
)
from mirrorlog.jobs.exports.loading import export_file_sync, export_quarantine

__all__ = [
    "export_file_sync",
    "export_quarantine",
    "export_schema_drift",
    "out_of_order_arrivals",
    "replication_lag",
]
