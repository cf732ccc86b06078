"""Historical and point-in-time queries that require the change feeds."""

from mirrorlog.jobs.history.bills import (
    bill_line_history,
    column_audit_trail,
    edits_after_payment,
    replica_as_of_time,
    status_transitions,
)
from mirrorlog.jobs.history.ledger import ledger_restatement
from mirrorlog.jobs.history.menu import price_at_order, price_history
from mirrorlog.jobs.history.stock import (
    daily_closing_stock,
    stockout_periods,
    version_history,
)

__all__ = [
    "bill_line_history",
    "column_audit_trail",
    "daily_closing_stock",
    "edits_after_payment",
    "ledger_restatement",
    "price_at_order",
    "price_history",
    "replica_as_of_time",
    "status_transitions",
    "stockout_periods",
    "version_history",
]
