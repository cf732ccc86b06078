"""Data quality checks for missing changes and inconsistencies between tables."""

from mirrorlog.jobs.audit.feeds import (
    before_image_check,
    change_sequence_check,
    declared_key_check,
    snapshot_handover_check,
)
from mirrorlog.jobs.audit.replicas import (
    consistent_cut_totals,
    ledger_bill_reconciliation,
    orphan_line_check,
    unbalanced_vouchers,
)

__all__ = [
    "before_image_check",
    "change_sequence_check",
    "consistent_cut_totals",
    "declared_key_check",
    "ledger_bill_reconciliation",
    "orphan_line_check",
    "snapshot_handover_check",
    "unbalanced_vouchers",
]
