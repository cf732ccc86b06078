"""Models trained on the change history."""

from mirrorlog.jobs.models.forecast import change_volume_forecast
from mirrorlog.jobs.models.odd_transactions import odd_transaction_scores
from mirrorlog.jobs.models.outlets import outlet_change_clusters
from mirrorlog.jobs.models.void_risk import void_risk_model

__all__ = [
    "change_volume_forecast",
    "odd_transaction_scores",
    "outlet_change_clusters",
    "void_risk_model",
]
