"""Predictive models trained on earlier weeks and backtested on the latest ones."""

from weektally.models.conversions import trial_conversion_score
from weektally.models.disconnects import disconnect_risk
from weektally.models.recommendations import app_recommendations

__all__ = [
    "app_recommendations",
    "disconnect_risk",
    "trial_conversion_score",
]
