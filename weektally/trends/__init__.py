"""Trend analysis of the report's totals."""

from weektally.trends.changes import (
    app_total_anomalies,
    app_total_trend,
    week_over_week_change,
)
from weektally.trends.history import report_history_upsert
from weektally.trends.totals import top_apps_per_tier, weekly_tier_totals

__all__ = [
    "app_total_anomalies",
    "app_total_trend",
    "report_history_upsert",
    "top_apps_per_tier",
    "week_over_week_change",
    "weekly_tier_totals",
]
