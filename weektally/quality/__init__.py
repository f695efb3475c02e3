"""Snapshot profiling and cleaning, and source-to-report reconciliation."""

from weektally.quality.cleaning import snapshot_clean_load
from weektally.quality.profile import (
    account_tier_conflicts,
    live_connections_ready,
    snapshot_arrival,
    snapshot_quality,
)
from weektally.quality.reconciliation import (
    late_row_restatement,
    live_connections_corrected,
    report_reconciliation,
)

__all__ = [
    "account_tier_conflicts",
    "late_row_restatement",
    "live_connections_corrected",
    "live_connections_ready",
    "report_reconciliation",
    "snapshot_arrival",
    "snapshot_clean_load",
    "snapshot_quality",
]
