"""The export job and additional CSV exports: detail rows, incremental changes and backfills."""

from weektally.export.backfill import weekly_report_backfill
from weektally.export.changes import report_changes_export
from weektally.export.details import latest_snapshot_export, timestamped_export

__all__ = [
    "latest_snapshot_export",
    "report_changes_export",
    "timestamped_export",
    "weekly_report_backfill",
]
