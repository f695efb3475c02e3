"""Upload stored exports and audit the run and upload logs."""

from weektally.delivery.audit import (
    delivery_audit,
    missed_export_weeks,
    stale_deliveries,
)
from weektally.delivery.publish import publish_backlog, publish_exports
from weektally.delivery.received import delivered_report_audit
from weektally.delivery.receiver_health import receiver_outages, receiver_reliability
from weektally.delivery.run_log import (
    int_or_zero,
    run_settings,
    setting_changes,
    stamp_label,
)

__all__ = [
    "delivered_report_audit",
    "delivery_audit",
    "int_or_zero",
    "missed_export_weeks",
    "publish_backlog",
    "publish_exports",
    "receiver_outages",
    "receiver_reliability",
    "run_settings",
    "setting_changes",
    "stale_deliveries",
    "stamp_label",
]
