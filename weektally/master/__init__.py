"""Application master data: tokens, data quality audits, name history and entity resolution."""

from weektally.master.audit import app_master_audit, idle_apps
from weektally.master.identity import app_identity_groups
from weektally.master.names import app_name_history
from weektally.master.tokens import app_master_upsert, weekly_totals_token_as_of

__all__ = [
    "app_identity_groups",
    "app_master_audit",
    "app_master_upsert",
    "app_name_history",
    "idle_apps",
    "weekly_totals_token_as_of",
]
