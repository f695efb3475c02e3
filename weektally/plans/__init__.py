"""Queries for the live-connections report and its intermediate steps."""

from weektally.plans.report import live_connections, live_connections_no_token
from weektally.plans.steps import (
    bind_columns,
    case_when,
    category_breakdown,
    columns_as_text,
    dimension_join,
    export_layout,
    filter_in_list,
    global_max,
    grouped_sum,
    latest_snapshot,
    project_alias,
    row_count,
    scan_table,
    sort_by_name,
    sort_by_total_text,
)

__all__ = [
    "bind_columns",
    "case_when",
    "category_breakdown",
    "columns_as_text",
    "dimension_join",
    "export_layout",
    "filter_in_list",
    "global_max",
    "grouped_sum",
    "latest_snapshot",
    "live_connections",
    "live_connections_no_token",
    "project_alias",
    "row_count",
    "scan_table",
    "sort_by_name",
    "sort_by_total_text",
]
