"""Input table schemas and the constants expected by the warehouse and the export receiver."""

from collections.abc import Iterable

# Maps each report column to the warehouse tier label it counts.
TIERS = {"paid": "QBO Sub", "free": "QBO Free", "trial": "QBO Trial"}

# Display header of each report column, in file order.
EXPORT_LAYOUT = {
    "app_name": "Application Name",
    "app_code": "Appid",
    "app_token": "Application Token",
    "total": "Total",
    "paid": "Qbo Sub",
    "free": "Qbo Free",
    "trial": "Qbo Trial",
}

# Export files are named <prefix>-dd-MM-yyyy-HH-mm-ss.csv.
EXPORT_PREFIX = "Appliveconnections"

# Default statement timeout, which deployments can override.
DEFAULT_TIMEOUT_SECONDS = 100000

REPORT_KEYS = ("app_name", "app_code", "app_token")
MEASURES = ("total", *TIERS)

# A connection links one account to one application.
CONNECTION_KEYS = ("account_id", "app_id")

# Column names and Spark types of each input table.
TABLES = {
    "connections": {
        "app_id": "bigint",
        "app_name": "string",
        "app_code": "string",
        "week_end": "date",
        "tier": "string",
        "active": "int",
        "account_id": "bigint",
        "connected_on": "date",
        "loaded_at": "timestamp_ntz",
    },
    "apps": {"app_id": "bigint", "app_token": "string", "loaded_at": "timestamp_ntz"},
    "export_runs": {
        "run_id": "bigint",
        "run_at": "timestamp_ntz",
        "dsn": "string",
        "out_dir": "string",
        "timeout_text": "string",
        "upload_url": "string",
    },
    "export_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "body": "string",
    },
    "upload_attempts": {
        "attempt_id": "bigint",
        "run_id": "bigint",
        "path": "string",
        "sent_at": "timestamp_ntz",
        "http_status": "int",
        "response": "string",
    },
    "delivered_reports": {
        "row_id": "bigint",
        "week_end": "date",
        "run_at": "timestamp_ntz",
        **dict.fromkeys(REPORT_KEYS, "string"),
        **dict.fromkeys(MEASURES, "bigint"),
    },
}

# Optional columns by table. For a part file, piece_of holds the path of the complete export.
OPTIONAL_COLUMNS = {"export_files": {"piece_of": "string"}}

# Columns required by the report; a source without the others can still be exported.
REPORT_INPUTS = {
    "connections": ("app_id", "app_name", "app_code", "week_end", "tier", "active"),
    "apps": ("app_id", "app_token"),
}


def table_schema(table: str, columns: Iterable[str] | None = None) -> str:
    """Return the DDL schema for an input table, or for the given subset of its columns."""
    types = TABLES[table] | OPTIONAL_COLUMNS.get(table, {})
    return ", ".join(f"{column} {types[column]}" for column in columns or TABLES[table])
