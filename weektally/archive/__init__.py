"""Catalog, validate and ingest the CSV exports archived by previous runs."""

from weektally.archive.catalog import archive_catalog
from weektally.archive.changes import archive_changes
from weektally.archive.ingest import archive_ingest
from weektally.archive.validation import archive_validation

__all__ = [
    "archive_catalog",
    "archive_changes",
    "archive_ingest",
    "archive_validation",
]
