"""Format and parse export file names of the form ``<prefix>-dd-MM-yyyy-HH-mm-ss.csv``.

Timestamps are wall-clock times. Spark's pattern formatter applies the session time zone, which
shifts times in the daylight saving gap, so names are formatted and parsed field by field.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from weektally.model import EXPORT_PREFIX

_NAME_FORMAT = "%s-%02d-%02d-%04d-%02d-%02d-%02d.csv"
_TIMESTAMP_PATTERN = (
    r"(\d\d)-(\d\d)-(?!0000)(\d{4})-([01]\d|2[0-3])-([0-5]\d)-([0-5]\d)"
)


def export_name(at: datetime, prefix: str = EXPORT_PREFIX) -> str:
    """Return the export file name for a run timestamp."""
    return _NAME_FORMAT % (
        prefix,
        at.day,
        at.month,
        at.year,
        at.hour,
        at.minute,
        at.second,
    )


def export_name_at(at: Column | str, prefix: str = EXPORT_PREFIX) -> Column:
    """Return the ``export_name`` for a timestamp column, or null where the timestamp is null."""
    fields = [
        extract(at) for extract in (F.day, F.month, F.year, F.hour, F.minute, F.second)
    ]
    return F.when(
        F.isnotnull(at), F.format_string(_NAME_FORMAT, F.lit(prefix), *fields)
    )


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def export_time(path: Column | str, prefix: str = EXPORT_PREFIX) -> Column:
    """Parse the timestamp in an export file name. Return null for other files or invalid dates."""
    pattern = rf"\A{re.escape(prefix)}-{_TIMESTAMP_PATTERN}\.csv\z"
    day, month, year, *time_fields = (
        F.regexp_extract(base_name(path), pattern, group).try_cast("int")
        for group in range(1, 7)
    )
    return F.try_make_timestamp_ntz(year, month, day, *time_fields)
