"""Ingest archived CSV exports into a single typed history table.

The files come from several versions of the job, and some were re-saved manually. Columns are
therefore matched by header, ignoring order and ASCII case, and the token column is optional.
Each export is accepted or rejected as a whole, whether it is a single file or several part files.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.csv_text import after_header, csv_records
from weektally.functions.export_names import export_time
from weektally.functions.measures import all_not_null, zero_if_null
from weektally.functions.text import ascii_lower, int_or_zero, null_if_empty
from weektally.model import EXPORT_LAYOUT, MEASURES, REPORT_KEYS
from weektally.session import stage, work_folder
from weektally.sinks.load_table import LoadTable
from weektally.sources.output_folders import export_path
from weektally.sources.tables import read_table

OPTIONAL_COLUMNS = ("app_token",)

HISTORY_SCHEMA = (
    "path string, row_no bigint, exported_at timestamp_ntz, app_name string, app_code string, "
    "app_token string, total int, paid int, free int, trial int"
)
LEDGER_SCHEMA = "path string, exported_at timestamp_ntz, modified_at timestamp_ntz, reason string, body string"


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse the exports in ``files``, returning their data ``rows`` or a rejection ``reason``.

    ``places`` holds each report column's 1-based position in the file, or null if it is missing.
    Each part file keeps its own row, with the export path in ``path`` and its own in ``file``.
    """
    records = F.col("records")
    header = F.col("header")
    column_positions = (
        F.nullifzero(F.array_position(header, title.lower())).cast("int").alias(column)
        for column, title in EXPORT_LAYOUT.items()
    )
    required = (
        f"places.{column}" for column in EXPORT_LAYOUT if column not in OPTIONAL_COLUMNS
    )
    rejection_reason = (
        F.when(records.isNull(), "bad_quoting")
        .when(header.isNull(), "empty")
        .when(~all_not_null(*required), "missing_column")
        .when(
            F.exists(records, lambda row: F.array_size(row) != F.array_size(header)),
            "ragged",
        )
    )
    return (
        files.select(
            export_path(files).alias("path"),
            F.col("path").alias("file"),
            "modified_at",
            "body",
        )
        .withColumn("exported_at", export_time("path"))
        .filter(F.col("exported_at").isNotNull())
        .withColumn("records", csv_records("body"))
        .withColumn(
            "header", F.transform(F.get(records, 0), lambda title: ascii_lower(title))
        )
        .withColumn("places", F.struct(*column_positions))
        .withColumn("reason", rejection_reason)
        .withColumn("rows", F.when(F.col("reason").isNull(), after_header(records)))
        .drop("records", "header")
    )


def add_piece_offsets(parsed: DataFrame) -> DataFrame:
    """Add ``rows_before``, the row offset within the export, to each staged, parsed file.

    If one part file is rejected, the rest of the export is rejected with reason ``broken_piece``.
    """
    export_window = Window.partitionBy("path")
    n_rows = F.array_size("rows")
    parts = parsed.filter(F.col("file") != F.col("path")).select(
        "file",
        (F.sum(n_rows).over(export_window.orderBy("file")) - n_rows).alias(
            "rows_before"
        ),
        F.when(F.count("reason").over(export_window) > 0, "broken_piece").alias(
            "fault"
        ),
    )
    updates = {
        "rows_before": zero_if_null("rows_before"),
        "reason": F.coalesce("reason", "fault"),
        "rows": F.when(F.col("fault").isNull(), F.col("rows")),
    }
    return (
        parsed.join(stage(parts), "file", "left")
        .withColumns(updates)
        .drop("file", "fault")
    )


def to_history_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per data record, mapping empty strings to null and non-integer counts to 0."""

    def get_field(column: str) -> Column:
        return F.try_element_at("fields", F.col(f"places.{column}"))

    records = parsed.select(
        *("path", "exported_at", "places", "rows_before"),
        F.posexplode("rows").alias("position", "fields"),
    )
    return records.select(
        "path",
        (F.col("rows_before") + F.col("position") + 1).alias("row_no"),
        "exported_at",
        *(null_if_empty(get_field(column)).alias(column) for column in REPORT_KEYS),
        *(int_or_zero(get_field(column)).alias(column) for column in MEASURES),
    )


class ExportHistory:
    """A history table under ``root``, partitioned by month, with a ledger of processed files."""

    def __init__(self, spark: SparkSession, root: str):
        month = F.trunc("exported_at", "month")
        self._rows = LoadTable(spark, f"{root}/rows", HISTORY_SCHEMA, month)
        self._ledger = LoadTable(spark, f"{root}/ledger", LEDGER_SCHEMA, month)

    def ingest(self, files: DataFrame) -> None:
        """Ingest new and modified exports, replacing any rows previously loaded from them.

        Change detection does not read file bodies. The ledger is committed last, so if a run fails
        between the two commits, the next run reprocesses the same files.
        """
        if self._ledger.n_loads():
            versions = files.select(export_path(files).alias("path"), "modified_at")
            new_versions = versions.join(
                self._ledger.read(), versions.columns, "left_anti"
            )
            changed_paths = stage(new_versions.select(F.col("path").alias("changed")))
            files = files.join(
                changed_paths, export_path(files) == F.col("changed"), "left_semi"
            )
        rejected_body = F.when(F.col("reason").isNotNull(), F.col("body"))
        parsed = add_piece_offsets(
            stage(parse_exports(files).withColumn("body", rejected_body))
        )
        load_id = uuid.uuid4().hex
        keys = parsed.select("path", "exported_at")
        self._rows.replace(load_id, keys, to_history_rows(parsed))
        self._ledger.replace(
            load_id, keys, parsed.drop("places", "rows", "rows_before")
        )

    def rows(self) -> DataFrame:
        return self._rows.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected exports with their rejection reason and raw content."""
        return self._ledger.read().filter(F.col("reason").isNotNull())


def archive_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all stored exports into a new history table and return its rows."""
    history = ExportHistory(spark, work_folder(spark, "history"))
    history.ingest(read_table(spark, sf_dir, "export_files"))
    return history.rows()
