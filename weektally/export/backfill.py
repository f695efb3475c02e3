"""Backfill the exports of past weeks."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.model import EXPORT_LAYOUT, EXPORT_PREFIX
from weektally.operators.numbering import number_rows
from weektally.plans.report import build_report, export_order
from weektally.session import work_folder
from weektally.sinks.csv_export import ROWS_PER_PIECE, write_export_per_date
from weektally.sources.tables import read_tables


def backfill(
    connections: DataFrame,
    apps: DataFrame,
    out_dir: str,
    weeks: Collection[date] | None = None,
    rows_per_part: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Export the report for every stored week, or only for ``weeks``, and return the rows.

    All weeks are processed in one scan and one write. Exports for other weeks are left unchanged.
    """
    week = F.col("week_end")
    filtered = connections.filter(
        week.isNotNull() if weeks is None else week.isin(list(weeks))
    )
    reports = build_report(filtered, apps, per=["week_end"])
    numbered = number_rows(
        reports, export_order(), within=["week_end"], few_groups=True
    )
    write_export_per_date(
        numbered, out_dir, EXPORT_PREFIX, "week_end", EXPORT_LAYOUT, rows_per_part
    )
    return numbered.select("week_end", "row_no", *EXPORT_LAYOUT)


def weekly_report_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one export per stored week and return the report rows, numbered in export order."""
    connections, apps = read_tables(spark, sf_dir, "connections", "apps")
    return backfill(connections, apps, work_folder(spark, "backfill"))
