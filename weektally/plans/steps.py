"""Standalone queries for each step from the snapshot table to the export.

Use them to trace a value in the report back to its source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import amount_if, in_reported_tier
from weektally.model import EXPORT_LAYOUT, REPORT_INPUTS, REPORT_KEYS, TABLES, TIERS
from weektally.operators.columns import (
    apply_layout,
    cast_to_string,
    select_columns,
    require_types,
)
from weektally.operators.numbering import number_rows
from weektally.operators.snapshots import filter_latest_week
from weektally.plans.report import export_order, read_report, sum_by_tier
from weektally.sources.tables import read_latest_partition, read_table


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all snapshot rows and validate the table's schema."""
    return require_types(
        read_table(spark, sf_dir, "connections"), TABLES["connections"]
    )


def bind_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the snapshot columns used by the report, by name rather than position."""
    return select_columns(
        read_table(spark, sf_dir, "connections"), REPORT_INPUTS["connections"]
    )


def global_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reporting week, which is the maximum ``week_end``."""
    return read_latest_partition(spark, sf_dir).agg(
        F.max("week_end").alias("latest_week")
    )


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all rows for the latest week, regardless of tier or active flag."""
    connections = read_latest_partition(spark, sf_dir)
    return filter_latest_week(select_columns(connections, REPORT_INPUTS["connections"]))


def filter_in_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the latest snapshot to the reported tiers."""
    return latest_snapshot(spark, sf_dir).filter(in_reported_tier())


def case_when(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add one column per tier with each reported row's contribution to that tier."""
    amounts = {
        name: amount_if("tier", label, "active") for name, label in TIERS.items()
    }
    return filter_in_list(spark, sf_dir).withColumns(amounts)


def dimension_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join reported rows to the master table to add tokens, producing one row per match."""
    tokens = select_columns(read_table(spark, sf_dir, "apps"), REPORT_INPUTS["apps"])
    return filter_in_list(spark, sf_dir).join(tokens, "app_id")


def project_alias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the joined rows to the report's columns. Summing them produces the report."""
    amounts = (
        amount_if("tier", label, "active").alias(name) for name, label in TIERS.items()
    )
    total = F.col("active").alias("total")
    return dimension_join(spark, sf_dir).select(*REPORT_KEYS, total, *amounts)


def grouped_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report totals without the tier breakdown."""
    return read_report(spark, sf_dir).select(*REPORT_KEYS, "total")


def category_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tier breakdown per week and application ID, before the master table join."""
    return sum_by_tier(read_table(spark, sf_dir, "connections"), ["week_end", "app_id"])


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that an export would contain."""
    return read_report(spark, sf_dir).agg(F.count("*").alias("n_rows"))


def sort_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the report by name, short ID and token."""
    return read_report(spark, sf_dir).orderBy(*REPORT_KEYS)


def sort_by_total_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the report rows in export order."""
    return number_rows(read_report(spark, sf_dir), export_order())


def columns_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast every report column to its exported string representation."""
    return cast_to_string(read_report(spark, sf_dir))


def export_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report as string columns with their display headers."""
    return apply_layout(columns_as_text(spark, sf_dir), EXPORT_LAYOUT)
