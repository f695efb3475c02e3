"""Exports of the latest snapshot's detail rows, which are far larger than the report."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.export_names import export_name
from weektally.functions.measures import sum_or_zero
from weektally.model import REPORT_INPUTS, TIERS, table_schema
from weektally.operators.columns import select_columns
from weektally.operators.snapshots import filter_latest_week
from weektally.session import work_folder
from weektally.sinks.csv_export import Export, write_export
from weektally.sources.csv_export import read_export
from weektally.sources.tables import empty_table, read_latest_partition
from weektally.storage import Folder

DETAIL_COLUMNS = REPORT_INPUTS["connections"]
DETAIL_SCHEMA = table_schema("connections", DETAIL_COLUMNS)

# (run_at, tier) pairs. The first two runs fall in the same second, so their export names collide.
SAMPLE_RUNS = (
    (datetime(2024, 7, 22, 14, 5, 9, 200_000), None),
    (datetime(2024, 7, 22, 14, 5, 9, 900_000), TIERS["paid"]),
    (datetime(2024, 8, 1, 0, 30), TIERS["trial"]),
)


def export_details(
    connections: DataFrame, out_dir: str, run_at: datetime, tier: str | None = None
) -> Export | None:
    """Export the latest week's rows directly from the scan, optionally filtered by ``tier``."""
    details = filter_latest_week(select_columns(connections, DETAIL_COLUMNS))
    if tier is not None:
        details = details.filter(F.col("tier") == tier)
    return write_export(details, out_dir, export_name(run_at))


def detail_export_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compute control totals for each detail export in ``out_dir``."""
    exports = (
        read_export(spark, f"{out_dir}/{name}", DETAIL_SCHEMA).select(
            F.lit(name), "active"
        )
        for name in Folder(spark, out_dir).names()
        if name.endswith(".csv")
    )
    details = reduce(
        DataFrame.union, exports, empty_table(spark, "export_name string, active int")
    )
    return details.groupBy("export_name").agg(
        F.count("*").alias("n_rows"), sum_or_zero("active").alias("active_sum")
    )


def latest_snapshot_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest snapshot and read it back with its original column types."""
    connections = read_latest_partition(spark, sf_dir)
    export = export_details(connections, work_folder(spark, "details"), datetime.now())
    if not export:
        return empty_table(spark, DETAIL_SCHEMA)
    return read_export(spark, export.path, DETAIL_SCHEMA)


def timestamped_export(
    spark: SparkSession,
    sf_dir: str,
    runs: Sequence[tuple[datetime, str | None]] = SAMPLE_RUNS,
) -> DataFrame:
    """Run several exports into one new directory and return totals for those not overwritten."""
    connections = read_latest_partition(spark, sf_dir)
    out_dir = work_folder(spark, "details")
    for run_at, tier in runs:
        export_details(connections, out_dir, run_at, tier)
    return detail_export_totals(spark, out_dir)
