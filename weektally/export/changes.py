"""Incremental exports for a receiver that already has an earlier report.

Late-arriving rows and master data updates alter past weeks, so the current tables do not show what
was delivered. The baseline comes from the stored export, the receiver or the tables as of that run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.export_names import export_name
from weektally.functions.measures import loaded_by
from weektally.functions.text import null_if_empty
from weektally.model import (
    EXPORT_LAYOUT,
    EXPORT_PREFIX,
    MEASURES,
    REPORT_KEYS,
    table_schema,
)
from weektally.plans.report import latest_report, read_report
from weektally.session import materialize, work_folder
from weektally.sinks.csv_export import write_export
from weektally.sources.csv_export import read_export
from weektally.sources.tables import read_table

# Use a separate prefix so an incremental export is not mistaken for a full report.
CHANGES_PREFIX = f"{EXPORT_PREFIX}-changes"
CHANGES_LAYOUT = EXPORT_LAYOUT | {"change": "Change"}


def report_changes(baseline: DataFrame, report: DataFrame) -> DataFrame:
    """Return the change records that update a receiver's ``baseline`` report to ``report``.

    The receiver deletes its rows for every listed key, then inserts the ``added`` and ``changed``
    rows. A ``removed`` row has null measures. CSV cannot distinguish empty strings from null, so
    keys that differ only in that way are treated as one key with multiple rows.
    """
    keys = [null_if_empty(key).alias(key) for key in REPORT_KEYS]
    measures = F.struct(*MEASURES).alias("sums")
    is_new = F.col("is_new")
    current, previous = (df.select(*keys, measures) for df in (report, baseline))
    new_rows = F.when(F.col("n_now") > 0, F.array_repeat("sums", "n_now"))
    change = (
        F.when(F.isnull("sums"), "removed")
        .when(F.col("held"), "changed")
        .otherwise("added")
    )
    return (
        current.withColumn("is_new", F.lit(True))
        .union(previous.withColumn("is_new", F.lit(False)))
        .groupBy(*REPORT_KEYS, "sums")
        .agg(
            F.count_if(is_new).cast("int").alias("n_now"),
            F.count_if(~is_new).alias("n_before"),
        )
        .groupBy(*REPORT_KEYS)
        .agg(
            F.collect_list(new_rows).alias("now"),
            F.bool_or(F.col("n_before") > 0).alias("held"),
            F.bool_or(F.col("n_now") != F.col("n_before")).alias("differs"),
        )
        .filter("differs")
        .withColumn("sums", F.explode_outer(F.flatten("now")))
        .select(*REPORT_KEYS, "sums.*", change.alias("change"))
    )


def stored_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report from an export directory or file."""
    return read_export(spark, path, table_schema("delivered_reports", EXPORT_LAYOUT))


def report_as_of(
    connections: DataFrame, apps: DataFrame, run_at: datetime
) -> DataFrame:
    """Rebuild the report as of ``run_at``, for the latest week available at that time."""
    is_loaded = loaded_by(F.lit(run_at.isoformat()).cast("timestamp_ntz"))
    return latest_report(connections.filter(is_loaded), apps.filter(is_loaded))


def last_delivery(delivered: DataFrame) -> DataFrame:
    """Return the ``delivered_reports`` rows from the most recent delivery."""
    delivery_key = F.struct("run_at", "week_end")
    deliveries = delivered.select("run_at", "week_end").distinct()
    return delivered.filter(
        delivery_key == deliveries.agg(F.max(delivery_key)).scalar()
    )


def export_changes(
    baseline: DataFrame, report: DataFrame, out_dir: str, run_at: datetime
) -> DataFrame:
    """Write ``report_changes`` as a CSV export sorted by report key, and return the changes."""
    changes = materialize(report_changes(baseline, report))
    write_export(
        changes,
        out_dir,
        export_name(run_at, CHANGES_PREFIX),
        CHANGES_LAYOUT,
        REPORT_KEYS,
    )
    return changes


def report_changes_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the changes between the receiver's last delivery and the latest report."""
    baseline = last_delivery(read_table(spark, sf_dir, "delivered_reports"))
    out_dir = work_folder(spark, "changes")
    return export_changes(baseline, read_report(spark, sf_dir), out_dir, datetime.now())
