"""Detect scheduled reports that never reached the receiver."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.export_names import export_name_at
from weektally.functions.measures import is_success
from weektally.operators.snapshots import DAYS_PER_WEEK, week_end_of
from weektally.sources.output_folders import export_path
from weektally.sources.tables import read_tables


def trace_exports(runs: DataFrame, files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the delivery status of every path in the run log, stored files or upload attempts.

    ``status`` is the furthest stage reached: ``no_file``, ``not_sent``, ``upload_failed`` or
    ``delivered``. The three inputs are unioned and aggregated once to avoid two outer joins.
    """
    expected_paths = runs.filter(F.col("out_dir").isNotNull()).select(
        F.concat_ws("/", "out_dir", export_name_at("run_at")).alias("path"), "run_id"
    )
    stored_paths = files.select(
        export_path(files).alias("path"), F.lit(True).alias("stored")
    )
    distinct_attempts = attempts.select(
        "path", "attempt_id", "sent_at", "http_status"
    ).distinct()
    status = (
        F.when(F.col("delivered_at").isNotNull(), "delivered")
        .when(F.col("n_attempts") > 0, "upload_failed")
        .when(F.col("stored"), "not_sent")
        .otherwise("no_file")
    )
    return (
        expected_paths.unionByName(stored_paths, allowMissingColumns=True)
        .unionByName(distinct_attempts, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.count("run_id").alias("n_runs"),
            (F.count("stored") > 0).alias("stored"),
            F.count("attempt_id").alias("n_attempts"),
            F.min(F.when(is_success(), F.col("sent_at"))).alias("delivered_at"),
        )
        .withColumn("status", status)
    )


def weeks_without_delivery(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the weeks with no successful upload between each installation's first and last run.

    An installation is identified by its output folder. Weeks run from Monday to Sunday.
    """
    upload_outcomes = attempts.groupBy("run_id").agg(
        F.bool_or(is_success()).alias("confirmed")
    )
    weekly = (
        runs.filter(F.col("out_dir").isNotNull())
        .join(upload_outcomes, "run_id", "left")
        .groupBy("out_dir", week_end_of("run_at").alias("ran_in"))
        .agg(F.count("*").alias("n_runs"), F.count_if("confirmed").alias("n_confirmed"))
    )
    next_run = F.lead("ran_in").over(Window.partitionBy("out_dir").orderBy("ran_in"))
    weeks_until_next_run = F.sequence(
        "ran_in", "silent_until", F.expr("INTERVAL 7 DAYS")
    )
    has_run = F.col("week_end") == F.col("ran_in")
    return (
        weekly.withColumn(
            "silent_until", F.coalesce(F.date_sub(next_run, DAYS_PER_WEEK), "ran_in")
        )
        .withColumn("week_end", F.explode(weeks_until_next_run))
        .filter(~has_run | (F.col("n_confirmed") == 0))
        .select(
            "out_dir",
            "week_end",
            F.when(has_run, F.col("n_runs")).otherwise(0).alias("n_runs"),
        )
    )


def changed_since_delivery(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the files that were modified after their last successful upload.

    The audit and the backlog both treat them as delivered, but the receiver's copy is stale.
    """
    last_uploads = (
        attempts.filter(is_success()).groupBy("path").agg(F.max("sent_at").alias("at"))
    )
    return (
        files.groupBy(export_path(files).alias("path"))
        .agg(F.max("modified_at").alias("modified_at"))
        .join(last_uploads, "path")
        .filter(F.col("modified_at") > F.col("at"))
        .select("path", "modified_at", F.col("at").alias("delivered_at"))
    )


def delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the runs, stored file, upload attempts and status of every known export path."""
    tables = read_tables(
        spark, sf_dir, "export_runs", "export_files", "upload_attempts"
    )
    return trace_exports(*tables)


def stale_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored files whose copy at the receiver is stale."""
    return changed_since_delivery(
        *read_tables(spark, sf_dir, "export_files", "upload_attempts")
    )


def missed_export_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weeks in which an installation had no run or no successful upload."""
    return weeks_without_delivery(
        *read_tables(spark, sf_dir, "export_runs", "upload_attempts")
    )
