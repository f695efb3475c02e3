"""Queries over the scheduler's run log: each run's settings and export file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions import text
from weektally.functions.export_names import export_name_at
from weektally.operators.numbering import with_neighbour
from weektally.sources.tables import read_table

SETTINGS = ("dsn", "out_dir", "timeout_text", "upload_url")


def label_runs(runs: DataFrame) -> DataFrame:
    """Return each run's export name and whether a later run overwrote the file.

    Runs collide when they write to the same directory in the same second. Ties on ``run_at`` go to
    the highest ``run_id``. The latest runs are joined back on ``run_id`` to avoid skew when many
    runs share a name.
    """
    named_runs = runs.withColumn("export_name", export_name_at("run_at"))
    latest_runs = (
        named_runs.groupBy("out_dir", "export_name")
        .agg(F.max(F.struct("run_at", "run_id")).alias("last"))
        .select("last.run_id", F.lit(True).alias("survives"))
    )
    is_overwritten = F.col("out_dir").isNotNull() & F.col("survives").isNull()
    return named_runs.join(latest_runs, "run_id", "left").select(
        "run_id", "export_name", is_overwritten.alias("overwritten")
    )


def read_settings(runs: DataFrame) -> DataFrame:
    """Return each run's timeout in seconds (0 if not an integer) and its blank settings."""
    blank_settings = (
        F.when(text.is_blank(F.col(setting)), setting) for setting in SETTINGS
    )
    return runs.select(
        "run_id",
        text.int_or_zero("timeout_text").alias("timeout_seconds"),
        text.int_or_null("timeout_text").isNotNull().alias("timeout_valid"),
        F.concat_ws(",", *blank_settings).alias("missing_settings"),
    )


def changed_settings(runs: DataFrame) -> DataFrame:
    """Return the settings that changed since the previous run with the same ``out_dir``.

    Each change is ``cleared``, ``filled`` or ``replaced``. Values are omitted because URLs and DSNs
    may contain credentials; use the two run IDs to look them up.
    """
    tracked = [setting for setting in SETTINGS if setting != "out_dir"]
    with_previous = with_neighbour(
        runs.dropna(subset="out_dir"),
        ["out_dir"],
        ["run_at", "run_id"],
        ["run_id", *tracked],
    )
    pairs = (
        F.struct(
            F.lit(setting).alias("setting"),
            F.col(f"neighbour.{setting}").alias("old"),
            F.col(setting).alias("new"),
        )
        for setting in tracked
    )
    was_blank = text.is_blank(F.col("old"))
    is_blank = text.is_blank(F.col("new"))
    change = F.when(is_blank, "cleared").when(was_blank, "filled").otherwise("replaced")
    return (
        with_previous.filter(F.col("neighbour").isNotNull())
        .select(
            "*",
            F.col("neighbour.run_id").alias("previous_run_id"),
            F.inline(F.array(*pairs)),
        )
        .filter(~F.equal_null("old", "new") & ~(was_blank & is_blank))
        .select(
            "out_dir",
            "run_id",
            "run_at",
            "previous_run_id",
            "setting",
            change.alias("change"),
        )
    )


def stamp_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logged run's export name, flagged if another run overwrote the file."""
    return label_runs(read_table(spark, sf_dir, "export_runs"))


def run_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logged run's effective timeout and missing settings."""
    return read_settings(read_table(spark, sf_dir, "export_runs"))


def setting_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each installation's setting changes, to help diagnose why its exports stopped."""
    return changed_settings(read_table(spark, sf_dir, "export_runs"))


def int_or_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct timeout string with its parsed value and run count."""
    runs_by_timeout = read_table(spark, sf_dir, "export_runs").groupBy("timeout_text")
    return runs_by_timeout.agg(F.count("*").alias("n_runs")).select(
        "timeout_text",
        text.int_or_zero("timeout_text").alias("timeout_seconds"),
        "n_runs",
    )
