"""Validate and deduplicate raw snapshots to one valid row per connection and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import (
    all_not_null,
    has_invalid_active_flag,
    sum_or_zero,
)
from weektally.model import TABLES
from weektally.operators.columns import require_types
from weektally.operators.hot_keys import mark_first
from weektally.session import work_folder
from weektally.sinks.tables import write_table
from weektally.sources.tables import read_table

KEYS = ("week_end", "app_id", "account_id")


def validate_rows(connections: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: the first failed check, otherwise ``kept`` or ``superseded``.

    The most recently loaded valid row per connection and week is kept, preferring live rows on ties.
    """
    reject_reason = (
        F.when(~all_not_null(*KEYS), "null_key")
        .when(has_invalid_active_flag(), "bad_flag")
        .when(F.col("tier").isNull() | (F.trim("tier") == ""), "no_tier")
    )
    validated = require_types(connections, TABLES["connections"]).withColumn(
        "outcome", reject_reason
    )
    latest_first = [F.desc("loaded_at"), F.desc("active")]
    flagged = mark_first(validated, [*KEYS, "outcome"], latest_first, "wins")
    dedup_outcome = F.when(F.col("wins"), "kept").otherwise("superseded")
    return flagged.withColumn("outcome", F.coalesce("outcome", dedup_outcome)).drop(
        "wins"
    )


def clean_load(connections: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the clean and quarantine tables, both partitioned by week.

    They are partitions ``zone=clean`` and ``zone=quarantine`` of ``<output_dir>/checked.parquet``,
    so the rows are written once and both outputs always come from the same run.
    """
    zone = F.when(F.col("outcome") == "kept", "clean").otherwise("quarantine")
    validated = validate_rows(connections).withColumn("zone", zone)
    stored = write_table(
        validated, output_dir, "checked", ["zone", "week_end"], gather=False
    )
    return (
        stored.filter(F.col("zone") == "clean").drop("zone", "outcome"),
        stored.filter(F.col("zone") == "quarantine").drop("zone"),
    )


def snapshot_clean_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the snapshots into a new directory and count the written rows by week and outcome."""
    connections = read_table(spark, sf_dir, "connections")
    clean, quarantine = clean_load(connections, work_folder(spark, "clean"))
    return (
        quarantine.unionByName(clean.withColumn("outcome", F.lit("kept")))
        .groupBy("week_end", "outcome")
        .agg(F.count("*").alias("n_rows"), sum_or_zero("active").alias("active_sum"))
    )
