"""Reconcile report totals against the snapshot rows and compute corrected totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import (
    all_not_null,
    arrival_delay,
    in_other_tier,
    is_live,
    zero_if_null,
    sum_or_zero,
)
from weektally.functions.text import ascii_lower
from weektally.master.tokens import current_tokens
from weektally.model import CONNECTION_KEYS, TIERS
from weektally.operators.snapshots import filter_latest_week, latest_week
from weektally.sources.tables import read_latest_partition, read_table, read_tables
from weektally.trends.totals import filter_counted_rows

# The weekly load and export run this many days after the week ends.
ON_TIME_DAYS = 1


def reconcile(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Aggregate all snapshot rows by exclusion reason, or by how often the report counts them.

    Rows that can be classified without the master table are pre-aggregated into a few groups before
    the shuffle; the rest are aggregated to one row per application.
    """
    exclusion_reason = (
        F.when(F.col("week_end").isNull(), "no_week")
        .when(F.col("week_end") < latest_week(connections), "older_week")
        .when(in_other_tier(), "other_tier")
        .when(F.col("app_id").isNull(), "no_app_id")
    )
    aggregated = (
        connections.withColumn("left_out", exclusion_reason)
        .groupBy(
            "left_out", F.when(F.isnull("left_out"), F.col("app_id")).alias("app_id")
        )
        .agg(F.count("*").alias("n_rows"), sum_or_zero("active").alias("active_sum"))
    )
    match_count = zero_if_null("count")
    join_outcome = (
        F.when(match_count == 0, "unknown_app")
        .when(match_count == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        aggregated.join(apps.groupBy("app_id").count(), "app_id", "left")
        .groupBy(F.coalesce("left_out", join_outcome).alias("outcome"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("active_sum").alias("active_sum"),
            F.sum(F.col("active_sum") * match_count).alias("report_sum"),
        )
    )


def corrected_report(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Build the latest report per ``app_id``, correcting for over- and undercounting.

    Connections are deduplicated to their most recently loaded row. Tier matching ignores ASCII case
    and padding. Current tokens are left-joined, so applications without one are retained.
    """
    deduplicated = (
        filter_latest_week(connections)
        .filter(all_not_null(*CONNECTION_KEYS))
        .groupBy(*CONNECTION_KEYS)
        .agg(F.max(F.struct("loaded_at", "active", "tier")).alias("row"))
        .select("app_id", "row.active", ascii_lower(F.trim("row.tier")).alias("tier"))
    )
    tier = F.col("tier")
    labels = {name: label.lower() for name, label in TIERS.items()}
    return (
        deduplicated.filter(is_live() & tier.isin(*labels.values()))
        .groupBy("app_id")
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(tier == label).alias(name) for name, label in labels.items()),
        )
        .join(current_tokens(apps), "app_id", "left")
        .select("app_id", "app_token", "total", *labels)
    )


def late_arrival_impact(
    connections: DataFrame, on_time_days: int = ON_TIME_DAYS
) -> DataFrame:
    """Compare originally exported and current totals per week and application with late rows."""
    delay = arrival_delay()
    is_late = zero_if_null(delay) > on_time_days
    return (
        filter_counted_rows(connections)
        .groupBy("week_end", "app_id")
        .agg(
            sum_or_zero(F.when(~is_late, F.col("active"))).alias("on_time_total"),
            sum_or_zero("active").alias("final_total"),
            F.count_if(is_late).alias("late_rows"),
            F.max(delay).alias("max_delay_days"),
        )
        .filter(F.col("late_rows") > 0)
    )


def report_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a breakdown of all snapshot rows that reconciles to both the table and the report."""
    return reconcile(*read_tables(spark, sf_dir, "connections", "apps"))


def live_connections_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the latest report with connections deduplicated and unmatched applications retained."""
    return corrected_report(
        read_latest_partition(spark, sf_dir), read_table(spark, sf_dir, "apps")
    )


def late_row_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals that changed after their week was exported, to identify stale exports."""
    return late_arrival_impact(read_table(spark, sf_dir, "connections"))
