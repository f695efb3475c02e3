"""Data quality issues in the application master and their impact on the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import (
    all_not_null,
    in_reported_tier,
    is_live,
    zero_if_null,
)
from weektally.master.tokens import has_token
from weektally.operators.snapshots import filter_latest_week, latest_week
from weektally.session import stage
from weektally.sources.tables import read_latest_partition, read_table, read_tables
from weektally.trends.totals import app_totals


def master_issues(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the most severe master data issue for each reported application that has one.

    ``overcount`` is the resulting error in the reported total; a negative value is an undercount.
    """
    master_counts = apps.groupBy("app_id").agg(
        F.count("*").alias("master_rows"),
        F.count_distinct(F.when(has_token(), F.col("app_token"))).alias("n_tokens"),
    )
    # Find sole owners instead of shared tokens to avoid a potentially skewed join on the token.
    sole_owners = (
        apps.filter(has_token())
        .groupBy("app_token")
        .agg(F.min("app_id").alias("app_id"), F.max("app_id").alias("greatest"))
        .filter(F.col("app_id") == F.col("greatest"))
        .select("app_id", F.lit(True).alias("owns_a_token"))
        .distinct()
    )
    master_rows = zero_if_null("master_rows")
    n_tokens = zero_if_null("n_tokens")
    issue = (
        F.when(master_rows == 0, "missing")
        .when(n_tokens > 1, "several_tokens")
        .when(master_rows > 1, "repeated")
        .when(n_tokens == 0, "no_token")
        .when(F.col("owns_a_token").isNull(), "shared_token")
    )
    return (
        app_totals(filter_latest_week(connections), per=())
        .join(master_counts, "app_id", "left")
        .join(sole_owners, "app_id", "left")
        .select(
            "app_id",
            issue.alias("issue"),
            master_rows.alias("master_rows"),
            n_tokens.alias("n_tokens"),
            "total",
            (F.col("total") * (master_rows - 1)).alias("overcount"),
        )
        .filter(F.col("issue").isNotNull())
    )


def idle_applications(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Return registered applications with no live, reported connection in the latest week.

    The snapshots are scanned twice so that the expensive distinct account count only runs on the
    last live week of each idle application.
    """
    live = connections.filter(
        is_live() & in_reported_tier() & all_not_null("app_id", "week_end")
    )
    last_live_weeks = live.groupBy("app_id").agg(F.max("week_end").alias("week_end"))
    registered = apps.select("app_id").filter(all_not_null("app_id")).distinct()
    idle = stage(
        registered.join(last_live_weeks, "app_id", "left")
        .withColumn("days_idle", F.date_diff(latest_week(connections), "week_end"))
        .filter(F.col("days_idle").isNull() | (F.col("days_idle") > 0))
    )
    account_counts = (
        live.join(idle, ["app_id", "week_end"], "left_semi")
        .groupBy("app_id")
        .agg(F.count_distinct("account_id").alias("accounts"))
    )
    return idle.join(account_counts, "app_id", "left").select(
        "app_id",
        F.col("week_end").alias("last_live_week"),
        "days_idle",
        zero_if_null("accounts").alias("last_accounts"),
    )


def app_master_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find apps whose master rows make the report drop, duplicate or mislabel connections."""
    return master_issues(
        read_latest_partition(spark, sf_dir), read_table(spark, sf_dir, "apps")
    )


def idle_apps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return registered applications that are currently idle, with their last live week."""
    return idle_applications(*read_tables(spark, sf_dir, "connections", "apps"))
