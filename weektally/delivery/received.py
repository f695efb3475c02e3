"""Reconcile the reports a receiver loaded against the warehouse as of each report's run time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import loaded_by, zero_if_null
from weektally.functions.text import null_if_empty
from weektally.model import MEASURES, REPORT_KEYS
from weektally.plans.report import sum_by_tier
from weektally.session import stage
from weektally.sources.tables import read_tables

DELIVERY_KEYS = ("week_end", "run_at")


def rebuild_deliveries(
    connections: DataFrame, apps: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Rebuild the report for each of ``deliveries (week_end, run_at)`` as of its run time.

    Connections are pre-aggregated per delivery and application before joining the app master table.
    The returned rows still need to be summed per delivery and report key.
    """
    is_loaded = loaded_by(F.col("run_at"))
    loaded_connections = connections.join(deliveries, "week_end").filter(is_loaded)
    sums = sum_by_tier(
        loaded_connections, [*DELIVERY_KEYS, "app_id", "app_name", "app_code"]
    )
    tokens = apps.groupBy("app_id", "app_token", "loaded_at").count()
    weighted = ((F.col(name) * F.col("count")).alias(name) for name in MEASURES)
    return (
        sums.join(tokens, "app_id")
        .filter(is_loaded)
        .select(*DELIVERY_KEYS, *REPORT_KEYS, *weighted)
    )


def audit_deliveries(
    connections: DataFrame, apps: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return each delivery's keys that are ``missing``, ``unexpected`` or have ``wrong_counts``.

    Both sides are summed per key. Null measures count as 0, and empty strings are treated as null
    because CSV cannot distinguish them. A union and a single aggregation avoid an outer join.
    """
    rebuilt = rebuild_deliveries(
        connections, apps, stage(delivered.select(*DELIVERY_KEYS).distinct())
    )

    def to_signed_rows(df: DataFrame, total_column: str, sign: int) -> DataFrame:
        return df.select(
            *DELIVERY_KEYS,
            *(null_if_empty(key).alias(key) for key in REPORT_KEYS),
            *((sign * zero_if_null(measure)).alias(measure) for measure in MEASURES),
            zero_if_null("total").alias(total_column),
        )

    total_columns = ("delivered_total", "rebuilt_total")
    issue = (
        F.when(F.isnull("delivered_total"), "missing")
        .when(F.isnull("rebuilt_total"), "unexpected")
        .when(
            F.greatest(*(F.col(measure) != 0 for measure in MEASURES)), "wrong_counts"
        )
    )
    return (
        to_signed_rows(delivered, "delivered_total", 1)
        .unionByName(
            to_signed_rows(rebuilt, "rebuilt_total", -1), allowMissingColumns=True
        )
        .groupBy(*DELIVERY_KEYS, *REPORT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in (*MEASURES, *total_columns)))
        .select(*DELIVERY_KEYS, *REPORT_KEYS, issue.alias("issue"), *total_columns)
        .filter(F.col("issue").isNotNull())
    )


def delivered_report_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report rows that were dropped, modified or added during delivery."""
    return audit_deliveries(
        *read_tables(spark, sf_dir, "connections", "apps", "delivered_reports")
    )
