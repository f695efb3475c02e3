"""Weekly totals for the platform and its applications.

As in the report, totals sum the ``active`` flag over the reported tiers, including duplicate rows.
Unlike the report, they group by ``app_id``, so that a rename does not break a time series, and
treat a null flag as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import (
    all_not_null,
    in_reported_tier,
    is_live,
    zero_if_null,
    sum_or_zero,
)
from weektally.model import TIERS
from weektally.operators.snapshots import DAYS_PER_WEEK
from weektally.session import stage
from weektally.sources.tables import read_table


def filter_counted_rows(connections: DataFrame) -> DataFrame:
    """Keep rows in a reported tier with a non-null ``app_id`` and ``week_end``."""
    return connections.filter(in_reported_tier() & all_not_null("app_id", "week_end"))


def app_totals(connections: DataFrame, per: Sequence[str] = ("week_end",)) -> DataFrame:
    """Sum ``active`` as ``total``, grouped by the ``per`` columns and ``app_id``."""
    grouped = filter_counted_rows(connections).groupBy(*per, "app_id")
    return grouped.agg(sum_or_zero("active").alias("total"))


def platform_totals(connections: DataFrame) -> DataFrame:
    """Count connections, live applications and live accounts per week and tier.

    Each week also gets a subtotal row with tier ``all``. Rows are pre-aggregated to one per week
    and application (or account), with a flag for each tier. Counting those flags avoids distinct
    counts and the row expansion they would cause.
    """
    reported_rows = connections.filter(in_reported_tier() & all_not_null("week_end"))
    tier_labels = [*TIERS.values(), "all"]
    tier_conditions = [
        *(F.col("tier") == label for label in TIERS.values()),
        F.lit(True),
    ]

    def aggregate_weekly(key: str, count_alias: str, **measures: Column) -> DataFrame:
        key_aggs, tier_structs = [], []
        for i, (label, in_tier) in enumerate(zip(tier_labels, tier_conditions)):
            key_aggs.append(F.bool_or(in_tier & is_live()).alias(f"live_{i}"))
            fields = [
                F.count_if(F.col(f"live_{i}") & all_not_null(key)).alias(count_alias)
            ]
            for column, measure in measures.items():
                key_aggs.append(F.sum(F.when(in_tier, measure)).alias(f"{column}_{i}"))
                fields.append(F.sum(f"{column}_{i}").alias(column))
            tier_structs.append(F.struct(F.lit(label).alias("tier"), *fields))
        by_week = (
            reported_rows.groupBy("week_end", key).agg(*key_aggs).groupBy("week_end")
        )
        return by_week.agg(F.array(*tier_structs).alias("tiers")).select(
            "week_end", F.inline("tiers")
        )

    subtotal = F.max(F.when(F.col("tier") == "all", F.col("total")))
    share = F.try_divide("total", subtotal.over(Window.partitionBy("week_end")))
    return (
        aggregate_weekly("app_id", "n_apps", total=zero_if_null("active"))
        .filter(F.col("total").isNotNull())
        .join(aggregate_weekly("account_id", "n_accounts"), ["week_end", "tier"])
        .select(
            "week_end", "tier", "total", "n_apps", "n_accounts", share.alias("share")
        )
    )


def top_apps(connections: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` applications per week and tier, with their previous week's rank.

    Avoids ranking any week in full. Spark keeps only each task's top N rows before the shuffle, and
    the previous rank is computed by counting the applications that sorted at or above each top
    application in the previous week.
    """
    group_cols = ["week_end", "tier"]
    totals = stage(app_totals(connections, per=group_cols).filter(F.col("total") > 0))
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("total"), "app_id")
    )
    top_ranked = totals.withColumn("place", rank).filter(F.col("place") <= top_n)

    previous_week = totals.select(
        F.date_add("week_end", DAYS_PER_WEEK).alias("week_end"),
        "tier",
        "app_id",
        F.struct((-F.col("total")).alias("behind"), "app_id").alias("standing"),
    )
    top_ranked = stage(top_ranked.join(previous_week, [*group_cols, "app_id"], "left"))
    previous_ranks = (
        previous_week.select(*group_cols, F.col("standing").alias("rival"))
        .join(top_ranked, group_cols)
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*group_cols, "app_id")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_ranked.join(previous_ranks, [*group_cols, "app_id"], "left").select(
        *group_cols, "place", "app_id", "total", "previous_place"
    )


def weekly_tier_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return platform-wide totals per week and tier, with weekly subtotals and tier shares."""
    return platform_totals(read_table(spark, sf_dir, "connections"))


def top_apps_per_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten applications per week and tier, with their previous week's rank."""
    return top_apps(read_table(spark, sf_dir, "connections"))
