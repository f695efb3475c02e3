"""Estimate metrics that are not additive across weeks, using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import in_reported_tier, is_live
from weektally.lifecycle.timelines import drop_null_keys
from weektally.operators.snapshots import DAYS_PER_WEEK
from weektally.sources.tables import read_table

AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def rolling_reach(connections: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct live accounts per application over a rolling four weeks and to date.

    Builds one HyperLogLog sketch with ``2 ** precision`` registers per application and week, then
    merges the sketches over each window. The default gives a standard error of about 1.2%.
    """
    app_window = Window.partitionBy("app_id").orderBy("day")
    windows = {
        "reach_4_weeks": app_window.rangeBetween(
            1 - 4 * DAYS_PER_WEEK, Window.currentRow
        ),
        "reach_to_date": app_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window)).alias(name)
        for name, window in windows.items()
    )
    return (
        drop_null_keys(connections)
        .filter(is_live())
        .groupBy("app_id", "week_end")
        .agg(F.hll_sketch_agg("account_id", precision).alias("accounts"))
        .withColumn("day", F.unix_date("week_end"))
        .select("app_id", "week_end", *estimates)
    )


def age_quantiles(connections: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate live connection age quantiles per week and tier (rank error ``1 / accuracy``)."""
    age = F.date_diff("week_end", "connected_on")
    quantiles = F.percentile_approx(age, list(AGE_QUANTILES.values()), accuracy)
    return (
        connections.filter(is_live() & in_reported_tier() & (age >= 0))
        .groupBy("week_end", "tier")
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
        )
    )


def approx_rolling_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each application's rolling four-week and cumulative distinct account counts."""
    return rolling_reach(read_table(spark, sf_dir, "connections"))


def approx_connection_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of live connection age per week and tier."""
    return age_quantiles(read_table(spark, sf_dir, "connections"))
