"""Predict trial-to-paid conversion from the number and timing of an account's connections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import all_not_null, is_live, zero_if_null
from weektally.model import TIERS
from weektally.models.scorecard import BacktestResult, backtest
from weektally.operators.snapshots import latest_week
from weektally.session import materialize
from weektally.sources.tables import read_table

HORIZON_DAYS = 28

FEATURE_BINS = {
    "n_apps": (2, 3, 4, 5, 8),
    "n_live_apps": (1, 2, 3, 5),
    "trial_weeks": (2, 3, 5, 6, 7, 9, 11),
    "age_days": (0, 14, 28, 56, 112),
}


def build_trial_samples(
    connections: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one sample per non-paying trial account and week, with a ``converted`` label."""
    is_paid = F.col("tier") == TIERS["paid"]
    by_day = Window.partitionBy("account_id").orderBy("day")
    horizon_window = by_day.rangeBetween(1, horizon_days)
    first_connected = F.min("connected_on").over(by_day)
    return (
        connections.filter(all_not_null("account_id", "week_end"))
        .filter(F.col("tier").isin(TIERS["trial"], TIERS["paid"]))
        .groupBy(
            "account_id", "week_end", F.when(~is_paid, F.col("app_id")).alias("app_id")
        )
        .agg(
            F.bool_or(is_paid).alias("pays"),
            F.bool_or(is_live()).alias("live"),
            F.min("connected_on").alias("connected_on"),
        )
        .groupBy("account_id", "week_end")
        .agg(
            F.bool_or("pays").alias("pays"),
            F.count("app_id").alias("n_apps"),
            F.count_if("live").alias("n_live_apps"),
            F.min("connected_on").alias("connected_on"),
        )
        .withColumn("day", F.unix_date("week_end"))
        .withColumns(
            {
                "trial_weeks": F.count_if(~F.col("pays")).over(by_day),
                "age_days": F.date_diff("week_end", first_connected),
                "converted": zero_if_null(F.count_if("pays").over(horizon_window)) > 0,
                "days_ago": F.date_diff(latest_week(connections), "week_end"),
            }
        )
        .filter(~F.col("pays"))
    )


def backtest_conversions(
    connections: DataFrame, horizon_days: int = HORIZON_DAYS
) -> BacktestResult:
    """Score the accounts that were on trial ``horizon_days`` before the latest snapshot.

    To avoid leakage, training data ends one horizon earlier, so all its labels are known by then.
    """
    samples = materialize(build_trial_samples(connections, horizon_days))
    train_df = samples.filter(F.col("days_ago") >= 2 * horizon_days)
    test_df = samples.filter(F.col("days_ago") == horizon_days)
    return backtest(
        train_df, test_df, ["account_id"], FEATURE_BINS, "score", "converted"
    )


def trial_conversion_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return conversion scores and actual outcomes for accounts on trial four weeks ago."""
    return backtest_conversions(read_table(spark, sf_dir, "connections")).scores
