"""Predict which live connections will churn by the following week.

A sample is one live week of one connection. Features are joined to the connection timelines, which
are exploded into samples only for aggregation or scoring, so the samples are never shuffled.
"""

import logging
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.bits import clear_bits
from weektally.functions.measures import zero_if_null
from weektally.functions.text import ascii_lower
from weektally.lifecycle.timelines import has_week, explode_live_weeks, build_timelines
from weektally.model import CONNECTION_KEYS, TIERS
from weektally.models.scorecard import BacktestResult, backtest
from weektally.operators.snapshots import DAYS_PER_WEEK, latest_week
from weektally.session import stage
from weektally.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURE_BINS = {
    "tier_lift": (0.6, 0.75, 0.95, 1.1, 1.5, 2.2, 3.5),
    "app_lift": (0.6, 0.75, 0.9, 1.1, 1.3, 1.6),
    "age_days": (0, 14, 28, 56, 112),
}

# Smoothing prior: shrinks a tier's or app's lift toward 1 until it has about this many disconnects.
PRIOR_LOSSES = 8

# Accounts are hashed into this many folds; each fold's lifts are computed from the other folds.
FOLDS = 8

# Only train on weeks whose survival rate is at least this fraction of the median survival rate.
MIN_SURVIVAL = 0.8


def tier_timelines(connections: DataFrame) -> DataFrame:
    """Run ``build_timelines`` per tier, including unreported tiers.

    Each live week of a connection is set in the ``in_tier`` bitmask of exactly one row.
    """
    latest = latest_week(connections)
    connected_on = F.min(F.when(F.col("week_end") < latest, F.col("connected_on")))
    by_tier = Window.partitionBy(*CONNECTION_KEYS, "page").orderBy(F.desc("tier"))
    assigned_mask, live_mask = (
        F.bit_or("live").over(by_tier.rowsBetween(Window.unboundedPreceding, end))
        for end in (-1, Window.unboundedFollowing)
    )
    return (
        build_timelines(connections, connected_on.alias("connected_on"), per=["tier"])
        .withColumns(
            {
                "live": live_mask,
                "in_tier": clear_bits(F.col("live"), zero_if_null(assigned_mask)),
            }
        )
        .withColumn("tier", F.coalesce(ascii_lower(F.trim("tier")), F.lit("")))
        .withColumn("fold", F.pmod(F.xxhash64("account_id"), FOLDS))
        .withColumn("latest_week", latest)
        .drop(*TIERS)
    )


def build_weekly_samples(timelines: DataFrame) -> DataFrame:
    """Build one sample per connection and live week before the latest, with a ``lost`` label."""
    derived_cols = {
        "days_ago": F.date_diff("latest_week", "week_end"),
        "age_days": F.date_diff("week_end", "connected_on"),
        "lost": ~has_week("live", 1),
    }
    samples = (
        explode_live_weeks(timelines)
        .filter(has_week("in_tier"))
        .withColumns(derived_cols)
    )
    return samples.filter(F.col("days_ago") >= DAYS_PER_WEEK)


def loss_rates(
    samples: DataFrame, min_survival: float = MIN_SURVIVAL
) -> dict[date, float]:
    """Return the churn rate of each week that is valid for training.

    A missing or incomplete snapshot inflates the previous week's churn. Weeks with a survival rate
    below ``min_survival`` times the median are therefore logged and excluded; 0 keeps all weeks.
    """
    rates = dict(
        samples.groupBy("week_end").agg(F.avg(F.col("lost").cast("int"))).collect()
    )
    median_survival = median([1 - rate for rate in rates.values() if rate < 1] or [1])
    valid_rates = {
        week: rate
        for week, rate in rates.items()
        if 1 - rate >= min_survival * median_survival
    }
    for week in sorted(rates.keys() - valid_rates.keys()):
        log.warning(
            "Not learning from %s, after which %.0f%% seem lost",
            week,
            100 * rates[week],
        )
    return valid_rates


def out_of_fold_lift(
    samples: DataFrame, key: str, lift_col: str, rates: dict[date, float]
) -> DataFrame:
    """Compute smoothed churn lift (observed over expected) per ``key`` and fold.

    Uses only the weeks in ``rates``, and excludes each fold's own samples to avoid target leakage.
    """
    is_training_week = F.col("week_end").isin(list(rates))
    n_samples, n_lost = (
        F.sum(count).over(Window.partitionBy(key)) - F.col(count)
        for count in ("n_cases", "n_lost")
    )
    expected = n_samples * median(rates.values() or [0.0])
    return (
        samples.groupBy(key, "fold")
        .agg(
            F.count_if(is_training_week).alias("n_cases"),
            F.count_if(is_training_week & F.col("lost")).alias("n_lost"),
        )
        .select(
            key,
            "fold",
            ((n_lost + PRIOR_LOSSES) / (expected + PRIOR_LOSSES)).alias(lift_col),
        )
    )


def backtest_disconnects(
    connections: DataFrame, min_survival: float = MIN_SURVIVAL
) -> BacktestResult:
    """Score the connections that were live a week before the latest snapshot.

    Training uses only labels known before that snapshot, and only the weeks that pass the
    ``min_survival`` check in ``loss_rates``.
    """
    timelines = stage(tier_timelines(connections))
    samples = build_weekly_samples(timelines)
    rates = loss_rates(samples.filter(F.col("days_ago") > DAYS_PER_WEEK), min_survival)
    for key, lift_col in (("tier", "tier_lift"), ("app_id", "app_lift")):
        timelines = timelines.join(
            stage(out_of_fold_lift(samples, key, lift_col, rates)), [key, "fold"]
        )
    features_df = build_weekly_samples(timelines)
    train_df = features_df.filter(F.col("week_end").isin(list(rates)))
    test_df = features_df.filter(F.col("days_ago") == DAYS_PER_WEEK)
    return backtest(train_df, test_df, CONNECTION_KEYS, FEATURE_BINS, "risk", "lost")


def disconnect_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted churn risk and actual outcomes for last week's live connections."""
    return backtest_disconnects(read_table(spark, sf_dir, "connections")).scores
