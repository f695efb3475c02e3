"""Subscription tier transitions, trial conversion and tier mix projections."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import is_live
from weektally.lifecycle.timelines import (
    drop_null_keys,
    has_previous_snapshot,
    explode_live_weeks,
    state,
    build_timelines,
    week_steps,
)
from weektally.model import CONNECTION_KEYS, TIERS
from weektally.operators.snapshots import filter_latest_week, latest_week
from weektally.sources.tables import read_table


def count_transitions(connections: DataFrame) -> DataFrame:
    """Count week-over-week state transitions, with each one's share of its source state.

    The states are the three reported tiers, ``other`` and, for a connection that is not live,
    ``none``.
    """
    source_total = F.sum("n_connections").over(
        Window.partitionBy("week_end", "from_state")
    )
    return (
        week_steps(build_timelines(connections))
        .groupBy("week_end", state(-1).alias("from_state"), state().alias("to_state"))
        .agg(F.count("*").alias("n_connections"))
        .filter(has_previous_snapshot(connections))
        .withColumn("share", F.col("n_connections") / source_total)
    )


def trial_outcomes(connections: DataFrame, window_days: int = 56) -> DataFrame:
    """Compute trial-to-paid conversion within ``window_days`` of the trial start, per application.

    Trials whose conversion window is still open are excluded, since they would understate the rate.
    Paid weeks are collected into a set per connection, which deduplicates rows and is bounded by
    the number of snapshot dates.
    """
    week = F.col("week_end")
    start = F.col("start")
    is_trial = F.col("tier") == TIERS["trial"]
    paid_in_window = F.filter(
        "paid", lambda x: F.date_diff(x, start).between(1, window_days)
    )
    return (
        drop_null_keys(connections)
        .filter(is_live() & F.col("tier").isin(TIERS["trial"], TIERS["paid"]))
        .groupBy(*CONNECTION_KEYS)
        .agg(
            F.min(F.when(is_trial, week)).alias("start"),
            F.collect_set(F.when(~is_trial, week)).alias("paid"),
        )
        .filter(start <= latest_week(connections, days_before=window_days))
        .withColumn("wait", F.date_diff(F.array_min(paid_in_window), start))
        .groupBy("app_id")
        .agg(
            F.count("*").alias("n_trials"),
            F.count("wait").alias("n_converted"),
            (F.count("wait") / F.count("*")).alias("conversion_rate"),
            F.avg("wait").alias("mean_wait_days"),
        )
    )


def weekly_transition_matrix(connections: DataFrame) -> np.ndarray:
    """Estimate one-week tier transition probabilities, pooled over all weeks.

    Rows are source tiers and columns are target tiers. One minus a row's sum is the probability of
    leaving the reported tiers. A tier with no observations keeps its identity row.
    """
    pooled = (
        count_transitions(connections)
        .groupBy("from_state", "to_state")
        .sum("n_connections")
    )
    transitions = {
        (source, target): count for source, target, count in pooled.collect()
    }
    matrix = np.identity(len(TIERS))
    for row, tier in enumerate(TIERS):
        if total := sum(
            count for (source, _), count in transitions.items() if source == tier
        ):
            matrix[row] = [
                transitions.get((tier, target), 0) / total for target in TIERS
            ]
    return matrix


def project_tier_mix(connections: DataFrame, n_weeks: int = 12) -> DataFrame:
    """Project the tier mix of each application's current connections 1 to ``n_weeks`` weeks ahead.

    Uses a Markov chain based on ``weekly_transition_matrix``, where leaving the reported tiers is
    an absorbing state. The powers of the 3x3 matrix are inlined as literals, so the projection step
    needs no join or shuffle.
    """
    current_mix = (
        explode_live_weeks(
            build_timelines(filter_latest_week(drop_null_keys(connections)))
        )
        .filter(state().isin(*TIERS))
        .groupBy("app_id")
        .agg(*(F.count_if(state() == tier).alias(tier) for tier in TIERS))
    )
    matrix = weekly_transition_matrix(connections)
    powers = (
        F.lit(np.linalg.matrix_power(matrix, n).ravel()) for n in range(1, n_weeks + 1)
    )
    expected_counts = (
        sum(
            F.col(source) * F.col("power")[row * len(TIERS) + column]
            for row, source in enumerate(TIERS)
        ).alias(target)
        for column, target in enumerate(TIERS)
    )
    steps = current_mix.select(
        "*", F.posexplode(F.array(*powers)).alias("step", "power")
    )
    return steps.select(
        "app_id", (F.col("step") + 1).alias("weeks_ahead"), *expected_counts
    )


def tier_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly transitions between the paid, free, trial, other and disconnected states."""
    return count_transitions(read_table(spark, sf_dir, "connections"))


def trial_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each application's eight-week trial conversion rate and mean time to convert."""
    return trial_outcomes(read_table(spark, sf_dir, "connections"))


def tier_mix_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each application's paid, free and trial connections over the next twelve weeks."""
    return project_tier_mix(read_table(spark, sf_dir, "connections"))
