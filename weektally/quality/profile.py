"""Completeness and consistency checks that determine whether a snapshot is ready for reporting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import (
    all_not_null,
    arrival_delay,
    has_invalid_active_flag,
    in_other_tier,
    is_live,
    sum_or_zero,
)
from weektally.model import CONNECTION_KEYS, TIERS
from weektally.operators.ranges import sum_by_range
from weektally.operators.snapshots import DAYS_PER_WEEK, latest_week
from weektally.plans.report import build_report, sum_by_tier
from weektally.sources.tables import read_table, read_tables

_SUNDAY = 1


def profile_snapshots(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute data quality counts and a ``ready`` flag per ``week_end``, including null.

    A snapshot is ``ready`` if it is dated on a Sunday, at most 10% of its rows are duplicate
    connections, and its row count is at least 80% of the previous week's, if that week exists.
    """
    keys = ("week_end", "app_id", "account_id")
    flagged = connections.select(
        *keys,
        F.lit(1).alias("n_rows"),
        in_other_tier().cast("int").alias("other_tiers"),
        has_invalid_active_flag().cast("int").alias("odd_flags"),
    )
    has_keys = all_not_null("app_id", "account_id")
    n_rows = F.col("n_rows")
    per_connection = (
        sum_by_range(flagged, keys)
        .withColumn("null_keys", F.when(has_keys, 0).otherwise(n_rows))
        .withColumn("surplus_rows", F.when(has_keys, n_rows - 1).otherwise(0))
    )
    count_cols = ("n_rows", "null_keys", "surplus_rows", "other_tiers", "odd_flags")
    sums = [F.sum(name).alias(name) for name in count_cols]

    registered_apps = apps.select("app_id", F.lit(True).alias("registered")).distinct()
    is_unknown_app = F.col("app_id").isNotNull() & F.col("registered").isNull()
    per_week = (
        per_connection.groupBy("week_end", "app_id")
        .agg(*sums)
        .join(registered_apps, "app_id", "left")
        .groupBy("week_end")
        .agg(*sums, sum_or_zero(F.when(is_unknown_app, n_rows)).alias("unknown_apps"))
    )

    weekday = F.dayofweek("week_end")
    weekday_window = Window.partitionBy(weekday).orderBy("week_end")
    has_previous_week = (
        F.date_diff("week_end", F.lag("week_end").over(weekday_window)) == DAYS_PER_WEEK
    )
    is_ready = (
        weekday.eqNullSafe(_SUNDAY)
        & _within_duplicate_threshold(n_rows, F.col("surplus_rows"))
        & (
            F.col("previous_rows").isNull()
            | _meets_volume_threshold(n_rows, F.col("previous_rows"))
        )
    )
    previous_rows = F.when(has_previous_week, F.lag(n_rows).over(weekday_window))
    return per_week.withColumn("previous_rows", previous_rows).withColumn(
        "ready", is_ready
    )


def profile_latest(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the latest snapshot's ``profile_snapshots`` row, using only the last two weeks."""
    recent = connections.filter(
        F.col("week_end") >= latest_week(connections, days_before=DAYS_PER_WEEK)
    )
    return profile_snapshots(recent, apps).filter(
        F.col("week_end") == latest_week(connections)
    )


def latest_ready_report(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Build the report for the latest ``ready`` snapshot, including its ``week_end``.

    The standard report uses the maximum date, so one misdated row or a partial load can empty it.
    Row counts rule out most weeks. Only the rest are checked for duplicates, latest first.
    """
    week = F.col("week_end")
    row_counts = dict(
        connections.filter(F.dayofweek(week) == _SUNDAY).groupBy(week).count().collect()
    )

    def is_ready(day: date) -> bool:
        if not _meets_volume_threshold(
            row_counts[day], row_counts.get(day - timedelta(DAYS_PER_WEEK), 0)
        ):
            return False
        rows_with_keys = connections.filter(
            (week == day) & all_not_null(*CONNECTION_KEYS)
        )
        key_counts = rows_with_keys.groupBy(*CONNECTION_KEYS).count()
        (duplicate_rows,) = key_counts.agg(sum_or_zero(F.col("count") - 1)).first()
        return _within_duplicate_threshold(row_counts[day], duplicate_rows)

    latest_ready_week = next(filter(is_ready, sorted(row_counts, reverse=True)), None)
    return build_report(
        connections.filter(week == latest_ready_week), apps, per=["week_end"]
    )


def _meets_volume_threshold(
    n_rows: Column | int, previous_rows: Column | int
) -> Column | bool:
    return 5 * n_rows >= 4 * previous_rows


def _within_duplicate_threshold(
    n_rows: Column | int, duplicate_rows: Column | int
) -> Column | bool:
    return 10 * duplicate_rows <= n_rows


def arrival_curve(connections: DataFrame) -> DataFrame:
    """Count rows by snapshot and arrival delay in days, with the cumulative fraction ``arrived``.

    Rows with a null week or arrival time have no measurable delay and are excluded.
    """
    week_window = Window.partitionBy("week_end")
    n_rows = F.sum("n_rows")
    return (
        connections.filter(all_not_null("week_end", "loaded_at"))
        .groupBy("week_end", arrival_delay().alias("delay_days"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "arrived",
            n_rows.over(week_window.orderBy("delay_days")) / n_rows.over(week_window),
        )
    )


def find_tier_conflicts(connections: DataFrame) -> DataFrame:
    """Find accounts with live rows in multiple reported tiers in a week, with counts per tier.

    An account has only one subscription, so some of these rows are reported under the wrong tier.
    """
    live = connections.filter(is_live() & all_not_null("week_end", "account_id"))
    return sum_by_tier(live, ["week_end", "account_id"]).filter(
        F.greatest(*TIERS) < F.col("total")
    )


def snapshot_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each weekly snapshot and flag whether it is ready for reporting."""
    return profile_snapshots(*read_tables(spark, sf_dir, "connections", "apps"))


def live_connections_ready(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report for the latest snapshot that passes the quality checks."""
    return latest_ready_report(*read_tables(spark, sf_dir, "connections", "apps"))


def snapshot_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each snapshot's completeness by days since week end, to help schedule exports."""
    return arrival_curve(read_table(spark, sf_dir, "connections"))


def account_tier_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accounts that appear in more than one subscription tier within a snapshot."""
    return find_tier_conflicts(read_table(spark, sf_dir, "connections"))
