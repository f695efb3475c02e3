"""Week-over-week changes, anomalies and linear trends in each application's weekly total."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import sum_or_zero
from weektally.operators.snapshots import (
    DAYS_PER_WEEK,
    latest_week,
    week_sequence,
    weeks_with_history,
)
from weektally.sources.tables import read_table
from weektally.trends.totals import app_totals, filter_counted_rows

BASELINE_WEEKS = 5


def _recent_rows(connections: DataFrame, weeks: int) -> DataFrame:
    """Return the counted rows from the last ``weeks`` weeks, with a zero-based ``weeks_ago``."""
    latest = latest_week(connections)
    return (
        filter_counted_rows(connections)
        .filter(
            F.col("week_end")
            >= latest_week(connections, days_before=DAYS_PER_WEEK * (weeks - 1))
        )
        .filter(F.weekday("week_end") == F.weekday(latest))
        .withColumn(
            "weeks_ago",
            (F.date_diff(latest, "week_end") / DAYS_PER_WEEK).cast("bigint"),
        )
    )


def _sum_at(weeks_ago: int, column: str) -> Column:
    return sum_or_zero(F.when(F.col("weeks_ago") == weeks_ago, F.col(column)))


def weekly_change(connections: DataFrame) -> DataFrame:
    """Compare each application's latest total with the previous week's.

    The ``new`` and ``gone`` statuses depend on whether a week has rows, not on its total.
    """
    change = F.col("total") - F.col("previous_total")
    status = (
        F.when(F.col("oldest") == 0, "new")
        .when(F.col("newest") == 1, "gone")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    return (
        _recent_rows(connections, 2)
        .groupBy("app_id")
        .agg(
            _sum_at(1, "active").alias("previous_total"),
            _sum_at(0, "active").alias("total"),
            F.min("weeks_ago").alias("newest"),
            F.max("weeks_ago").alias("oldest"),
        )
        .select(
            "app_id",
            "previous_total",
            "total",
            change.alias("change"),
            F.try_divide(change, "previous_total").alias("change_ratio"),
            status.alias("status"),
        )
    )


def detect_anomalies(
    connections: DataFrame, min_difference: int = 10, min_ratio: float = 0.5
) -> DataFrame:
    """Find weekly totals that deviate from the median of the previous five weeks.

    The absolute difference must be at least ``min_difference`` and exceed ``min_ratio`` times that
    baseline. Each total is exploded to the weeks whose baseline includes it, so applications that
    disappear are also checked, without a cross join of all applications and weeks.
    """
    affected_weeks = F.posexplode(week_sequence(F.col("week_end"), BASELINE_WEEKS + 1))
    prior_totals = F.array(
        *(_sum_at(lag, "total") for lag in range(1, BASELINE_WEEKS + 1))
    )
    difference = F.col("total") - F.col("baseline")
    return (
        app_totals(connections)
        .select("app_id", "total", affected_weeks.alias("weeks_ago", "week_end"))
        .groupBy("app_id", "week_end")
        .agg(
            _sum_at(0, "total").alias("total"),
            F.sort_array(prior_totals)[BASELINE_WEEKS // 2].alias("baseline"),
        )
        .filter(F.abs(difference) >= min_difference)
        .filter(F.abs(difference) > min_ratio * F.col("baseline"))
        .filter(
            F.array_contains(
                weeks_with_history(connections, BASELINE_WEEKS), F.col("week_end")
            )
        )
        .withColumn("direction", F.when(difference > 0, "up").otherwise("down"))
    )


def linear_trend(
    connections: DataFrame, weeks: int = 12, weeks_ahead: int = 4
) -> DataFrame:
    """Fit a least-squares line to each application's last ``weeks`` weekly totals.

    ``level`` is the fitted value for the latest week, and ``forecast`` is the value ``weeks_ahead``
    weeks later, floored at 0. Missing weeks count as 0 and contribute to neither sum, so no gap
    filling is needed. Integer arithmetic is used until the final division, so a constant series
    has a slope of exactly 0.
    """
    sum_x = -sum(range(weeks))
    sum_xx = sum(x * x for x in range(weeks))
    sum_y, sum_xy = F.col("sum_y"), F.col("sum_xy")
    divisor = weeks * sum_xx - sum_x**2
    slope = weeks * sum_xy - sum_x * sum_y
    level = sum_xx * sum_y - sum_x * sum_xy
    return (
        _recent_rows(connections, weeks)
        .groupBy("app_id")
        .agg(
            sum_or_zero("active").alias("sum_y"),
            sum_or_zero(-F.col("weeks_ago") * F.col("active")).alias("sum_xy"),
        )
        .select(
            "app_id",
            (slope / divisor).alias("slope"),
            (level / divisor).alias("level"),
            (F.greatest(level + weeks_ahead * slope, F.lit(0)) / divisor).alias(
                "forecast"
            ),
        )
    )


def week_over_week_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each application's active connections in the latest snapshot with the prior week."""
    return weekly_change(read_table(spark, sf_dir, "connections"))


def app_total_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly application totals that spike or drop relative to their recent baseline."""
    return detect_anomalies(read_table(spark, sf_dir, "connections"))


def app_total_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each application's twelve-week trend and its forecast four weeks ahead."""
    return linear_trend(read_table(spark, sf_dir, "connections"))
