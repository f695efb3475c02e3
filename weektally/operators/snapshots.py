"""Helpers for querying a table of dated snapshots.

Table-level aggregates are expressed as scalar subqueries. Spark evaluates them first and pushes the
value down to the scan, which can then prune the partitions and row groups of other weeks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def week_end_of(timestamp: Column | str) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``timestamp``."""
    return F.date_add(F.to_date(timestamp), 6 - F.weekday(timestamp))


def latest_week(
    snapshots: DataFrame, date_col: str = "week_end", days_before: int = 0
) -> Column:
    """Return the table's maximum date minus ``days_before`` days, as a scalar subquery."""
    return snapshots.agg(F.date_sub(F.max(date_col), days_before)).scalar()


def filter_latest_week(snapshots: DataFrame, date_col: str = "week_end") -> DataFrame:
    """Return the latest snapshot. Call before other filters, which can change the latest week."""
    return snapshots.filter(F.col(date_col) == snapshots.agg(F.max(date_col)).scalar())


def weeks_with_history(
    snapshots: DataFrame, weeks: int, date_col: str = "week_end"
) -> Column:
    """Return an array of the snapshot dates with a snapshot in each of the prior ``weeks`` weeks.

    The array has at most one entry per calendar day, regardless of table size.
    """
    dates = eligible_dates = F.collect_set(date_col)
    for week in range(1, weeks + 1):
        eligible_dates = F.array_intersect(eligible_dates, _add_weeks(dates, week))
    return snapshots.select(date_col).distinct().agg(eligible_dates).scalar()


def week_sequence(start: Column, count: int) -> Column:
    """Return an array of ``count`` dates at weekly intervals, beginning at ``start``."""
    return F.array(*(F.date_add(start, DAYS_PER_WEEK * step) for step in range(count)))


def _add_weeks(dates: Column, weeks: int) -> Column:
    return F.transform(dates, lambda date: F.date_add(date, DAYS_PER_WEEK * weeks))
