"""Predicates and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weektally.model import TIERS


def in_reported_tier() -> Column:
    """Check whether ``tier`` exactly matches a reported label. Null if the tier is null."""
    return F.col("tier").isin(*TIERS.values())


def in_other_tier() -> Column:
    """Check whether ``tier`` is excluded from the report. True if the tier is null."""
    return F.col("tier").isNull() | ~in_reported_tier()


def is_live() -> Column:
    return F.col("active") == 1


def has_invalid_active_flag() -> Column:
    """Check whether ``active`` is null or any value other than 0 or 1."""
    return F.col("active").isNull() | ~F.col("active").isin(0, 1)


def arrival_delay() -> Column:
    """Return the number of calendar days from ``week_end`` to ``loaded_at``."""
    return F.date_diff(F.to_date("loaded_at"), "week_end")


def loaded_by(cutoff: Column) -> Column:
    """Check whether a row was loaded at or before ``cutoff``. True if ``loaded_at`` is null."""
    return F.col("loaded_at").isNull() | (F.col("loaded_at") <= cutoff)


def is_success() -> Column:
    """Check whether an upload attempt returned a 2xx status. No response counts as a failure."""
    return F.col("http_status").isNotNull() & F.col("http_status").between(200, 299)


def all_not_null(first_col: str, *other_cols: str) -> Column:
    """Check that all the given columns are non-null, in a form that allows predicate pushdown."""
    condition = F.col(first_col).isNotNull()
    for column in other_cols:
        condition &= F.col(column).isNotNull()
    return condition


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def amount_if(category_col: str, label: str, value_col: str) -> Column:
    """Return ``value_col`` where ``category_col`` equals ``label``, otherwise 0."""
    return F.when(F.col(category_col) == label, F.col(value_col)).otherwise(0)
