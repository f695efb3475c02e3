"""Encode each connection's history as bitmasks, with one bit per week.

A connection is live in a week if any of its rows for that week has ``active = 1``. Aggregating with
bitwise OR deduplicates before the shuffle and keeps rows a fixed size, which avoids key skew.

Each mask covers a fixed date range called a page: bit ``n`` is the date ``n`` weeks after ``page``.
Other weekdays and longer histories use additional pages. Adjacent pages overlap by one week, so any
two consecutive weeks can be compared within a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektally.functions.bits import has_bit, highest_bit, lowest_bit, bit_mask
from weektally.functions.measures import all_not_null, is_live
from weektally.model import CONNECTION_KEYS, TIERS
from weektally.operators.snapshots import DAYS_PER_WEEK, weeks_with_history

# Use bits 0 to 62 so the sign bit is never set.
PAGE_WEEKS = 62


def drop_null_keys(connections: DataFrame) -> DataFrame:
    """Drop rows with a null account, application or week."""
    return connections.filter(all_not_null(*CONNECTION_KEYS, "week_end"))


def build_timelines(
    connections: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Build the ``live``, ``paid``, ``free`` and ``trial`` bitmasks per connection and ``page``.

    ``aggregates`` are additional expressions computed over each page's live rows. ``per`` adds
    grouping columns, giving a connection separate pages for each combination of their values.
    """
    position = F.pmod(
        F.floor(F.unix_date("week_end") / DAYS_PER_WEEK), PAGE_WEEKS
    ).cast("int")
    bit_positions = F.sequence(position, F.lit(PAGE_WEEKS), F.lit(PAGE_WEEKS))
    mask = bit_mask(F.col("bit"))
    tier_masks = (
        F.bit_or(F.when(F.col("tier") == label, mask).otherwise(0)).alias(name)
        for name, label in TIERS.items()
    )
    return (
        drop_null_keys(connections)
        .filter(is_live())
        .withColumn("bit", F.explode(bit_positions))
        .withColumn("page", F.date_sub("week_end", DAYS_PER_WEEK * F.col("bit")))
        .groupBy(*CONNECTION_KEYS, "page", *per)
        .agg(F.bit_or(mask).alias("live"), *tier_masks, *aggregates)
    )


def week_of(bit: Column) -> Column:
    return F.date_add("page", DAYS_PER_WEEK * bit)


def first_week(mask_col: str) -> Column:
    """Return the earliest week set in ``mask_col`` across a connection's pages, or null if none."""
    return F.min(week_of(lowest_bit(F.col(mask_col)))).over(
        Window.partitionBy(*CONNECTION_KEYS)
    )


def explode_live_weeks(timelines: DataFrame) -> DataFrame:
    """Explode ``build_timelines`` output to one row per connection and live ``week_end``.

    Each row supports lookups for its own week and the next.
    """
    return _explode_weeks(timelines).filter(
        (F.col("bit") < PAGE_WEEKS) & has_week("live")
    )


def week_steps(timelines: DataFrame) -> DataFrame:
    """Explode ``build_timelines`` output for week-over-week comparisons.

    Returns one row per ``week_end`` in which the connection is live or was live the previous week.
    Each row supports lookups for its own week and the previous one.
    """
    weeks = _explode_weeks(timelines).filter(F.col("bit").between(1, PAGE_WEEKS))
    return weeks.filter(has_week("live") | has_week("live", -1))


def has_week(mask_col: str, week_offset: int = 0) -> Column:
    """Check whether ``mask_col`` has the bit set for ``week_end`` plus ``week_offset`` weeks."""
    return has_bit(F.col(mask_col), F.col("bit") + week_offset)


def state(week_offset: int = 0) -> Column:
    """Return the tier name, ``other`` or ``none``. Conflicts resolve as paid > free > trial."""
    tier_cases = (F.when(has_week(name, week_offset), name) for name in TIERS)
    return F.coalesce(
        *tier_cases, F.when(has_week("live", week_offset), "other").otherwise("none")
    )


def has_previous_snapshot(connections: DataFrame) -> Column:
    """Check whether snapshots exist for both ``week_end`` and the previous week."""
    return F.array_contains(
        weeks_with_history(drop_null_keys(connections), 1), F.col("week_end")
    )


def _explode_weeks(timelines: DataFrame) -> DataFrame:
    """Return one row per week, from each page's first live week through the week after its last."""
    bit_range = F.sequence(lowest_bit(F.col("live")), highest_bit(F.col("live")) + 1)
    return timelines.withColumn("bit", F.explode(bit_range)).withColumn(
        "week_end", week_of(F.col("bit"))
    )
