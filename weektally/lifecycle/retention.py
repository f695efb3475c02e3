"""Connection retention: spells of continuous activity, weekly growth and churn, and cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.bits import lowest_bit, bit_mask, clear_bits
from weektally.functions.measures import zero_if_null
from weektally.lifecycle.timelines import (
    PAGE_WEEKS,
    drop_null_keys,
    first_week,
    has_previous_snapshot,
    has_week,
    explode_live_weeks,
    build_timelines,
    week_of,
    week_steps,
)
from weektally.model import CONNECTION_KEYS
from weektally.operators.snapshots import DAYS_PER_WEEK, latest_week, weeks_with_history
from weektally.session import work_folder
from weektally.sinks.tables import write_table
from weektally.sources.tables import read_table


def live_spells(connections: DataFrame) -> DataFrame:
    """Return one row per spell: a sequence of live weeks exactly seven days apart.

    A missing week ends a spell; a snapshot on another weekday neither extends nor breaks it. Each
    spell start is paired with the next spell end on the same timeline page, or else a later page.
    """
    live = F.col("live")
    last_weeks = F.col("last_weeks")
    # Treat a page's final week as continuing: only the next page shows if the spell ends there.
    continuation_mask = F.shiftright(live, 1).bitwiseOR(bit_mask(F.lit(PAGE_WEEKS)))
    later_pages = (
        Window.partitionBy(*CONNECTION_KEYS, F.weekday("page"))
        .orderBy(F.desc("page"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_page_end = week_of(
        lowest_bit(clear_bits(last_weeks, bit_mask(F.col("bit")) - 1))
    )
    n_weeks = (F.date_diff("last_week", "first_week") / DAYS_PER_WEEK + 1).cast(
        "bigint"
    )
    return (
        build_timelines(connections)
        .withColumn("last_weeks", clear_bits(live, continuation_mask))
        .withColumn(
            "on_a_later_page", F.min(week_of(lowest_bit(last_weeks))).over(later_pages)
        )
        .transform(week_steps)
        .filter(~has_week("live", -1))
        .select(
            *CONNECTION_KEYS,
            F.col("week_end").alias("first_week"),
            F.coalesce(same_page_end, "on_a_later_page").alias("last_week"),
        )
        .withColumn("n_weeks", n_weeks)
        .withColumn("ongoing", F.col("last_week") == latest_week(connections))
    )


def weekly_movements(connections: DataFrame) -> DataFrame:
    """Count retained, new, reactivated and churned connections per week and application."""
    is_live = has_week("live")
    was_live = has_week("live", -1)
    is_new = F.col("week_end") == F.col("first")
    return (
        week_steps(build_timelines(connections).withColumn("first", first_week("live")))
        .groupBy("week_end", "app_id")
        .agg(
            F.count_if(is_live & was_live).alias("n_kept"),
            F.count_if(is_new).alias("n_new"),
            F.count_if(is_live & ~was_live & ~is_new).alias("n_returned"),
            F.count_if(~is_live).alias("n_lost"),
        )
        .filter(has_previous_snapshot(connections))
    )


def retention_by_cohort(connections: DataFrame) -> DataFrame:
    """Compute retention at each snapshot, grouping connections into cohorts by first live week."""
    cohorts = (
        explode_live_weeks(
            build_timelines(connections).withColumn("cohort_week", first_week("live"))
        )
        .groupBy("cohort_week", F.col("week_end").alias("week"))
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "live_in"
            )
        )
    )
    cohort, week = F.col("cohort_week"), F.col("week")
    size = F.try_element_at("live_in", cohort)
    n_live = zero_if_null(F.try_element_at("live_in", week))
    return (
        cohorts.withColumn(
            "snapshots", weeks_with_history(drop_null_keys(connections), 0)
        )
        .withColumn("week", F.explode("snapshots"))
        .filter((week >= cohort) & (F.weekday(week) == F.weekday(cohort)))
        .select(
            cohort,
            (F.date_diff(week, cohort) / DAYS_PER_WEEK)
            .cast("int")
            .alias("weeks_since"),
            size.alias("cohort_size"),
            n_live.alias("n_live"),
            (n_live / size).alias("retention"),
        )
    )


def connection_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the snapshots into a new table of continuous live periods and return it."""
    spells = live_spells(read_table(spark, sf_dir, "connections"))
    return write_table(spells, work_folder(spark, "spells"), "spells")


def connection_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly retained, new, reactivated and churned connection counts per application."""
    return weekly_movements(read_table(spark, sf_dir, "connections"))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retention curve for each weekly cohort of connections."""
    return retention_by_cohort(read_table(spark, sf_dir, "connections"))
