"""Test the physical plan properties that the jobs rely on to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.sample_rows import connection_row, create_df, week
from weektally.models.recommendations import Recommender
from weektally.operators.numbering import number_rows
from weektally.plans.report import read_report
from weektally.quality.cleaning import validate_rows
from weektally.queries import QUERIES
from weektally.sinks.load_table import LoadTable
from weektally.sources.tables import read_table
from weektally.streaming.snapshots import StreamDeduplicator


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"Exchange (hash|range)partitioning", get_executed_plan(df)))


def test_report_pushes_down_filters_and_prunes_columns(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(read_report(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(week_end,.*In\(tier,", plan)
    assert not re.search(
        "account_id|loaded_at|Python|Window|Cartesian|NestedLoop", plan
    )


def test_report_aggregates_before_join(spark, small_dir, many_tasks):
    join_subplan = get_executed_plan(read_report(spark, small_dir)).partition(
        "SortMergeJoin"
    )[2]
    assert "partial_sum(active" in join_subplan and "partial_count" in join_subplan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("archive_validation", 0),
        ("run_settings", 0),
        ("latest_snapshot", 0),
        ("weekly_report_backfill", 0),
        ("late_row_restatement", 1),
        ("week_over_week_change", 1),
        ("app_total_trend", 1),
        ("approx_connection_age", 1),
        ("trial_conversion", 2),
        ("delivery_audit", 2),
    ],
)
def test_number_of_shuffles(spark, small_dir, name, shuffles):
    assert count_shuffles(QUERIES[name](spark, small_dir)) == shuffles


def test_archive_validation_parses_each_file_once(spark, small_dir):
    status_df = QUERIES["archive_validation"](spark, small_dir).select(F.col("status"))
    assert get_executed_plan(status_df).count("split(") == 1


def test_weekly_tier_totals_plan_has_no_expand(spark, small_dir):
    assert "Expand" not in get_executed_plan(
        QUERIES["weekly_tier_totals"](spark, small_dir)
    )


def test_ready_report_scans_only_selected_week(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["live_connections_ready"](spark, small_dir))
    assert "EqualTo(week_end,2024" in plan and not re.search(
        "account_id|Subquery", plan
    )


def test_cleaning_scans_once_and_uses_hash_partitioning(spark, small_dir):
    plan = get_executed_plan(validate_rows(read_table(spark, small_dir, "connections")))
    assert [*map(plan.count, ("FileScan", "Exchange", "Exchange hash"))] == [1, 2, 2]


def test_popularity_ranking_join_key_is_salted(spark, many_tasks):
    interactions_df = spark.range(50).selectExpr(
        "id % 10 AS account_id", "id % 7 AS app_id"
    )
    plan = get_executed_plan(
        Recommender(interactions_df, passes=0).by_popularity(
            interactions_df.select("account_id")
        )
    )
    exchanges = re.findall(r"hashpartitioning\((.*page.*)\)", plan)
    assert len(exchanges) == 2 and all("lane" in keys for keys in exchanges)


def test_late_row_does_not_shuffle_stored_week(spark, small_dir, tmp_path, monkeypatch):
    job = StreamDeduplicator(spark, str(tmp_path))
    plans = []
    job.apply(
        read_table(spark, small_dir, "connections").filter(
            F.col("week_end") == week(0)
        ),
        "0",
    )
    monkeypatch.setattr(
        LoadTable, "add", lambda table, load_id, df: plans.append(get_executed_plan(df))
    )
    job.apply(create_df(spark, "connections", [connection_row()]), "1")
    assert re.search("BroadcastHashJoin.*LeftSemi, BuildRight", plans[0])


def test_batch_is_shuffled_once_and_written_once(
    spark, tmp_path, monkeypatch, many_tasks
):
    job = StreamDeduplicator(spark, str(tmp_path))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    job.apply(create_df(spark, "connections", [connection_row(1)]), "0")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job.apply(
        create_df(
            spark,
            "connections",
            [connection_row(1), connection_row(2), connection_row(2)],
        ),
        "1",
    )
    assert [len(re.findall(r"\bExchange", plan)) for plan in plans] == [1]
    assert sorted(row.account_id for row in job.rows().collect()) == [1, 2]


def test_low_cardinality_numbering_gives_same_result_without_join(spark, many_tasks):
    df = spark.range(500).selectExpr("nullif(id % 4, 0) AS key", "id")
    joined_df, no_join_df = (
        number_rows(df, ["id"], "n", ["key"], few_groups)
        for few_groups in (False, True)
    )
    assert set(joined_df.collect()) == set(
        no_join_df.collect()
    ) and "Join" not in get_executed_plan(no_join_df)
