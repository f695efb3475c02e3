import re
from datetime import timedelta

from tests.compare import collect_sorted
from tests.sample_rows import app, connection_row, create_df, week
from tests.test_plans import get_executed_plan
from weektally.operators import ranges
from weektally.quality.profile import latest_ready_report, profile_snapshots


def test_skips_off_schedule_incomplete_and_duplicated_snapshots(spark):
    valid = [connection_row(account_id, week_end=week(0)) for account_id in range(5)]
    incomplete = [
        connection_row(account_id, week_end=week(1)) for account_id in range(3)
    ]
    duplicated = [
        connection_row(account_id, week_end=week(2)) for account_id in range(5)
    ] * 2
    off_schedule = [connection_row(week_end=week(2) + timedelta(days=3))]
    connections_df = create_df(
        spark, "connections", valid + incomplete + duplicated + off_schedule
    )
    report_df = latest_ready_report(connections_df, create_df(spark, "apps", [app()]))
    assert report_df.collect() == [(week(0), "App 1", "A1", "t1", 5, 5, 0, 0)]


def test_large_snapshot_is_range_partitioned_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 100)
    invalid_row = connection_row(app_id=2, tier=None, active=7)
    template_df = create_df(
        spark,
        "connections",
        [connection_row(), connection_row(), invalid_row, connection_row(app_id=None)],
    )
    connections_df = (
        spark.range(1000).toDF("account_id").crossJoin(template_df.drop("account_id"))
    )
    profile_df = profile_snapshots(connections_df, create_df(spark, "apps", [app()]))
    _, n_partitions, pre_shuffle_plan = re.split(
        r"rangepartitioning\(.*, (\d+)\)", get_executed_plan(profile_df)
    )
    assert int(n_partitions) >= 40 and not re.search(
        "Aggregate.*account_id", pre_shuffle_plan
    )
    assert collect_sorted(profile_df) == [
        (week(0), 4000, 1000, 1000, 1000, 1000, 1000, None, False)
    ]
