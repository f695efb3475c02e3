import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect_duckdb, collect_sorted
from tests.sample_rows import connection_row, create_df, week
from weektally.audience import approx_connection_age, approx_rolling_reach
from weektally.audience.overlap import overlapping_apps
from weektally.audience.sketches import rolling_reach


@pytest.mark.parametrize("block_size", [3, 256])
def test_overlap_matches_pairwise_set_intersection(spark, many_tasks, block_size):
    rng = random.Random(4)
    app_counts = [60, 45, 45, 30] + [rng.randint(1, 4) for _ in range(80)]
    pairs = [
        (account, app)
        for account, n in enumerate(app_counts)
        for app in rng.sample(range(70), n)
    ]
    accounts_by_app = defaultdict(set)
    for account, app in pairs:
        accounts_by_app[app].add(account)
    expected = [
        (a, b, n_shared, n_shared / len(accounts_by_app[a] | accounts_by_app[b]))
        for a, b in combinations(sorted(accounts_by_app), 2)
        if (n_shared := len(accounts_by_app[a] & accounts_by_app[b])) >= 2
    ]
    df = create_df(spark, "connections", [connection_row(*pair) for pair in pairs * 2])
    assert_same_rows(overlapping_apps(df, block_size).collect(), expected)


def test_overlap_avoids_pair_explosion_for_skewed_account(spark):
    """Expanding an account with 200,000 applications would produce 20 billion pairs."""
    skewed_df = spark.range(200_000).selectExpr("0L AS account_id", "id AS app_id")
    single_app_df = spark.range(200_000).selectExpr(
        "id + 1 AS account_id", "id AS app_id"
    )
    two_app_df = spark.createDataFrame([(-1, 5), (-1, 9)], skewed_df.schema)
    df = skewed_df.union(single_app_df).union(two_app_df)
    df = df.withColumns({"week_end": F.lit(week(0)), "active": F.lit(1)})
    assert collect_sorted(overlapping_apps(df)) == [(5, 9, 2, 0.5)]


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).sql("""
        WITH live AS (
            SELECT DISTINCT app_id, account_id, week_end FROM connections
            WHERE active = 1 AND account_id IS NOT NULL
        )
        SELECT w.app_id, w.week_end,
               count(DISTINCT account_id) FILTER (live.week_end >= w.week_end - 27),
               count(DISTINCT account_id)
        FROM (SELECT DISTINCT app_id, week_end FROM live) w
        JOIN live ON live.app_id = w.app_id AND live.week_end <= w.week_end
        GROUP BY ALL
        """)
    expected = sorted(exact.fetchall())
    estimates = collect_sorted(approx_rolling_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    for column in (2, 3):
        errors = [
            (abs(est[column] - ref[column]), ref[column])
            for est, ref in zip(estimates, expected)
        ]
        assert all(error <= max(0.05 * count, 2) for error, count in errors)


def test_approx_reach_is_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "1L AS app_id",
        "id - 50000 * (id DIV 100000) AS account_id",
        "date_add(DATE '2024-01-07', 7 * int(id DIV 100000)) AS week_end",
        "1 AS active",
    )
    *_, recent_reach, cumulative_reach = collect_sorted(rolling_reach(df))[-1]
    assert (recent_reach, cumulative_reach) == (
        pytest.approx(250_000, rel=0.04),
        pytest.approx(350_000, rel=0.04),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_age_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).sql("""
        SELECT week_end, tier, list_sort(list(week_end - connected_on)) FROM connections
        WHERE active = 1 AND connected_on <= week_end
          AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
        GROUP BY ALL
        """)
    groups = sorted(exact.fetchall())
    estimates = collect_sorted(approx_connection_age(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (week_end, tier, len(ages)) for week_end, tier, ages in groups
    ]
    for (_, _, n_rows, *quantiles), (_, _, ages) in zip(estimates, groups):
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(ages)
        for probability, age in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(ages, age) <= (probability + 0.01) * n_rows + 1
            assert bisect_right(ages, age) >= (probability - 0.01) * n_rows - 1
