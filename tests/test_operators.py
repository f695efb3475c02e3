import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.sample_rows import app, connection_row, create_df, week
from weektally.operators.columns import (
    SchemaError,
    apply_layout,
    cast_to_string,
    select_columns,
    require_types,
)
from weektally.operators.components import connected_components
from weektally.operators.hot_keys import keep_first, mark_first, with_group_aggregates
from weektally.operators.loads import split_by_arrival
from weektally.operators.numbering import number_rows
from weektally.operators.snapshots import weeks_with_history


@pytest.fixture
def skewed(spark, many_tasks):
    """Return a DataFrame with a hot key on about half of its rows and some null keys and values."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 3 ELSE nullif(id % 7, 0) END AS key",
        "nullif(pmod(hash(id), 50), 9) AS value",
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_window_row_number(skewed, within):
    order_by = [F.desc("value"), "id"]
    window_row_number = F.row_number().over(
        Window.partitionBy(*within).orderBy(*order_by)
    )
    numbered_df = number_rows(skewed, order_by, within=within)
    assert collect_sorted(numbered_df) == collect_sorted(
        skewed.select(window_row_number, "*")
    )


def test_number_rows_distributes_rows_across_partitions(skewed):
    partition_counts_df = (
        number_rows(skewed, ["id"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 1000


def test_duplicate_rows_get_distinct_row_numbers(skewed):
    numbered_df = number_rows(skewed.select("key"), ["key"])
    assert sorted(row.row_no for row in numbered_df.collect()) == list(range(1, 3001))


def test_group_aggregates_match_window_aggregates(skewed):
    df = skewed.dropna(subset="key")
    window = Window.partitionBy("key")
    result_df = with_group_aggregates(
        df, ["key"], "id", low=(F.min, "value"), all=(F.sum, "value")
    )
    expected_df = df.select(
        "id", F.min("value").over(window), F.sum("value").over(window)
    )
    assert collect_sorted(result_df.select("id", "low", "all")) == collect_sorted(
        expected_df
    )


def test_mark_first_flags_one_row_per_group_despite_duplicates(skewed):
    df = skewed.drop("id")
    marked_df = mark_first(df, ["key"], [F.desc("value")], "wins")
    assert collect_sorted(marked_df.filter("wins").drop("wins")) == collect_sorted(
        df.groupBy("key").max("value")
    )
    assert Counter(row[:2] for row in marked_df.collect()) == Counter(
        collect_sorted(df)
    )


def test_mark_first_distributes_hot_key_duplicates_across_partitions(spark):
    duplicates_df = spark.range(3000, numPartitions=6).selectExpr("id DIV 3000 AS key")
    marked_df = mark_first(duplicates_df, ["key"], [], "wins")
    partition_counts_df = marked_df.groupBy(F.spark_partition_id(), "wins").count()
    assert max(row["count"] for row in partition_counts_df.collect()) <= 1000


def test_keep_first_drops_rows_before_shuffle(skewed):
    result_df = keep_first(skewed, ["key"], [F.desc("id")]).select("key", "id")
    assert (
        "row_number(), 1, Partial"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted(result_df) == collect_sorted(skewed.groupBy("key").max("id"))


def expected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(-100, 100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, node) for node in range(2000, 3000)]
    edges += [(7000, 7000), (8001, 8000), (8000, 8001)]
    edges += [
        (rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(260)
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    )
    assert collect_sorted(result_df) == sorted(expected_components(edges).items())


def test_column_selection_ignores_source_case_and_order(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "TOTAL int, `a.b` string, extra double")
    assert select_columns(df, ["A.B", "total"]).first().asDict() == {
        "A.B": "x",
        "total": 1,
    }
    assert apply_layout(cast_to_string(df), {"total": "All rows"}).first().asDict() == {
        "All rows": "1"
    }


def test_missing_ambiguous_and_mistyped_columns_raise_schema_error(spark):
    df = spark.range(1).selectExpr("id", "1 AS twice", "2 AS TWICE")
    with pytest.raises(SchemaError, match="total is missing"):
        select_columns(df, ["total"])
    with pytest.raises(SchemaError, match="twice is ambiguous"):
        select_columns(df, ["twice"])
    with pytest.raises(SchemaError, match="id is bigint, not int"):
        require_types(df, {"id": "int"})


def test_weeks_with_history_requires_consecutive_prior_weeks(spark):
    week_ends = [week(0), week(1), week(2), week(4), week(5), date(2024, 1, 17), None]
    df = create_df(
        spark,
        "connections",
        [connection_row(week_end=week_end) for week_end in week_ends],
    )
    result_df = spark.range(1).select(
        *(F.sort_array(weeks_with_history(df, n)) for n in (1, 2, 3))
    )
    assert result_df.first() == ([week(1), week(2), week(5)], [week(2)], [])


def test_row_arriving_at_cutoff_belongs_to_next_load(spark):
    timestamps = [
        None,
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 4, 1),
    ]
    df = create_df(
        spark, "apps", [app(app_id, "t", ts) for app_id, ts in enumerate(timestamps)]
    )
    loads = split_by_arrival(df, "loaded_at", [date(2024, 1, 1), date(2024, 4, 1)])
    ids_by_load = {
        load_id: sorted(row.app_id for row in load_df.collect())
        for load_id, load_df in loads.items()
    }
    assert ids_by_load == {1: [0, 1], 2: [2], 3: [3]}
