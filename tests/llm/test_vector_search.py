import math

import numpy as np
import pytest

from tests.llm.corpus import create_df
from weektally.llm.bit_sliced import BitSlicedIndex
from weektally.llm.projection_forest import ProjectionForest

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_ROWS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan]),
    (904, [-math.inf]),
    (None, [1.0]),
]


def brute_force(
    rows: list[tuple], step: int, k: int, score_fn, sign: int
) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] % step == 0):
        ranking = sorted(
            (sign * score_fn(query, vector), i) for i, vector in rows if i != query_id
        )
        results += [
            (query_id, n + 1, i, sign * score)
            for n, (score, i) in enumerate(ranking[:k])
        ]
    return sorted(results)


def inner_product(a: list[float], b: list[float]) -> int:
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def random_rows(count: int, dims: int, stddev: float = 1.0) -> list[tuple]:
    return list(
        enumerate(np.random.default_rng(dims).normal(0, stddev, (count, dims)).tolist())
    )


@pytest.mark.parametrize(
    "dims, spread, k", [(64, 0.12, 5), (3, 0.004, 9), (7, 3000.0, 5), (1, 1, 400)]
)
def test_top_k_matches_brute_force_including_ties(spark, many_tasks, dims, spread, k):
    rows = random_rows(300, dims, spread)
    rows += [(-i, rows[0][1]) for i in range(1, 40)]
    vectors_df = create_df(spark, rows, SCHEMA)
    index = BitSlicedIndex.build(vectors_df, block_rows=130)
    actual_df = index.top_k(vectors_df.filter("vec_id % 10 = 0"), k, block_rows=16)
    assert sorted(actual_df.collect()) == brute_force(rows, 10, k, inner_product, -1)


def test_top_k_handles_edge_case_vectors_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, [1.0, -2.0]),
        (2, [-0.001]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [0.5, 0.5, 9.0]),
    ]
    input_rows = [(*row, "s", "b") for row in rows + rows[:2] + INVALID_ROWS]
    vectors_df = create_df(spark, input_rows, f"{SCHEMA}, score string, block string")
    actual_df = BitSlicedIndex.build(vectors_df, block_rows=2).top_k(
        vectors_df, 5, block_rows=2
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(actual_df.collect()) == brute_force(rows, 1, 5, inner_product, -1)


def test_int64_score_overflow_raises(spark):
    vectors_df = create_df(spark, [(1, [1e9]), (2, [1e9])], SCHEMA)
    with pytest.raises(Exception, match="exceed 64 bits"):
        BitSlicedIndex.build(vectors_df).top_k(vectors_df, 1).collect()


def test_forest_recall_is_at_least_90_percent_on_random_vectors(spark):
    rows = random_rows(30_000, 64)
    matrix = np.array([vector for _, vector in rows])
    vectors_df = create_df(spark, rows, SCHEMA)
    actual = (
        ProjectionForest.build(vectors_df)
        .nearest(vectors_df.filter("vec_id % 500 = 0"), 10)
        .collect()
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(rows), 500)
        for vec_id in np.linalg.norm(matrix - matrix[query_id], axis=1).argsort()[1:11]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(matrix[query_id], matrix[vec_id]), 1e-12
        )


def test_nearest_returns_k_rows_with_low_candidate_limit_and_breaks_ties_by_id(
    spark, many_tasks
):
    rows = random_rows(600, 4) + [(i, [9.0] * 4) for i in range(1000, 1300)]
    vectors_df = create_df(spark, rows, SCHEMA)
    forest = ProjectionForest.build(vectors_df, trees=4, leaf_rows=4, block_rows=500)
    low_limit_df = forest.nearest(
        vectors_df.filter("vec_id < 7"), 20, candidates=1, block_rows=3
    )
    assert low_limit_df.count() == 140
    duplicates_df = forest.nearest(
        vectors_df.filter("vec_id = 1001"), 3, candidates=700
    )
    assert sorted(duplicates_df.collect()) == [
        (1001, 1, 1000, 0),
        (1001, 2, 1002, 0),
        (1001, 3, 1003, 0),
    ]


def test_nearest_handles_edge_case_vectors_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (3, [3.0, -4.0]),
        (1, [3.0, 4.0]),
        (4, [0.0]),
        (5, []),
    ]
    input_rows = [(*row, "s", "p") for row in rows + INVALID_ROWS]
    vectors_df = create_df(spark, input_rows, f"{SCHEMA}, score string, part string")
    assert sorted(
        ProjectionForest.build(vectors_df, block_rows=1)
        .nearest(vectors_df, 10)
        .collect()
    ) == [
        *((1, 1, 2, 4.0), (1, 2, 3, 8.0)),
        *((2, 1, 1, 4.0), (2, 2, 3, 4.0)),
        *((3, 1, 2, 4.0), (3, 2, 1, 8.0)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_df(spark, rows, SCHEMA)
    assert BitSlicedIndex.build(vectors_df).top_k(vectors_df, 5).collect() == []
    assert ProjectionForest.build(vectors_df).nearest(vectors_df, 5).collect() == []
