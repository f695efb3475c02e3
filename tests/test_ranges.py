import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from weektally.operators import ranges
from weektally.operators.ranges import combine_by_range, sum_by_range

ROWS_PER_TASK = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, id, nullif(id % 3, 1))"])
@pytest.mark.parametrize("n_rows", [4000, 40000])
def test_partition_size_is_bounded_regardless_of_table_size_or_skew(spark, key, n_rows):
    df = spark.range(0, n_rows, 1, 8).selectExpr(f"{key} AS key", "id AS amount")
    captured_inputs = []

    def sum_by_key(input_df: DataFrame) -> DataFrame:
        captured_inputs.append(input_df)
        return input_df.groupBy("key").agg(F.sum("amount").alias("amount"))

    sums_df = combine_by_range(df, ["key"], sum_by_key)
    (max_partition_rows,) = (
        captured_inputs[-1]
        .groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_partition_rows < 2 * ROWS_PER_TASK
    assert collect_sorted(sums_df) == collect_sorted(sum_by_key(df))


def test_sum_by_range_preserves_nulls_and_handles_empty_input(spark):
    df = spark.createDataFrame([(1, None), (None, 2), (None, 3)], "key int, amount int")
    assert collect_sorted(sum_by_range(df, ["key"])) == [(None, 5), (1, None)]
    assert collect_sorted(sum_by_range(df.limit(0), ["key"])) == []
