"""Skew-resistant alternatives to window functions for data with hot keys.

A window processes each group in a single task, and Spark's skew handling splits neither a window
nor a join that directly follows an aggregate on the same key. These operators salt each group into
buckets, process the buckets independently, and combine only one row per bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 4096

Aggregation = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_col: str, **aggregations: Aggregation
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``least_id=(F.min, "id")``.

    Each function must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    ``keys`` must not be null, and ``salt_col`` must vary within a large group.
    """
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(salt_col), F.lit(SALT_BUCKETS)))
    partial_aggs = salted.groupBy(*keys, "_lane").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted.join(group_aggs, [*keys, "_lane"]).drop("_lane")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group. Spark shuffles only each task's first row for a group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def mark_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Keep all rows and add a boolean ``flag_col`` that is true for the first row of each group.

    The input partition ID is the salt, so even identical rows are distributed. A second hash
    shuffle co-locates only the first row of each bucket; the other rows keep their salt. The input
    is read once. All columns act as tie-breakers, so the result is deterministic on task retry.
    """
    salt = F.col("_lane")
    is_first = (
        F.row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order_by, *df.columns)
        )
        == 1
    )
    # Duplicates compress so well that AQE would coalesce their partitions without a fixed count.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_lane", F.spark_partition_id())
        .repartition(num_partitions, *keys, salt)
        .withColumn("_lane", F.when(~is_first, salt))
        .repartition(num_partitions, *keys, salt)
        .withColumn(flag_col, salt.isNull() & is_first)
        .drop("_lane")
    )
