"""Aggregation over high-cardinality keys, where there are nearly as many keys as rows.

Spark runs a sort- or hash-based partial aggregation before a shuffle, and coalesces partitions by
compressed size after it. When few rows share a key, the former saves nothing and the latter puts
millions of keys into one task's memory. Here the task count grows with the table, not task size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.functions.measures import sum_or_zero

ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 100


def combine_by_range(
    rows: DataFrame, keys: Sequence[str], combine_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``combine_fn`` with one shuffle into key ranges of about ``ROWS_PER_TASK`` rows.

    ``combine_fn`` must return one row per key and accept its own output as input. Hot keys that
    would fill much of a task are also pre-aggregated before the shuffle. An eagerly evaluated
    sample determines the hot keys and the partition count; it does not affect the result.
    """
    key_hash = F.xxhash64(*keys)
    sample = rows.select(key_hash.alias("key")).sample(
        _SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0
    )
    hot_keys_agg = F.collect_list(
        F.when(F.col("count") > _SAMPLES_PER_TASK / 2, F.col("key"))
    )
    sample_size, hot_keys = (
        sample.groupBy("key").count().agg(sum_or_zero("count"), hot_keys_agg).first()
    )
    if hot_keys:
        rows = rows.filter(~key_hash.isin(hot_keys)).unionByName(
            combine_fn(rows.filter(key_hash.isin(hot_keys)))
        )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        sample_size // _SAMPLES_PER_TASK + 1, min(sample_size, parallelism)
    )
    return combine_fn(rows.repartitionByRange(num_partitions, *keys))


def sum_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return combine_by_range(rows, keys, lambda df: df.groupBy(*keys).agg(*sums))
