"""Consecutive row numbering without moving a whole table or group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektally.session import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_no",
    within: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Prepend ``output_col``, a 1-based row number ordered by ``order_by`` per ``within`` group.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus the
    row count of all earlier partitions, so only those counts need to be combined. The sorted data
    is checkpointed because the range boundaries are sampled and would change on recomputation.

    Set ``few_groups`` to avoid a join when group cardinality is bounded, as it is for dates.
    """
    indexed = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    if not within:
        with_offsets = _partition_offsets(indexed)
    else:
        with_offsets = (
            _low_cardinality_group_offsets if few_groups else _group_offsets
        )(indexed, within)
    return with_offsets.select(
        (F.col("_place") + F.col("_shift") + 1).alias(output_col), *df.columns
    )


def with_neighbour(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    offset: int = -1,
) -> DataFrame:
    """Number the rows and add a ``neighbour`` struct with ``columns`` from the row at ``offset``.

    Works like ``lag`` or ``lead``, but self-joins on row number to handle groups of any size.
    The ``within`` columns must not be null.
    """
    numbered = number_rows(df, order_by, within=within)
    neighbours = numbered.select(
        *within,
        (F.col("row_no") - offset).alias("row_no"),
        F.struct(*columns).alias("neighbour")
    )
    return numbered.join(neighbours, [*within, "row_no"], "left")


def _partition_stats(indexed: DataFrame, *keys: str) -> DataFrame:
    return indexed.groupBy(*keys).agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )


def _partition_offsets(indexed: DataFrame) -> DataFrame:
    """Add per-partition offsets. They are few enough to inline as a literal, avoiding a join."""
    stats = sorted(_partition_stats(indexed, "_slice").collect())
    offsets = np.zeros(stats[-1]["_slice"] + 1 if stats else 1, dtype=np.int64)
    preceding_rows = 0
    for partition_id, size, first_id in stats:
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += size
    return indexed.withColumn("_shift", F.get(F.lit(offsets), "_slice"))


def _low_cardinality_group_offsets(
    indexed: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add global offsets minus the row count of all preceding groups, inlined as a literal."""
    group_key = F.to_json(F.struct(*within))
    stats = _partition_stats(
        indexed.withColumn("_group", group_key), "_group"
    ).collect()
    stats.sort(key=lambda row: row["first"])
    group_keys = F.lit([row["_group"] for row in stats]).cast("array<string>")
    preceding_rows = np.cumsum([0, *(row["size"] for row in stats)])
    offset = F.col("_shift") - F.get(
        F.lit(preceding_rows), (F.array_position(group_keys, group_key) - 1).cast("int")
    )
    return _partition_offsets(indexed).withColumn("_shift", offset)


def _group_offsets(indexed: DataFrame, within: Sequence[str]) -> DataFrame:
    """Join offsets for any number of groups. Each window holds at most one row per partition."""
    keyed = indexed.withColumn("_group", F.struct(*within))
    preceding_rows = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col("size")
    offsets = _partition_stats(keyed, "_group", "_slice").select(
        "_group", "_slice", (preceding_rows - F.col("first")).alias("_shift")
    )
    return keyed.join(offsets, ["_group", "_slice"])
