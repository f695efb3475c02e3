"""Total and per-category sums, and their re-aggregation by dimension."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.functions.measures import amount_if


def pivot_sums(
    df: DataFrame,
    keys: Iterable[str],
    pivot_col: str,
    labels: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Sum ``value_col`` by ``keys`` into a ``total`` and one column per ``{column: label}`` entry.

    Rows in other categories are excluded. A label missing from a group yields 0, while a sum of
    only nulls stays null; ``pivot`` cannot distinguish the two cases.
    """
    sums = [
        F.sum(amount_if(pivot_col, label, value_col)).alias(name)
        for name, label in labels.items()
    ]
    return (
        df.filter(F.col(pivot_col).isin(*labels.values()))
        .groupBy(*keys)
        .agg(F.sum(value_col).alias("total"), *sums)
    )


def regroup_by_dimension(
    sums: DataFrame,
    dimension: DataFrame,
    join_key: str,
    keys: Iterable[str],
    measures: Iterable[str],
) -> DataFrame:
    """Join ``sums``, pre-aggregated by ``join_key``, to ``dimension`` and re-aggregate by ``keys``.

    Equivalent to inner joining the detail rows and then summing: unmatched rows are dropped and
    duplicate dimension rows multiply the measures. Duplicates are collapsed into a weight first,
    so the join is between two small aggregates, however many rows share a key.
    """
    weighted = dimension.groupBy(*dimension.columns).agg(F.count("*").alias("_copies"))
    return (
        sums.join(weighted, join_key)
        .groupBy(*keys)
        .agg(*(F.sum(F.col(name) * F.col("_copies")).alias(name) for name in measures))
    )
