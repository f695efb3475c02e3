"""Split a stored table into its original load batches by arrival time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[date]
) -> dict[int, DataFrame]:
    """Return batches numbered from 1. Each cutoff starts a batch; null timestamps go in batch 1."""
    batches, remaining = {}, df
    for batch_id, cutoff in enumerate(sorted(cutoffs), start=1):
        cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        batches[batch_id] = remaining.filter(
            F.col(arrival_col).isNull() | (F.col(arrival_col) < cutoff_ts)
        )
        remaining = df.filter(F.col(arrival_col) >= cutoff_ts)
    return batches | {len(cutoffs) + 1: remaining}
