"""Weekly report history, updated incrementally with late-arriving rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.model import MEASURES
from weektally.operators.loads import split_by_arrival
from weektally.plans.report import sum_by_tier
from weektally.session import work_folder
from weektally.sinks.load_table import LoadTable
from weektally.sources.tables import read_table

LOAD_CUTOFFS = (date(2024, 4, 3), date(2024, 6, 5))

KEYS = ("week_end", "app_name", "app_code")
SCHEMA = (
    "week_end date, app_name string, app_code string, total bigint, paid bigint, free bigint, "
    "trial bigint, first_load int, last_load int"
)


class ReportHistory:
    """Totals per week, app name and app code, stored under ``root`` and partitioned by week."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = LoadTable(spark, root, SCHEMA, F.col("week_end"), self._add_up)

    def apply(self, load_id: int, connections: DataFrame) -> None:
        """Add a load to the weekly totals exactly once, reading only the affected weeks."""
        sums = sum_by_tier(connections.filter(F.col("week_end").isNotNull()), KEYS)
        updates = sums.withColumns(
            {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
        )
        self._table.add(str(load_id), updates)

    def totals(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEYS).agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )


def report_history_upsert(
    spark: SparkSession,
    sf_dir: str,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    load_order: Sequence[int] = (1, 2, 3, 2),
) -> DataFrame:
    """Rebuild the history by upserting the snapshot loads. The default order repeats one load."""
    loads = split_by_arrival(
        read_table(spark, sf_dir, "connections"), "loaded_at", cutoffs
    )
    history = ReportHistory(spark, work_folder(spark, "report-history"))
    for load_id in load_order:
        history.apply(load_id, loads[load_id])
    return history.totals()
