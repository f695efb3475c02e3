"""The live-connections report: counts per application, in total and by tier.

Counting rules:

* The latest week is determined from the whole table, before any filter or join.
* Only the three reported tiers are counted, using an exact string match.
* The active flag is summed, not filtered, so applications without live connections keep their row.
* A connection is counted once per matching row in the application master table: it is dropped if
  there is no match, double-counted if the row is duplicated, and counted under each matching token.
* Rows are grouped by name, short ID and token, not by ``app_id``. Null is a valid grouping value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.model import REPORT_INPUTS, REPORT_KEYS, TIERS
from weektally.operators.breakdown import pivot_sums, regroup_by_dimension
from weektally.operators.numbering import number_rows
from weektally.operators.snapshots import filter_latest_week
from weektally.sources.tables import read_latest_partition, read_table


def sum_by_tier(
    connections: DataFrame, keys: Sequence[str], tiers: Mapping[str, str] = TIERS
) -> DataFrame:
    """Sum ``active`` by ``keys``, returning the keys, ``total`` and one column per tier."""
    return pivot_sums(connections, keys, "tier", tiers, "active")


def build_report(
    connections: DataFrame,
    apps: DataFrame,
    per: Sequence[str] = (),
    tiers: Mapping[str, str] = TIERS,
) -> DataFrame:
    """Build the report from all input rows, with ``per`` as optional extra grouping columns."""
    sums = sum_by_tier(connections, [*per, "app_id", "app_name", "app_code"], tiers)
    tokens = apps.select(*REPORT_INPUTS["apps"])
    return regroup_by_dimension(
        sums, tokens, "app_id", [*per, *REPORT_KEYS], ["total", *tiers]
    )


def latest_report(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Build the unsorted report for the latest snapshot."""
    return build_report(filter_latest_week(connections), apps)


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``latest_report`` on the tables in ``data_dir``."""
    return latest_report(
        read_latest_partition(spark, data_dir), read_table(spark, data_dir, "apps")
    )


def export_order(numeric: bool = False) -> list[Column]:
    """Return the export's ascending sort keys: total, name, short ID and token.

    By default totals sort as strings (10 before 2), which downstream consumers expect.
    """
    return [
        F.col("total").cast("bigint" if numeric else "string"),
        *map(F.col, REPORT_KEYS),
    ]


def live_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the latest week's live connections by application and token, numbered in name order."""
    return number_rows(read_report(spark, sf_dir), REPORT_KEYS)


def live_connections_no_token(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report without joining the master table, so unmatched applications are retained."""
    keys = ["app_name", "app_code"]
    snapshot = filter_latest_week(read_latest_partition(spark, sf_dir))
    return number_rows(sum_by_tier(snapshot, keys), keys)
