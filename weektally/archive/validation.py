"""Validate stored CSV files against the expected export format."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.csv_text import after_header, csv_records
from weektally.functions.measures import zero_if_null
from weektally.model import EXPORT_LAYOUT, MEASURES, TIERS
from weektally.sources.tables import read_table

# Empty, or at most 18 digits so that the sum of three counts cannot overflow 64 bits.
_COUNT_PATTERN = r"\A(-?[0-9]{1,18})?\z"


def _field(record: Column, column: str) -> Column:
    return F.get(record, list(EXPORT_LAYOUT).index(column))


def _has_bad_count(record: Column) -> Column:
    return reduce(
        operator.or_, (~_field(record, name).rlike(_COUNT_PATTERN) for name in MEASURES)
    )


def _has_bad_total(record: Column) -> Column:
    counts = {
        name: zero_if_null(_field(record, name).try_cast("bigint")) for name in MEASURES
    }
    return counts["total"] != sum(counts[tier] for tier in TIERS)


def validate_files(files: DataFrame) -> DataFrame:
    """Return the first failed check (or ``ok``) and the data row count for each ``.csv`` file.

    Each file is validated independently, so no shuffle is needed.
    """
    records, rows = F.col("records"), F.col("rows")
    totals = F.transform(rows, lambda row: _field(row, "total"))
    status = (
        F.when(records.isNull(), "bad_quoting")
        .when(F.array_size(records) == 0, "empty")
        .when(F.get(records, 0) != F.lit(list(EXPORT_LAYOUT.values())), "bad_header")
        .when(F.array_size(rows) == 0, "no_rows")
        .when(
            F.exists(rows, lambda row: F.array_size(row) != len(EXPORT_LAYOUT)),
            "ragged",
        )
        .when(F.exists(rows, _has_bad_count), "bad_count")
        .when(F.exists(rows, _has_bad_total), "bad_total")
        .when(totals != F.sort_array(totals), "bad_order")
        .otherwise("ok")
    )
    n_rows = F.when(F.array_size(records) > 0, F.array_size(rows)).cast("bigint")
    return (
        files.filter(F.col("path").endswith(".csv"))
        .withColumn("records", csv_records("body"))
        .withColumn("rows", after_header(records))
        .select("path", status.alias("status"), n_rows.alias("n_rows"))
    )


def archive_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the layout, totals and row order of each stored CSV file."""
    return validate_files(read_table(spark, sf_dir, "export_files"))
