"""Readers for Parquet tables stored by Spark."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weektally.storage import Folder, escape_glob

_WEEK_PARTITION = re.compile(r"week_end=\d{4}-\d\d-\d\d")


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, either a single file or a partitioned folder.

    The schema is inferred from the files. An explicit schema would read a missing column as nulls.
    """
    return spark.read.parquet(escape_glob(table_path(folder, table)))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_latest_partition(
    spark: SparkSession, folder: str, table: str = "connections"
) -> DataFrame:
    """Read the latest non-empty week partition, for jobs that only need the latest snapshot.

    Files in earlier partitions are not listed. A table that is not partitioned by week is read in
    full, so the result always includes every row of the latest week.
    """
    path = table_path(folder, table)
    for week in filter(
        _WEEK_PARTITION.fullmatch, reversed(Folder(spark, path).names())
    ):
        if all(
            name.startswith(("_", "."))
            for name in Folder(spark, f"{path}/{week}").names()
        ):
            continue
        df = spark.read.option("basePath", path).parquet(escape_glob(f"{path}/{week}"))
        if not df.isEmpty():
            return df
    return read_table(spark, folder, table)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).filter(F.lit(False))
