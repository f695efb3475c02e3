"""Read the installations' output folders as the ``export_files`` table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.session import stage
from weektally.sinks.receivers import open_store
from weektally.storage import Folder, escape_glob

# Captures a part file's export path (without the extension) and the export's total part count.
_PART_FILE_PATTERN = r"(?s)\A(.*/([^/]+))\.csv/\2\.\d{6,}-of-(\d{6,})\.csv\z"


def read_output_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under ``root`` as ``path, modified_at, body, piece_of``.

    Paths start with ``root`` as given, so that they match the paths in the logs. An export folder
    with a single part file is treated as that file. A multipart export has one row per part, with
    ``piece_of`` set to the export's path if all parts are present. Bodies keep their raw bytes,
    even if empty or not valid UTF-8. Names that start with a dot or an underscore are skipped.
    """
    root = root.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    non_empty = reader.load(escape_glob(root))
    relative_path = F.substr("path", F.lit(len(Folder(spark, root).uri) + 1))
    path = F.concat(
        F.lit(root), F.regexp_replace(relative_path, r"(/[^/]+\.csv)\1\z", "$1")
    )
    files = non_empty.unionByName(
        _find_empty_files(non_empty), allowMissingColumns=True
    ).select(
        path.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("body"),
    )
    return files.join(stage(_find_part_files(files.select("path"))), "path", "left")


def export_path(files: DataFrame) -> Column:
    """Return each file's export path: ``piece_of`` if set, otherwise its own path."""
    return (
        F.coalesce("piece_of", "path") if "piece_of" in files.columns else F.col("path")
    )


def _find_part_files(paths: DataFrame) -> DataFrame:
    export = F.concat(F.regexp_extract("path", _PART_FILE_PATTERN, 1), F.lit(".csv"))
    n_parts = F.regexp_extract("path", _PART_FILE_PATTERN, 3).try_cast("bigint")
    is_complete = F.count("*").over(Window.partitionBy(export, n_parts)) == n_parts
    return paths.filter(n_parts > 1).withColumn("piece_of", F.when(is_complete, export))


def _find_empty_files(non_empty: DataFrame) -> DataFrame:
    """Find empty files, which Spark lists but skips, and fetch their mtimes on the executors."""
    spark = non_empty.sparkSession
    jvm = spark._jvm
    # Convert the file listing to a Dataset inside the JVM to avoid copying it into Python.
    listing = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            non_empty._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    decoded_path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    all_paths = DataFrame(listing.toDF(), spark).select(
        F.regexp_replace(decoded_path, r"\A(\w+):///", "$1:/").alias("path")
    )

    def add_mtimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = map(open_store, batch["path"].to_pylist())
            mtimes = pa.array(
                [store.get_file_info(path).mtime for store, path in locations]
            )
            yield batch.append_column(
                "modificationTime", mtimes.cast(pa.timestamp("us", "UTC"))
            )

    empty_paths = all_paths.join(non_empty, "path", "left_anti")
    return stage(
        empty_paths.mapInArrow(add_mtimes, "path string, modificationTime timestamp")
    )
