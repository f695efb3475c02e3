"""Catalog stored exports by timestamp, since their day-first names do not sort chronologically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.export_names import export_time, folder_name
from weektally.operators.numbering import with_neighbour
from weektally.session import materialize
from weektally.sources.output_folders import export_path
from weektally.sources.tables import read_table


def catalog_files(files: DataFrame) -> DataFrame:
    """Return each file's folder and size, plus timestamp, recency and unchanged flag for exports.

    ``recency`` is 1 for the latest export in a folder. ``unchanged`` is true if an export is
    identical to the previous one. Contents are compared by SHA-256 digest to avoid shuffling file
    bodies. A multi-part export counts as one file.
    """
    digests = files.select(
        export_path(files).alias("path"),
        F.octet_length("body").alias("n_bytes"),
        F.sha2("body", 256).alias("digest"),
    )
    file_metadata = (
        digests.groupBy("path")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sort_array(F.collect_list("digest")).alias("digest"),
        )
        .withColumns(
            {"folder": folder_name("path"), "exported_at": export_time("path")}
        )
    )
    newest_first = [F.desc_nulls_last("exported_at"), "path"]
    ranked = with_neighbour(
        materialize(file_metadata),
        ["folder"],
        newest_first,
        ["exported_at", "digest"],
        offset=1,
    )
    is_export = F.col("exported_at").isNotNull()
    previous = F.col("neighbour")
    is_unchanged = previous.exported_at.isNotNull() & (
        previous.digest == F.col("digest")
    )
    return ranked.select(
        "path",
        "folder",
        "n_bytes",
        "exported_at",
        F.when(is_export, F.col("row_no")).alias("recency"),
        F.when(is_export, is_unchanged).alias("unchanged"),
    )


def archive_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all stored files, ranking exports by recency and flagging unchanged ones."""
    return catalog_files(read_table(spark, sf_dir, "export_files"))
