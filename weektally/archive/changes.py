"""Compare each export with the previous one.

An export truncated at a row boundary is still a valid file. The missing applications can only be
detected by comparing it with the previous export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.archive.ingest import add_piece_offsets, parse_exports, to_history_rows
from weektally.functions.export_names import folder_name
from weektally.functions.measures import zero_if_null
from weektally.operators.numbering import with_neighbour
from weektally.session import stage
from weektally.sources.tables import read_table


def compare_with_previous(files: DataFrame) -> DataFrame:
    """Count the app codes each export kept, added and dropped since its folder's previous export.

    Files that the history table would reject are skipped. A null app code counts as its own code.
    """
    parsed = add_piece_offsets(stage(parse_exports(files).drop("body"))).filter(
        "reason IS NULL"
    )
    exports = parsed.select(
        "path", folder_name("path").alias("folder"), "exported_at"
    ).distinct()
    lagged = with_neighbour(exports, ["folder"], ["exported_at", "path"], ["path"])
    pairs = stage(
        lagged.select("path", F.col("neighbour.path").alias("previous_path")).dropna()
    )

    exploded_path = F.explode(F.array("path", "previous_path"))
    pair_paths = pairs.select(F.col("path").alias("later"), exploded_path.alias("path"))
    is_current = F.col("path") == F.col("later")
    current = F.col("now")
    previous = F.col("then")
    changes = (
        to_history_rows(parsed)
        .join(pair_paths, "path")
        .groupBy("later", "app_code")
        .agg(
            F.sum(F.when(is_current, F.col("total"))).alias("now"),
            F.sum(F.when(~is_current, F.col("total"))).alias("then"),
        )
        .groupBy(F.col("later").alias("path"))
        .agg(
            F.count_if(current.isNotNull() & previous.isNotNull()).alias("n_kept"),
            F.count_if(previous.isNull()).alias("n_added"),
            F.count_if(current.isNull()).alias("n_dropped"),
            F.sum(zero_if_null(current) - zero_if_null(previous)).alias("total_change"),
        )
    )
    return pairs.join(changes, "path", "left").fillna(0)


def archive_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each stored export with the previous one in its folder to detect partial exports."""
    return compare_with_previous(read_table(spark, sf_dir, "export_files"))
