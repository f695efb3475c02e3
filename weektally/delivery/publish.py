"""Upload the exports stored in each installation's output folder."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.export_names import export_time
from weektally.functions.measures import is_success, zero_if_null
from weektally.session import scratch_folder, stage, work_folder
from weektally.sinks.load_table import hash_bucket
from weektally.sinks.receivers import Receiver
from weektally.sinks.upload import deliver, held_copies, open_receiver, read_receipts
from weektally.sources.output_folders import export_path
from weektally.sources.tables import read_table, read_tables
from weektally.storage import escape_glob


def finished_exports(files: DataFrame) -> DataFrame:
    """Return ``path, content`` for exports and their part files, identified by name."""
    exports = files.filter(export_time(export_path(files)).isNotNull())
    return exports.select("path", F.col("body").cast("binary").alias("content"))


def publish(files: DataFrame, target: str | Receiver, receipts_dir: str) -> DataFrame:
    """Upload every export in ``files`` to a folder or HTTP endpoint and return the receipts."""
    receiver = open_receiver(files.sparkSession, target)
    return deliver(finished_exports(files), receiver, receipts_dir)


def pending_exports(
    files: DataFrame, attempts: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the exports not marked as delivered in either the upload log or the receipts.

    The log tracks whole exports, while receipts track individual part files. Both anti-joins use
    only paths, so file bodies are not shuffled unless the backlog is very large.
    """
    delivered_exports = attempts.filter(is_success()).select(
        F.col("path").alias("export")
    )
    pending = (
        files.select("path", export_path(files).alias("export"))
        .join(delivered_exports.distinct(), "export", "left_anti")
        .join(receipts.filter("ok").select("path").distinct(), "path", "left_anti")
    )
    return finished_exports(files).join(
        stage(pending.select("path")), "path", "left_semi"
    )


def publish_backlog_batches(
    files: DataFrame,
    attempts: DataFrame,
    target: str | Receiver,
    receipts_dir: str,
    waves: int = 4,
) -> Iterator[DataFrame]:
    """Upload the pending exports in ``waves`` batches, yielding each batch's stored receipts.

    Receipts are committed after each batch, so a restarted job repeats at most the interrupted
    batch. ``files`` is scanned once, and each batch reads only its own partition.
    """
    spark = files.sparkSession
    receiver = open_receiver(spark, target)
    pending = pending_exports(files, attempts, read_receipts(spark, receipts_dir))
    pending = pending.withColumn("wave", hash_bucket("path", buckets=waves))
    staging_path = f"{scratch_folder(spark)}/pending"
    pending.write.partitionBy("wave").parquet(staging_path)
    staged = spark.read.schema(pending.schema).parquet(escape_glob(staging_path))
    for batch_id in range(waves):
        yield deliver(staged.filter(F.col("wave") == batch_id), receiver, receipts_dir)


def catch_up(
    files: DataFrame,
    attempts: DataFrame,
    target: str | Receiver,
    receipts_dir: str,
    waves: int = 4,
) -> DataFrame:
    """Upload the entire backlog and return the receipts for this run."""
    return reduce(
        DataFrame.union,
        publish_backlog_batches(files, attempts, target, receipts_dir, waves),
    )


def publish_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload every export to a new folder receiver that rejects empty files; return receipts."""
    folder = work_folder(spark, "publish")
    receiver = open_receiver(spark, f"{folder}/receiver", min_bytes=1)
    return publish(
        read_table(spark, sf_dir, "export_files"), receiver, f"{folder}/receipts"
    )


def publish_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload the backlog to a new folder, restarting halfway, and summarize the delivered files."""
    files, attempts = read_tables(spark, sf_dir, "export_files", "upload_attempts")
    folder = work_folder(spark, "backlog")
    receiver = open_receiver(spark, f"{folder}/receiver")
    receipts_dir = f"{folder}/receipts"
    next(publish_backlog_batches(files, attempts, receiver, receipts_dir, waves=2))
    catch_up(files, attempts, receiver, receipts_dir, waves=1)

    attempt_stats = attempts.groupBy("path").agg(
        F.count_distinct("attempt_id").alias("earlier_attempts"),
        F.max("sent_at").alias("last_tried_at"),
    )
    return (
        held_copies(finished_exports(files), receiver)
        .join(attempt_stats, "path", "left")
        .withColumn("earlier_attempts", zero_if_null("earlier_attempts"))
    )
