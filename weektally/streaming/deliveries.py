"""Streaming jobs that consume export files and the run and upload logs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.delivery.publish import finished_exports
from weektally.functions.export_names import base_name, export_time, folder_name
from weektally.functions.measures import is_success
from weektally.session import materialize, stage, work_folder
from weektally.sinks.load_table import DEFAULT_BUCKETS, LoadTable, hash_bucket
from weektally.sinks.receivers import Receiver
from weektally.sinks.upload import (
    RECEIPT_SCHEMA,
    held_copies,
    open_receiver,
    send_files,
)
from weektally.streaming.jobs import StreamJob
from weektally.streaming.replay import replay


class ExportPublisher(StreamJob):
    """Uploads each export as it arrives and stores exactly one receipt for it.

    A rejected upload does not block the stream. Its receipt records the failure until
    ``retry_refused`` succeeds.
    """

    inputs = {"export_files": ("path", "body", "piece_of")}

    def __init__(self, spark: SparkSession, root: str, target: str | Receiver):
        super().__init__(spark, root)
        self.receiver = open_receiver(spark, target)
        month = F.trunc(export_time("path"), "month")
        self._receipts = LoadTable(spark, f"{root}/receipts", RECEIPT_SCHEMA, month)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return finished_exports(stream)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self._receipts.add(load_id, send_files(batch, self.receiver))

    def retry_refused(self, landing: str) -> None:
        """Retry the rejected uploads and replace their receipts. Stop the stream first."""
        rejected = self.receipts().filter(~F.col("ok")).select("path")
        if rejected.isEmpty():
            return
        export_files = self.spark.read.parquet(f"{landing}/export_files")
        retry_files = finished_exports(export_files).join(
            stage(rejected), "path", "left_semi"
        )
        load_id = f"retry-{uuid.uuid4().hex}"
        self._receipts.replace(
            load_id, rejected, send_files(retry_files, self.receiver)
        )

    def receipts(self) -> DataFrame:
        return self._receipts.read()


class RunMonitor(StreamJob):
    """Maintains an alert for each run without a successful upload within ``within_minutes``.

    Either input may lag the other by any amount. Both are appended to a single event log, and each
    batch re-evaluates only the runs that it references to raise, update or clear their alerts.
    """

    inputs = {
        "export_runs": ("run_id", "run_at", "upload_url"),
        "upload_attempts": ("run_id", "attempt_id", "sent_at", "http_status"),
    }
    log_schema = (
        "run_id bigint, run_at timestamp_ntz, upload_url string, "
        "attempt_id bigint, sent_at timestamp_ntz, http_status int"
    )
    alert_schema = "run_id bigint, run_at timestamp_ntz, upload_url string, n_attempts bigint, last_status int"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within_minutes: int = 60,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, root)
        self._within = F.make_dt_interval(mins=F.lit(within_minutes))
        month = F.trunc(F.coalesce("run_at", "sent_at"), "month")
        bucket = hash_bucket("run_id", buckets=buckets)
        self._log = LoadTable(spark, f"{root}/log", self.log_schema, month)
        self._alerts = LoadTable(spark, f"{root}/alerts", self.alert_schema, bucket)

    def prepare(self, runs: DataFrame, attempts: DataFrame) -> DataFrame:
        events = runs.unionByName(attempts, allowMissingColumns=True)
        return events.filter(F.col("run_id").isNotNull())

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self._log.add(load_id, batch)
        # If run IDs increase over time, this range predicate lets the scans skip older log data.
        in_range = F.col("run_id").between(
            *batch.agg(F.min("run_id"), F.max("run_id")).first()
        )
        events = self._log.read().filter(in_range)
        is_attempt = F.col("attempt_id").isNotNull()
        attempts = events.filter(is_attempt).select(*self.inputs["upload_attempts"])
        runs = events.filter(~is_attempt).select(*self.inputs["export_runs"])
        affected = materialize(
            runs.join(batch.select("run_id").distinct(), "run_id", "left_semi")
        )
        alerts = self._unconfirmed(affected, attempts)
        self._alerts.replace(load_id, affected.select("run_id"), alerts)

    def alerts(self) -> DataFrame:
        return self._alerts.read()

    def _unconfirmed(self, runs: DataFrame, attempts: DataFrame) -> DataFrame:
        """Return the runs with no successful upload within the time window.

        Uses an inner join and a union, because Spark cannot split a skewed ``run_id`` partition on
        the attempts side of an outer join.
        """
        in_window = F.col("sent_at").between(
            F.col("run_at"), F.col("run_at") + self._within
        )
        last_attempt = F.max(F.struct("sent_at", "attempt_id", "http_status"))
        return (
            runs.join(attempts, "run_id")
            .filter(in_window)
            .unionByName(runs, allowMissingColumns=True)
            .groupBy(*runs.columns)
            .agg(
                F.count_distinct("attempt_id").alias("n_attempts"),
                last_attempt.http_status.alias("last_status"),
                F.bool_or(is_success()).alias("confirmed"),
            )
            .filter(~F.col("confirmed"))
            .drop("confirmed")
        )


def stream_publish_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored exports to a new folder and summarize its contents by source folder."""
    folder = work_folder(spark, "publisher")
    job = ExportPublisher(spark, folder, f"{folder}/receiver")
    replay(job, sf_dir)
    return (
        held_copies(job.receipts(), job.receiver)
        .groupBy(folder_name("path").alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max_by(base_name("path"), export_time("path")).alias("newest_name"),
        )
    )


def stream_unconfirmed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the run and upload logs as streams and return the alerts that remain open."""
    job = RunMonitor(spark, work_folder(spark, "run-watch"))
    replay(job, sf_dir)
    return job.alerts()
