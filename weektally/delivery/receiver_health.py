"""Measure upload reliability and detect outages for each receiver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import is_success
from weektally.functions.text import is_blank
from weektally.operators.numbering import number_rows
from weektally.operators.snapshots import week_end_of
from weektally.sources.tables import read_tables


def find_outages(
    runs: DataFrame, attempts: DataFrame, min_attempts: int = 5
) -> DataFrame:
    """Find outages of at least ``min_attempts`` consecutive failed uploads to a receiver.

    ``recovered_at`` is the time of the next success, or null if the outage is ongoing. Attempts are
    ordered by time, then id. Outages are grouped using gaps and islands: a failure's row number
    among all attempts minus its row number among failures is the count of earlier successes, which
    identifies its outage. A receiver's attempts do not need to fit in a single task.
    """
    uploads = (
        attempts.select("attempt_id", "run_id", "sent_at", is_success().alias("ok"))
        .distinct()
        .join(
            runs.filter(~is_blank(F.col("upload_url"))).select("run_id", "upload_url"),
            "run_id",
        )
    )
    numbered = number_rows(uploads, ["sent_at", "attempt_id"], within=["upload_url"])
    failures = number_rows(
        numbered.filter("NOT ok"), ["row_no"], "failure_no", ["upload_url"]
    )
    successes = numbered.filter("ok").withColumnRenamed("sent_at", "recovered_at")
    return (
        failures.groupBy("upload_url", F.col("row_no") - F.col("failure_no"))
        .agg(
            F.min("sent_at").alias("first_failure_at"),
            F.max("sent_at").alias("last_failure_at"),
            F.count("*").alias("n_attempts"),
            (F.max("row_no") + 1).alias("row_no"),
        )
        .filter(F.col("n_attempts") >= min_attempts)
        .join(successes, ["upload_url", "row_no"], "left")
        .select(
            "upload_url",
            "first_failure_at",
            "last_failure_at",
            "recovered_at",
            "n_attempts",
        )
    )


def weekly_reliability(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return run counts by upload outcome and maximum delivery latency per receiver and week."""
    first_attempt_at = F.col("tried_at")
    delivered_at = F.col("delivered_at")
    uploads = attempts.groupBy("run_id").agg(
        F.min("sent_at").alias("tried_at"),
        F.min(F.when(is_success(), F.col("sent_at"))).alias("delivered_at"),
    )
    return (
        runs.join(uploads, "run_id", "left")
        .groupBy("upload_url", week_end_of("run_at").alias("week_end"))
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(delivered_at == first_attempt_at).alias("n_first_try"),
            F.count_if(delivered_at > first_attempt_at).alias("n_after_retry"),
            F.count_if(first_attempt_at.isNotNull() & delivered_at.isNull()).alias(
                "n_failed"
            ),
            F.count_if(first_attempt_at.isNull()).alias("n_not_sent"),
            F.max(delivered_at - F.col("run_at"))
            .cast("bigint")
            .alias("max_wait_seconds"),
        )
    )


def receiver_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each receiver's weekly uploads that succeeded on the first try, on retry or never."""
    return weekly_reliability(
        *read_tables(spark, sf_dir, "export_runs", "upload_attempts")
    )


def receiver_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each receiver's outages with their failed attempt count and recovery time."""
    return find_outages(*read_tables(spark, sf_dir, "export_runs", "upload_attempts"))
