"""Streaming jobs that process snapshot rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import sum_or_zero
from weektally.lifecycle.timelines import drop_null_keys
from weektally.model import (
    CONNECTION_KEYS,
    MEASURES,
    REPORT_INPUTS,
    REPORT_KEYS,
    TABLES,
    table_schema,
)
from weektally.operators.hot_keys import keep_first
from weektally.operators.ranges import combine_by_range, sum_by_range
from weektally.plans.report import build_report
from weektally.session import work_folder
from weektally.sinks.load_table import DEFAULT_BUCKETS, LoadTable, hash_bucket
from weektally.sources.tables import read_table
from weektally.streaming.jobs import StreamJob
from weektally.streaming.replay import replay

# A batch's keys are broadcast if it has at most this many rows.
SMALL_BATCH_ROWS = 100_000


class LiveReport(StreamJob):
    """Incrementally updates the report for the latest week. Rows for earlier weeks are ignored."""

    inputs = {"connections": REPORT_INPUTS["connections"]}
    schema = (
        "week_end date, app_name string, app_code string, app_token string, "
        "total bigint, paid bigint, free bigint, trial bigint"
    )

    def __init__(self, spark: SparkSession, root: str, apps: DataFrame):
        super().__init__(spark, root)
        self._apps = apps
        self._table = LoadTable(
            spark, f"{root}/report", self.schema, F.col("week_end"), self._add_up
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        (max_week,) = batch.agg(F.max("week_end").cast("string")).first()
        if max_week is None or any(
            max_week < week for week in self._table.partitions()
        ):
            return
        df = batch.filter(F.col("week_end") == F.lit(max_week).cast("date"))
        # Create the week's partition even if it is empty, so that it supersedes the previous week.
        self._table.add(
            load_id, build_report(df, self._apps, per=["week_end"]), opening=[max_week]
        )

    def report(self) -> DataFrame:
        return self._table.read(self._table.partitions()[-1:]).drop("week_end")

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in MEASURES)
        return df.groupBy("week_end", *REPORT_KEYS).agg(*sums)


class StreamDeduplicator(StreamJob):
    """Deduplicates incoming rows against the full history and appends the new ones.

    The output table serves as the state, and a batch is compared only with the weeks it contains.
    Small batches filter those weeks with a broadcast semi join, so a late row does not shuffle an
    entire stored week. The batch and the existing keys are then deduplicated in a single shuffle,
    which also orders the rows for writing. A correction with a different tier or active flag
    counts as a new row.
    """

    inputs = {"connections": tuple(TABLES["connections"])}
    # This key order limits each task to a few weeks and clusters app names for better compression.
    identity = ("week_end", "app_id", "account_id", "tier", "active")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = table_schema("connections")
        self._table = LoadTable(
            spark, f"{root}/rows", schema, F.col("week_end"), gather=False
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        existing_keys = self._table.read(self._table.partitions_of(batch)).select(
            *self.identity
        )
        if batch.count() <= SMALL_BATCH_ROWS:
            existing_keys = self._matching(existing_keys, batch)
        combined = batch.withColumn("is_new", F.lit(True)).unionByName(
            existing_keys.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        deduplicated = combine_by_range(combined, self.identity, self._earliest)
        self._table.add(load_id, deduplicated.filter("is_new").drop("is_new"))

    def _earliest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.identity, ["is_new", "loaded_at"])

    def _matching(self, df: DataFrame, batch: DataFrame) -> DataFrame:
        batch_keys = batch.select(
            *(F.col(name).alias(f"their_{name}") for name in self.identity)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"their_{name}")) for name in self.identity
        ]
        return df.join(F.broadcast(batch_keys), join_condition, "left_semi")

    def rows(self) -> DataFrame:
        return self._table.read()


class ConnectionStates(StreamJob):
    """Tracks each connection's first week and latest row (by week, load time, active and tier)."""

    inputs = {
        "connections": (*CONNECTION_KEYS, "week_end", "loaded_at", "active", "tier")
    }
    schema = (
        "account_id bigint, app_id bigint, first_week date, "
        "week_end date, loaded_at timestamp_ntz, active int, tier string"
    )

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root)
        bucket = hash_bucket(*CONNECTION_KEYS, buckets=buckets)
        self._table = LoadTable(
            spark, f"{root}/states", self.schema, bucket, self._newest
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_keys(stream).withColumn("first_week", F.col("week_end"))

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self._table.add(load_id, batch)

    def states(self) -> DataFrame:
        columns = (*CONNECTION_KEYS, "first_week", "week_end", "tier", "active")
        return self._table.read().select(*columns)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest_state = F.max(F.struct("week_end", "loaded_at", "active", "tier"))
        return (
            df.groupBy(*CONNECTION_KEYS)
            .agg(F.min("first_week").alias("first_week"), latest_state.alias("newest"))
            .select(*CONNECTION_KEYS, "first_week", "newest.*")
        )


def stream_live_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the snapshots as a stream and return the stored report after the last batch."""
    job = LiveReport(
        spark, work_folder(spark, "live-report"), read_table(spark, sf_dir, "apps")
    )
    replay(job, sf_dir)
    return job.report()


def stream_snapshot_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the snapshots into a deduplicated table and return its weekly totals."""
    job = StreamDeduplicator(spark, work_folder(spark, "distinct-rows"))
    replay(job, sf_dir)
    df = job.rows().select("week_end", "account_id", "active", F.lit(1).alias("n_rows"))
    by_week = sum_by_range(df, ["week_end", "account_id"]).groupBy("week_end")
    return by_week.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        F.count("account_id").alias("n_accounts"),
        sum_or_zero("active").alias("active_sum"),
    )


def stream_connection_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the snapshots as a stream and return each connection's latest tier and active flag."""
    job = ConnectionStates(spark, work_folder(spark, "states"))
    replay(job, sf_dir)
    return job.states()
