"""Base class and shared helpers for the streaming jobs.

Late data is always accepted, so no watermark could evict entries from Spark's state store. The jobs
keep their state in their output tables instead, and commit under the batch ID, which makes
reprocessing a batch after a failure idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weektally.model import table_schema
from weektally.storage import Folder, escape_glob


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Collection[str],
    **options: str | int,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path`` or in its week partitions."""
    # Spark expects a partition column last, even if the first partition only appears later.
    schema = table_schema(
        table, sorted(columns, key=lambda column: column == "week_end")
    )
    # Moved files keep their old modification time and must not be skipped as too old. If files
    # always arrive with fresh timestamps, a shorter maxFileAge limits how many names Spark tracks.
    reader = spark.readStream.schema(schema).options(
        **{"maxFileAge": "36500d", **options}
    )
    return reader.parquet(escape_glob(path)).select(*columns)


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in ``root``. Keep or delete them together."""

    # Maps each input table to the columns that the job reads.
    inputs: Mapping[str, Collection[str]]

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(
        self, landing: str, every: str | None = None, **options: str | int
    ) -> StreamingQuery:
        """Start the query on the files that arrive in ``<landing>/<table>``. See ``follow``.

        ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
        """
        streams = (
            read_parquet_stream(
                self.spark, f"{landing}/{table}", table, columns, **options
            )
            for table, columns in self.inputs.items()
        )
        return self.follow(streams, every)

    def follow(
        self, streams: Iterable[DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Start the query on ``streams``, resuming from the checkpoint if there is one.

        ``every`` is the trigger interval. If omitted, the query processes all available data and
        stops. Pass one stream per input, from any replayable source.
        """
        entries = Folder(self.spark, self.root).names()
        if entries and "checkpoint" not in entries:
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise FileNotFoundError(f"{self.root} is not empty but has no checkpoint.")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.apply(df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the single stream that feeds ``apply``. Only filters added here are pushed down."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Process a micro-batch. Must be idempotent for a given ``load_id``."""
