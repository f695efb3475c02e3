"""Replay stored tables through a streaming job to test it on historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.model import OPTIONAL_COLUMNS
from weektally.session import temporary_folder
from weektally.sources.tables import read_table
from weektally.streaming.jobs import StreamJob

BATCH_BYTES = 64 << 30


def replay(
    job: StreamJob, folder: str, n_chunks: int = 3, batch_bytes: int = BATCH_BYTES
) -> None:
    """Run ``job`` over all rows of the tables in ``folder``, unmodified, simulating scheduled runs.

    The rows arrive in ``n_chunks`` chunks, each with the next row range of every source file. For
    each chunk, the job restarts from its checkpoint, processes batches of up to roughly
    ``batch_bytes``, and stops.
    """
    table_chunks = {
        table: _split_into_chunks(job, folder, table, n_chunks) for table in job.inputs
    }
    options = {"maxBytesPerTrigger": batch_bytes, "recursiveFileLookup": "true"}
    with temporary_folder(job.spark) as landing:
        for i in range(n_chunks):
            for table, chunks in table_chunks.items():
                chunks[i].write.option("compression", "zstd").parquet(
                    f"{landing}/{table}/{i}"
                )
            job.start(landing, **options).awaitTermination()


def _split_into_chunks(
    job: StreamJob, folder: str, table: str, n_chunks: int
) -> list[DataFrame]:
    """Split a table by row index into one filtered DataFrame per chunk.

    Writing all chunks in a single partitioned write would make each task sort all of its rows.
    """
    df = read_table(job.spark, folder, table)
    row_index = F.col("_metadata.row_index")
    max_file_rows = (
        df.select(row_index.alias("place")).agg(F.max("place")).first()[0] or 0
    ) + 1
    missing_optional = OPTIONAL_COLUMNS.get(table, {}).keys() - set(df.columns)
    columns = [column for column in job.inputs[table] if column not in missing_optional]
    chunk_index = F.floor(row_index * n_chunks / max_file_rows)
    return [df.filter(chunk_index == i).select(*columns) for i in range(n_chunks)]
