import re

from pyspark.sql import DataFrameWriter

from tests.sample_rows import connection_row, write_tables
from tests.test_plans import get_executed_plan
from weektally.streaming.replay import replay
from weektally.streaming.snapshots import StreamDeduplicator


def test_replay_emits_each_row_once_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "tables", connections=[connection_row(n) for n in range(7)]
    )
    job = StreamDeduplicator(spark, f"{tmp_path}/state")
    batches = []
    job.apply = lambda batch_df, load_id: batches.append(
        [row.account_id for row in batch_df.collect()]
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    # Disallow partitioned writes: they add a per-task sort that the DataFrame's plan does not show.
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    replay(job, data_dir)
    assert batches == [[0, 1, 2], [3, 4], [5, 6]]
    assert plans and not re.search("Sort|Exchange", "".join(plans))
