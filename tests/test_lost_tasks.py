"""Verify that results are correct when every task fails partway through its first attempt."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from weektally.operators.numbering import number_rows
from weektally.sinks.load_table import LoadTable

IDS = [(row_id,) for row_id in range(400)]


@pytest.fixture
def fragile(spark, configure, many_tasks):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 7 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    return spark.range(len(IDS), numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_row_numbers_have_no_gaps_or_duplicates(fragile):
    assert collect_sorted(number_rows(fragile, ["id"])) == [
        (row_id + 1, row_id) for (row_id,) in IDS
    ]


def test_load_writes_each_row_exactly_once(spark, fragile, tmp_path):
    table = LoadTable(spark, str(tmp_path), "id bigint", F.floor(F.col("id") / 150))
    table.add("first", fragile)
    assert collect_sorted(table.read()) == IDS
