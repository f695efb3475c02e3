"""Test that results are unchanged when every input scan fails partway through and is retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import TEXT_SCHEMA, create_df, generate_overlapping_texts
from weektally.llm.near_dedup import near_duplicate_groups
from weektally.llm.queries import training_mix
from weektally.llm.substring_dedup import remove_repeated_passages


def mixed(documents):
    return training_mix(
        documents.withColumn("source", F.left("text", F.lit(1)))
    ).usage()


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeated_passages, mixed]
)
def test_task_retry_does_not_double_count(spark, configure, operator):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    documents = create_df(
        spark, list(enumerate(generate_overlapping_texts(random.Random(0), 50, 35)))
    )
    flaky_df = documents.mapInArrow(fail_first_attempt, TEXT_SCHEMA)
    assert sorted(operator(flaky_df).collect()) == sorted(operator(documents).collect())
