"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA, parts: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).repartition(parts)


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne su ré ta vo zi pü"
) -> list:
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def generate_overlapping_texts(
    rng: random.Random, count: int, passage_words: int
) -> list[str]:
    """Generate texts from random words and slices of shared passages, plus exact duplicates."""
    passages = [words(rng, 3 * passage_words) for _ in range(4)]
    texts = []
    for _ in range(count):
        tokens = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(passage_words)
            tokens += words(rng, rng.randint(0, passage_words))
            tokens += rng.choice(passages)[
                start : start + rng.randint(1, 2 * passage_words)
            ]
        separators = rng.choices([" ", "\n", " \t"], [60, 1, 1], k=len(tokens))
        texts.append("".join(token + sep for token, sep in zip(tokens, separators)))
    return texts + rng.choices(texts, k=count // 5)


def find_true_spans(mask: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *mask], [*mask, False])) if a != b
    ]
    return list(zip(boundaries[0::2], boundaries[1::2]))
