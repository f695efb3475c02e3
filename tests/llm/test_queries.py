"""Test the queries on the sample tables and on a copy with randomly injected nulls."""

import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import SPARK_TYPE_NAMES, assert_same_rows
from tests.llm.test_suffix_dedup import brute_force
from weektally.equivalent_sql import equivalent_sql
from weektally.llm import queries
from weektally.llm.__main__ import main

TABLES = ("documents", "embeddings", "labels")


@pytest.fixture(scope="module")
def holey_dir(medium_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("holey")
    rng = np.random.default_rng(0)
    for name in TABLES:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        for col_idx in range(1, table.num_columns):
            row_indices = pa.array(
                np.arange(len(table)), mask=rng.random(len(table)) < 0.02
            )
            table = table.set_column(
                col_idx, table.column_names[col_idx], table[col_idx].take(row_indices)
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.repeated_passages, queries.top_inner_products],
)
def test_query_matches_equivalent_sql(spark, holey_dir, query):
    connection = duckdb.connect()
    result = query(spark, holey_dir)
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{holey_dir}/{table}.parquet'")
    expected = connection.sql(equivalent_sql(query))
    dtypes = (
        SPARK_TYPE_NAMES.get(type_name := str(dtype).lower(), type_name)
        for dtype in expected.types
    )
    assert result.dtypes == list(zip(expected.columns, dtypes))
    assert_same_rows(result.collect(), expected.fetchall())


def test_repeated_bytes_match_brute_force(spark, holey_dir):
    rows = duckdb.sql(
        f"SELECT doc_id, text FROM '{holey_dir}/documents.parquet'"
    ).fetchall()
    expected = (
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in brute_force(
            rows, 100
        ).items()
    )
    assert_same_rows(queries.repeated_bytes(spark, holey_dir).collect(), expected)


def test_language_id_accuracy_on_held_out_documents(spark, holey_dir):
    documents = spark.read.parquet(f"{holey_dir}/documents.parquet").dropna(
        subset=["text", "lang"]
    )
    result = queries.document_languages(spark, holey_dir).filter("held_out")
    is_correct = [
        row.lang_pred == row.lang for row in result.join(documents, "doc_id").collect()
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.97


def test_toxicity_f1_score_on_held_out_documents(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    result = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predicted, toxic = np.array(result.select("predicted", "toxic").collect()).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.88


def test_cli_writes_tokens_that_round_trip(spark, holey_dir, tmp_path):
    main(["document_tokens", holey_dir, "--out-dir", str(tmp_path)])
    tokens = spark.read.parquet(f"{tmp_path}/document_tokens.parquet")
    n_documents = pq.read_metadata(f"{holey_dir}/documents.parquet").num_rows
    assert tokens.filter("round_trip").count() == n_documents
