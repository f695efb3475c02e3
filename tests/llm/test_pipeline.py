import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import create_df, words
from weektally.session import shared_folder, stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("score", "row", "others", "kept_text", "key", "ids")


def run_stages(spark, rows: list[tuple]) -> dict[str, list]:
    schema = ", ".join([SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)])
    docs = create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)
    results = {}
    input_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, ""))
        results[name] = docs.collect()
    return results


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    original, passage, unique_text, long_text = (
        " ".join(words(rng, count)) for count in (300, 60, 200, 50_000)
    )
    texts = [
        original,
        original,
        f"{original} more",
        f"{unique_text}\n{passage}",
        f"{passage}#{long_text}",
        passage,
    ]
    rows = [(i, text, "aa", "web", len(text)) for i, text in enumerate(texts)]
    rows += [
        (6, None, "aa", "web", None),
        (7, "", None, None, 0),
        (8, "1 2 3", "aa", "web", 5),
    ]
    rows += [rows[0], (9, "kalo mine", None, None, None)]
    results = run_stages(spark, rows)

    ids = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids["language_id"] == [0, 0, 1, 2, 3, 4, 5, 9]
    assert ids["minhash_near_dedup"] == [0, 3, 4, 5, 9]
    deduped = {
        row.doc_id: (row.text, row.n_chars) for row in results["suffix_array_dedup"]
    }
    expected = {0: original, 3: texts[3], 4: f"#{long_text}", 9: "kalo mine"}
    assert deduped == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    doc_counts = Counter(ids["source_mixing"])
    assert (
        doc_counts[9] == 2
        and set(doc_counts) == set(deduped)
        and max(doc_counts.values()) == 2
    )
    assert all(row[5:] == CONFLICTING_COLUMNS for row in results["source_mixing"])
    assert ids["sentencepiece"] == ids["source_mixing"]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids)
        for row in results["sentencepiece"]
    )


def test_each_stage_handles_empty_input(spark):
    assert not any(run_stages(spark, []).values())


@pytest.mark.parametrize("place, n_rows", [*enumerate([1, 3, 3, 2, 3])])
def test_each_stage_handles_nulls_in_every_column(spark, place, n_rows):
    rows = [
        (None, None, None, None, None),
        (1, "", None, None, 0),
        (None, "a b", None, None, None),
    ]
    _, transform = corpus_pipeline.PIPELINE_STAGES[place]
    assert len(transform(spark, create_df(spark, rows, SCHEMA), "").collect()) == n_rows


def test_run_deletes_intermediate_outputs_and_restores_config(
    spark, tmp_path, configure
):
    text = "kalo mine suré tavo"
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    rows = [(doc_id, text, "aa", "web", len(text)) for doc_id in (1, 2)]
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    configure({conf_key: "12345678"})
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_markers = set(shared_dir.rglob("_SUCCESS"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    new_markers = set(shared_dir.rglob("_SUCCESS")) - existing_markers
    table_columns = (
        pq.read_table(marker.parent).column_names for marker in new_markers
    )
    # Ignore the operators' internal decision and size tables, which have no language column.
    assert [columns for columns in table_columns if "lang" in columns] == [
        result.columns
    ]
    assert spark.conf.get(conf_key) == "12345678"
    assert result.select("doc_id", "round_trip").collect() == [(1, True), (1, True)]
