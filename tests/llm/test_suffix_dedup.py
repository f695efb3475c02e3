import random

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    generate_overlapping_texts,
    find_true_spans,
    words,
)
from weektally.llm.suffix_dedup import remove_later_repeats, sort_suffixes


def brute_force(rows: list[tuple], size: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed[start : start + size] = [True] * size
            seen.add(data[start : start + size])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed),
            find_true_spans(removed),
            kept_bytes,
        )
    return results


def collect_results(df) -> dict:
    return {
        row.doc_id: (
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.removed_spans)],
            row.kept_bytes,
        )
        for row in df.collect()
    }


@pytest.mark.parametrize("depth", [1, 5, 13, 40])
def test_suffixes_are_stably_sorted_up_to_depth(depth):
    data = bytes(random.Random(depth).choices(b"\x00a\xff", [1, 12, 1], k=900))
    starts = np.arange(len(data) - depth + 1)
    suffix_array, is_group_start = sort_suffixes(data + bytes(8), starts, depth)
    assert suffix_array.tolist() == sorted(
        starts, key=lambda start: data[start : start + depth]
    )
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    "size, shard_passages", [(100, 16_384), (100, 12), (9, 40), (1, 2000)]
)
def test_deduplication_matches_brute_force(spark, many_tasks, size, shard_passages):
    rng = random.Random(size)
    texts = generate_overlapping_texts(rng, 50, 20) + [
        None,
        "",
        "x" * 99,
        "y" * 100,
        "y" * 101,
        "aé" * 400,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = remove_later_repeats(create_df(spark, rows), size, shard_passages)
    assert collect_results(result) == brute_force(rows, size)


def test_handles_long_text_and_large_duplicate_group(spark):
    rng = random.Random(1)
    passage = " ".join(words(rng, 40))
    long_text = " ".join(words(rng, 400_000))
    rows = [
        (0, f"{long_text} {passage} {long_text[5000:5300]}"),
        *((i, passage) for i in range(1, 400)),
    ]
    assert collect_results(
        remove_later_repeats(create_df(spark, rows), 100, 64)
    ) == brute_force(rows, 100)


def test_partial_utf8_character_is_dropped_from_text(spark):
    rows = [(1, "abcdé"), (2, "�xabcdèz")]
    second_doc = (
        remove_later_repeats(create_df(spark, rows), 5).filter("doc_id = 2").first()
    )
    assert second_doc.kept_bytes == "�x".encode() + b"\xa8z"
    assert second_doc.kept_text == "�xz"


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (2, "abcdef!"), (2, "?bcdef")]
    rows += [(None, "abcdef"), (3, None)]
    schema = "doc_id int, text string, row string, spans string, N_BYTES string, `a.b` string"
    result = remove_later_repeats(
        create_df(spark, [(*row, *"rsnd") for row in rows], schema), 4
    )
    assert result.columns[:6] == ["doc_id", "text", "row", "spans", "a.b", "n_bytes"]
    actual = [(row.doc_id, row.kept_text, row.spans) for row in result.collect()]
    expected = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "!"),
        (2, "?"),
        (None, "abcdef"),
        (3, None),
    ]
    assert sorted(actual, key=str) == sorted(((*row, "s") for row in expected), key=str)


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    filtered_df = remove_later_repeats(
        create_df(spark, [(1, "abab"), (2, "ab")]), 2
    ).filter("kept_text <> ''")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.select("doc_id", "kept_text").collect() == [(1, "ab")]


def test_empty_input_returns_no_rows(spark):
    assert remove_later_repeats(create_df(spark, [])).collect() == []
