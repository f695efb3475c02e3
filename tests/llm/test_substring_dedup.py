import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    generate_overlapping_texts,
    find_true_spans,
    words,
)
from weektally.llm.arrays import sizes_to_offsets
from weektally.llm.fm_index import FMIndex, WaveletTree
from weektally.llm.substring_dedup import remove_repeated_passages
from weektally.llm.tokens import WORD_PATTERN


def brute_force(rows: list[tuple], size: int) -> dict:
    tokens_by_doc = {
        doc_id: re.findall(WORD_PATTERN, text or "") for doc_id, text in rows
    }
    ngrams_by_doc = {
        i: list(zip(*(tokens[k:] for k in range(size))))
        for i, tokens in tokens_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    results = {}
    for doc_id, tokens in tokens_by_doc.items():
        removed = [False] * len(tokens)
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                removed[start : start + size] = [True] * size
        kept_text = " ".join(
            token for token, is_removed in zip(tokens, removed) if not is_removed
        )
        results[doc_id] = (
            len(tokens),
            sum(removed),
            find_true_spans(removed),
            kept_text,
        )
    return results


def collect_results(df) -> dict:
    return {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            [*map(tuple, row.removed_spans)],
            row.kept_text,
        )
        for row in df.collect()
    }


def test_wavelet_tree_has_exact_ranks_and_is_smaller_than_fixed_width_encoding():
    rng = np.random.default_rng(0)
    _, symbols = np.unique(rng.zipf(1.5, 5000), return_inverse=True)
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    ends = rng.integers(0, 5001, (2, 300))
    expected = [
        [(symbols[:end] == symbol).sum() for symbol, end in zip(query_symbols, row)]
        for row in ends
    ]
    assert tree.rank(query_symbols, ends).tolist() == expected
    assert 8 * tree.bits.nbytes < 0.7 * len(symbols) * np.log2(symbols.max())


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_matching_statistics_returns_longest_match_lengths(min_count):
    rng = random.Random(min_count)
    indexed_texts = [
        "".join(rng.choices("123", [5, 2, 1], k=rng.randint(1, 30))) for _ in range(25)
    ]
    query_texts = indexed_texts[:10] + [
        "".join(rng.choices("123", k=size)) for size in (0, 1, 40, 40)
    ]
    frequencies = rng.choices([1, 2], [4, 1], k=len(indexed_texts))
    counts = Counter()
    for text, frequency in zip(indexed_texts, frequencies):
        counts.update(
            [text[a:b] for b in range(len(text) + 1) for a in range(b)] * frequency
        )

    def to_arrays(texts):
        return np.array([*map(int, "".join(texts))]), sizes_to_offsets(
            [*map(len, texts)]
        )

    index = FMIndex(*to_arrays(indexed_texts), np.array(frequencies))
    assert index.matching_statistics(*to_arrays(query_texts), min_count).tolist() == [
        sum(
            counts[text[start : stop + 1]] >= min_count
            for stop in range(start, len(text))
        )
        for text in query_texts
        for start in range(len(text))
    ]


@pytest.mark.parametrize(
    "size, shard_passages", [(35, 16_384), (35, 10), (4, 30), (1, 500)]
)
def test_deduplication_matches_brute_force(spark, many_tasks, size, shard_passages):
    edge_cases = [
        None,
        "",
        " \n\x0b",
        "no\xa0break\x1c here",
        "so " * 35,
        "la " * 36,
        "A b a B " * 60,
    ]
    rows = list(
        enumerate(generate_overlapping_texts(random.Random(size), 50, 35) + edge_cases)
    )
    result = remove_repeated_passages(create_df(spark, rows), size, shard_passages)
    assert collect_results(result) == brute_force(rows, size)


def test_handles_long_text_and_large_duplicate_group(spark):
    rng = random.Random(1)
    passage = " ".join(words(rng, 50))
    long_text = " ".join(words(rng, 100_000))
    rows = [(0, f"{long_text} {'w' * 70_000} {passage} {long_text[9000:9900]}")]
    rows += [(i, f"{i} {passage} {i}") for i in range(1, 300)]
    assert collect_results(
        remove_repeated_passages(create_df(spark, rows), 35, 64)
    ) == brute_force(rows, 35)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "d e f g"),
        (2, "e f g h"),
        (None, "d  e f"),
    ]
    schema = "doc_id bigint, text string, pieces string, kept_text string"
    result = remove_repeated_passages(
        create_df(spark, [(*row, "p", "k") for row in rows], schema), 3
    )
    actual = [(row.doc_id, row.kept_text, row.pieces) for row in result.collect()]
    expected = [(1, ""), (1, ""), (2, "d"), (2, "h"), (None, "d e f")]
    assert sorted(actual, key=str) == sorted(((*row, "p") for row in expected), key=str)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
