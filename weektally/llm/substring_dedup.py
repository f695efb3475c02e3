"""Removes every occurrence of long repeated word sequences, using one FM-index per shard."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.llm.columns import unpack
from weektally.llm.fm_index import FMIndex
from weektally.llm.passages import SHARD_PASSAGES, WindowRemover, total_span_length
from weektally.llm.tokens import WordTokens


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 35, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    The first occurrence is also removed. Words are split on ASCII whitespace and matched exactly.
    Sequences may overlap, never span documents, and are matched against the original input. Every
    row of ``documents (doc_id, text)`` is returned with these columns added or replaced:

    - ``n_words`` and ``n_removed``: the input and removed word counts;
    - ``removed_spans``: the maximal removed ranges, as zero-based word offsets;
    - ``kept_text``: the remaining words joined by single spaces.

    Null or blank text has zero words and an empty ``kept_text``. Texts are never truncated.
    Duplicate rows count as separate occurrences. Rows with a null id keep all their words. Empty
    input yields empty output.
    """

    def is_duplicate(
        tokens: WordTokens, copy_counts: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        symbols = pc.dictionary_encode(tokens.words()).indices.to_numpy() + 1
        index = FMIndex(symbols, tokens.bounds, copy_counts)
        # The query passages are also indexed, so require two occurrences to exclude self-matches.
        return (
            index.matching_statistics(symbols, tokens.bounds, min_count=2)[starts]
            >= min_words
        )

    deduplicated = WindowRemover(
        WordTokens, min_words, is_duplicate, shard_passages
    ).apply(documents)
    return unpack(
        deduplicated,
        n_words=F.col("n_tokens"),
        n_removed=total_span_length(F.col("spans")),
        removed_spans=F.col("spans"),
        kept_text=F.array_join(F.col("pieces").cast("array<string>"), " "),
    )
