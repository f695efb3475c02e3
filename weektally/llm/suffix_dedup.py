"""Deduplicates byte substrings using a suffix array sorted only up to the minimum match length."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektally.llm.columns import unpack
from weektally.llm.passages import SHARD_PASSAGES, WindowRemover, total_span_length
from weektally.llm.tokens import ByteTokens, uint64_windows


def remove_later_repeats(
    documents: DataFrame, min_bytes: int = 100, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset in ``text``. Substrings may overlap, never
    span documents, and are matched against the original input. Every row is returned with these
    columns added or replaced:

    - ``n_bytes`` and ``n_removed``: the input and removed byte counts;
    - ``removed_spans``: the maximal removed ranges, as zero-based byte offsets;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining text, without partial UTF-8 characters at span boundaries.

    Null text is treated as empty and yields a null ``kept_text``. Texts are never truncated. Rows
    with the same id and text count as one document and get the same result; different texts that
    share an id are ordered by hash. Rows with a null id keep all their bytes. Empty input yields
    empty output.
    """

    def has_earlier_match(
        tokens: ByteTokens, copy_counts: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        order, is_group_start = sort_suffixes(tokens.padded, starts, min_bytes)
        is_duplicate = np.empty(len(starts), bool)
        is_duplicate[order] = ~is_group_start
        return is_duplicate

    deduplicated = WindowRemover(
        ByteTokens, min_bytes, has_earlier_match, shard_passages
    ).apply(documents)
    pieces = F.col("pieces").cast("array<string>")
    valid_text = F.array_join(F.transform(pieces, _trim_partial_utf8), "")
    return unpack(
        deduplicated,
        n_bytes=F.col("n_tokens"),
        n_removed=total_span_length(F.col("spans")),
        removed_spans=F.col("spans"),
        kept_bytes=F.array_join(pieces, "").cast("binary"),
        kept_text=F.when(F.col("row.text").isNotNull(), valid_text),
    )


def sort_suffixes(
    padded: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes using MSD radix sort.

    Returns the sort order and a mask marking where each group of equal prefixes starts in it.
    Each pass splits unresolved groups by their next digit: as many bytes as fit in a 64-bit key
    alongside the group id. Singleton groups are skipped in later passes. The sort is stable, so
    each group begins with the member that appears first in ``starts``.
    """
    digits = uint64_windows(padded, ">")
    digit_bytes = (64 - len(starts).bit_length()) // 8
    order = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    unresolved = np.arange(len(starts))
    for offset in range(0, depth, digit_bytes):
        if not len(unresolved):
            break
        bits = 8 * min(digit_bytes, depth - offset)
        suffix_idx = order[unresolved]
        group_ids = np.cumsum(is_group_start[unresolved], dtype=np.uint64)
        keys = group_ids << bits | digits[starts[suffix_idx] + offset] >> (64 - bits)
        key_order = np.argsort(keys, kind="stable")
        keys = keys[key_order]
        is_new_key = np.append(True, keys[1:] != keys[:-1])
        order[unresolved], is_group_start[unresolved] = (
            suffix_idx[key_order],
            is_new_key,
        )
        unresolved = unresolved[~(is_new_key & np.append(is_new_key[1:], True))]
    return order, is_group_start


def _trim_partial_utf8(piece: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(piece), piece).otherwise(trimmed)
