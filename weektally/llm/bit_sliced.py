"""Exact top-k inner product search on a bit-sliced index.

The method is from Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A *bit-sliced*
number is an array whose first axis holds one bitmap per bit of its two's complement, least
significant first, so a single machine operation processes one bit position for 64 rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.llm.vectors import (
    IndexPart,
    top_k_per_query,
    build_index,
    search_index,
    filter_valid_vectors,
)

# Number of bitmap words processed per arithmetic step, across all dimensions and queries.
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class BitSlicedIndex:
    """Bit-sliced vector index.

    ``parts`` has one row per block of vectors and can be written and read like any table.
    """

    parts: DataFrame
    scale: float

    @classmethod
    def build(cls, vectors: DataFrame, scale: float = 256, block_rows: int = 8192):
        """Index ``vectors (vec_id, embedding)``, quantising each component to ``floor(scale * x)``.

        Rows with a null ID or vector, or with a null or non-finite component, are dropped. Rows are
        deduplicated, short vectors are zero-padded, and other columns are ignored.
        """

        def build_part(ids: np.ndarray, matrix: np.ndarray) -> IndexPart:
            return {"ids": ids, "slices": _to_bit_slices(matrix.T)}

        return cls(
            build_index(_quantise(vectors, scale), block_rows, build_part), scale
        )

    def top_k(self, queries: DataFrame, k: int, block_rows: int = 512) -> DataFrame:
        """Return each query's ``k`` largest inner products as ``query_id, rank, vec_id, score``.

        Queries are preprocessed like the indexed rows and never match their own ID. Ties go to the
        smaller ``vec_id``. If there are fewer than ``k`` candidates, all are returned, so the
        result may be empty. The search fails if a score could overflow 64 bits.
        """

        def search_part(
            part: IndexPart, query_ids: np.ndarray, weights: np.ndarray
        ) -> tuple:
            ids, slices = part["ids"], part["slices"]
            slices, weights = (
                slices[:, : weights.shape[1]],
                weights[:, : slices.shape[1]],
            )
            if (
                np.abs(weights.astype(float)).sum(axis=1).max() * 2.0 ** len(slices)
                >= 2.0**64
            ):
                raise OverflowError(
                    "Scores might exceed 64 bits; choose a smaller scale."
                )
            results = []
            batch_size = max(1, _WORDS_PER_BATCH // slices[0].size)
            for start in range(0, len(query_ids), batch_size):
                batch_ids = query_ids[start : start + batch_size]
                scores = _weighted_sum(slices, weights[start : start + batch_size])
                query_idx, row_idx = _top_k(
                    scores, _pack_bits(ids != batch_ids[:, None]), k
                )
                results.append(
                    (
                        batch_ids[query_idx],
                        ids[row_idx],
                        _decode_scores(scores, query_idx, row_idx),
                    )
                )
            return tuple(map(np.concatenate, zip(*results)))

        quantised_queries = _quantise(queries, self.scale)
        candidates = search_index(
            self.parts, quantised_queries, block_rows, search_part, "bigint"
        )
        return top_k_per_query(candidates, k, F.desc("score"))


def _quantise(vectors: DataFrame, scale: float) -> DataFrame:
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return filter_valid_vectors(vectors).withColumn("embedding", quantised)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), "<u8")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _bit_width(values: np.ndarray) -> int:
    """Return the number of bits needed to represent all ``values`` in two's complement."""
    return max(int(values.max()), ~int(values.min())).bit_length() + 1


def _to_bit_slices(values: np.ndarray) -> np.ndarray:
    return np.stack(
        [_pack_bits(values >> bit & 1) for bit in range(_bit_width(values))]
    )


def _add(a: np.ndarray, b: np.ndarray, subtract: bool = False) -> np.ndarray:
    """Compute bit-sliced ``a + b`` or ``a - b`` with a ripple-carry adder.

    The result has one more slice than the wider operand.
    """
    total = np.empty((max(len(a), len(b)) + 1, *a.shape[1:]), np.uint64)
    carry = np.zeros(a.shape[1:], np.uint64)
    if subtract:
        b, carry = ~b, ~carry
    for bit, out in enumerate(total):
        x = a[min(bit, len(a) - 1)]
        y = b[min(bit, len(b) - 1)]
        propagate = x ^ y
        np.bitwise_xor(propagate, carry, out=out)
        carry &= propagate
        carry |= x & y
    return total


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute bit-sliced scores by shift-and-add multiplication.

    ``slices`` has axes (bit, dimension, word) and the result has axes (bit, query, word).
    """
    padding = (1 << (weights.shape[1] - 1).bit_length()) - weights.shape[1]
    slices = np.pad(slices, ((0, 0), (0, padding), (0, 0)))[:, :, None, :]
    weights = np.pad(weights.T, ((0, padding), (0, 0)))[:, :, None]
    width, low_bits = _bit_width(weights), []
    high_bits = np.zeros((1, weights.shape[1], slices.shape[-1]), np.uint64)
    for bit in range(width):
        terms = slices & np.ascontiguousarray(-(weights >> bit & 1)).view(np.uint64)
        while half := terms.shape[1] // 2:
            terms = _add(terms[:, :half], terms[:, half:])
        total = _add(high_bits, terms[:, 0], subtract=bit == width - 1)
        low_bits.append(total[:1])
        high_bits = total[1:]
    return np.concatenate((*low_bits, high_bits))


def _top_k(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of the top ``k`` scores among the ``candidates`` bitmaps.

    Scans from the sign bit down. Candidates with the higher-scoring bit are all selected if they
    fit within ``k``; otherwise they become the only candidates. Those left at the end have equal
    scores and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    for higher in (~scores[-1], *scores[-2::-1]):
        proposed = selected | candidates & higher
        fits = np.bitwise_count(proposed).sum(axis=1, keepdims=True) <= k
        selected = np.where(fits, proposed, selected)
        candidates = candidates & np.where(fits, ~higher, higher)
    selected = _unpack_bits(selected)
    candidates = _unpack_bits(candidates)
    n_remaining = k - np.count_nonzero(selected, axis=1, keepdims=True)
    return np.nonzero(
        selected
        | candidates & (candidates.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )


def _decode_scores(
    scores: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    bits = scores[:, query_idx, row_idx >> 6].view(np.int64) >> (row_idx & 63) & 1
    values = -bits[-1]
    for bit in bits[-2::-1]:
        values = 2 * values + bit
    return values
