"""Executor-side MinHash: signatures, collision counting and exact Jaccard verification."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weektally.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    segment_indices,
    split_batches,
    list_array,
    list_sizes,
    chunk_slices,
)
from weektally.llm.tokens import WordTokens, mix64

# A posting key packs a coordinate's hash value with its index, which takes this many low bits.
COORDINATE_BITS = 9

# Shingles are hashed into this many buckets, with one parity bit each. The Hamming distance between
# two parity bitmaps never exceeds the size of the sets' symmetric difference, which gives a
# guaranteed upper bound on similarity.
_PARITY_BITS = 2048

_SHINGLES_PER_BATCH = 512
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a configurable similarity threshold and false negative rate.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A pair exactly at the threshold is missed with
    probability below ``miss_rate``; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        if not 0 < self.coordinates <= 1 << COORDINATE_BITS or not self.min_collisions:
            raise ValueError(
                f"{self.coordinates} coordinates cannot keep this miss rate."
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot exclude pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision cutoff that keeps false negatives within ``miss_rate``."""
        n = self.coordinates
        p = self.threshold
        miss_prob = 0.0
        for k in range(n):
            miss_prob += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if miss_prob > self.miss_rate:
                return k
        return n

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle set's size, digest, posting keys and parity bitmap."""
        indices = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = (mix64(indices + 1) | 1)[:, None]
        for batch in split_batches(batches):
            min_hashes = np.full(
                (len(batch), self.coordinates), np.iinfo(np.uint64).max
            )
            sizes, digests, parities = [], [], []
            for row, shingles in zip(min_hashes, self._shingle_hashes(batch["text"])):
                for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                    permuted = (
                        multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
                    )
                    np.minimum(row, permuted.min(axis=1), out=row)
                sizes.append(len(shingles))
                digests.append(hashlib.sha256(shingles).digest()[:16])
                buckets = np.bincount(
                    shingles.view(np.int64) % _PARITY_BITS, None, _PARITY_BITS
                )
                parities.append(np.packbits(buckets & 1).tobytes())
            keys = (min_hashes << COORDINATE_BITS | indices).view(np.int64).ravel()
            signatures = list_array(keys, np.arange(len(batch) + 1) * self.coordinates)
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes, pa.int64()))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("signature", signatures)
                .append_column("parity", pa.array(parities, pa.binary()))
            )

    def colliding_pairs(
        self, tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs from the ``probes`` and ``members`` of each posting list tile.

        A candidate needs at least ``min_collisions`` collisions. Pairs in the same component are
        skipped, as are pairs that fail the size or parity filter. A pair that shares several
        posting lists is emitted only for the list with the lowest coordinate.
        """
        for batch in tiles:
            probes, members = (
                _TileEntries(batch[side], self) for side in ("probes", "members")
            )
            tile, _ = segment_indices(probes.per_tile)
            first_member = sizes_to_offsets(members.per_tile)[tile]
            coordinate = batch["key"].to_numpy()[tile] & ((1 << COORDINATE_BITS) - 1)
            main_root = batch["main_root"].to_numpy()[tile]
            for chunk in chunk_slices(members.per_tile[tile], _PAIRS_PER_BATCH):
                probe, member_offset = segment_indices(members.per_tile[tile[chunk]])
                probe += chunk.start
                member = first_member[probe] + member_offset
                root = members.root[member]
                mask = (root == main_root[probe]) | (root < probes.root[probe])
                probe, member = probe[mask], member[mask]
                a = probes.n_shingles[probe]
                b = members.n_shingles[member]
                parity_diff = np.bitwise_count(
                    probes.parity[probe] ^ members.parity[member]
                )
                min_sym_diff = np.maximum(
                    abs(a - b), parity_diff.sum(axis=1, dtype=np.int64)
                )
                mask = self.reaches(a + b - min_sym_diff, a + b + min_sym_diff)
                probe, member = probe[mask], member[mask]
                collisions = probes.sketch[probe] == members.sketch[member]
                shared_lists = (
                    collisions & probes.posted[probe] & members.posted[member]
                )
                is_candidate = shared_lists.argmax(axis=1) == coordinate[probe]
                is_candidate &= (
                    np.count_nonzero(collisions, axis=1) >= self.min_collisions
                )
                if is_candidate.any():
                    ids = (
                        probes.doc_id[probe[is_candidate]],
                        members.doc_id[member[is_candidate]],
                    )
                    yield pa.record_batch(list(ids), ["one", "other"])

    def confirm(self, pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``one, other`` pairs whose exact Jaccard similarity meets the threshold."""

        @lru_cache(maxsize=8)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
            )

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            a = get_shingles(left.as_py())
            b = get_shingles(right.as_py())
            n_common = len(a & b)
            return self.reaches(n_common, len(a) + len(b) - n_common)

        for batch in pairs:
            texts = (
                batch[name].cast(pa.large_binary())
                for name in ("one_text", "other_text")
            )
            yield batch.select(["one", "other"]).filter(
                pa.array(map(is_similar, *texts), pa.bool_())
            )

    def reaches(self, intersection, union):
        """Return whether ``intersection / union`` meets the threshold, for ints or int arrays."""
        return intersection * self.ratio.denominator >= union * self.ratio.numerator

    def _shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        tokens = WordTokens(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = tokens.gram_hashes(
            0, max(0, int(tokens.bounds[-1]) - width + 1), width
        )
        for start, stop in zip(tokens.bounds.tolist(), tokens.bounds[1:].tolist()):
            if stop - start < width:
                yield tokens.gram_hashes(start, min(1, stop - start), stop - start)
            else:
                doc_hashes = np.sort(hashes[start : stop - width + 1])
                yield doc_hashes[np.append(True, doc_hashes[1:] != doc_hashes[:-1])]


class _TileEntries:
    """The probes or members of a batch of tiles, flattened to arrays with one row per entry."""

    def __init__(self, entry_lists: pa.Array, minhash: MinHash):
        entries = entry_lists.flatten()
        self.per_tile = list_sizes(entry_lists)
        self.doc_id, self.root, self.n_shingles = (
            entries.field(name).to_numpy() for name in ("doc_id", "root", "n_shingles")
        )
        self.sketch = (
            entries.field("sketch")
            .flatten()
            .to_numpy()
            .reshape(-1, minhash.coordinates)
        )
        parities = to_byte_buffer(entries.field("parity"))[0]
        self.parity = parities.view(np.uint64).reshape(-1, _PARITY_BITS // 64)
        self.posted = np.zeros(self.sketch.shape, bool)
        posted = entries.field("posted")
        self.posted[
            segment_indices(list_sizes(posted))[0], posted.flatten().to_numpy()
        ] = True
