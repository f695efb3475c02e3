"""FM-index for a single shard. Searches are vectorized across all of the shard's queries.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from weektally.llm.arrays import sizes_to_offsets


class WaveletTree:
    """Wavelet tree for rank queries over a sequence with at least two distinct symbols.

    Nodes split by frequency rather than at the alphabet midpoint, so frequent symbols have short
    paths and the encoding is within two bits per symbol of the sequence's entropy.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = offsets = sizes_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        levels, n_nodes = [], 0
        while len(low):
            n_nodes += len(low)
            sizes = offsets[high] - offsets[low]
            split = np.searchsorted(offsets, offsets[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            is_right = symbols >= np.repeat(split, sizes)
            low = np.concatenate((low, split))
            high = np.concatenate((split, high))
            internal = high - low > 1
            children = (
                np.where(internal, n_nodes + np.cumsum(internal) - 1, 0)
                .reshape(2, -1)
                .T
            )
            levels.append((is_right, sizes, split, children))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )
            symbols = symbols[np.repeat(internal, offsets[high] - offsets[low])]
            low, high = low[internal], high[internal]
        bits, sizes, self._split, self._children = map(np.concatenate, zip(*levels))
        padding = np.zeros(64 - len(bits) % 64, bool)
        self.bits = np.packbits(np.append(bits, padding), bitorder="little").view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self.bits))
        self._origin = sizes_to_offsets(sizes)
        self._ones_before_node = self._ones(self._origin)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before each position in ``ends[:, j]``."""
        ranks = np.empty_like(ends)
        pending = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(pending):
            is_right = symbols >= self._split[node]
            ones = self._ones(self._origin[node] + ends) - self._ones_before_node[node]
            ends = np.where(is_right, ones, ends - ones)
            node = self._children[node, is_right.view(np.uint8)]
            if not (active := node > 0).all():
                ranks[:, pending[~active]] = ends.compress(~active, axis=1)
                pending = pending[active]
                symbols = symbols[active]
                node = node[active]
                ends = ends.compress(active, axis=1)
        return ranks

    def _ones(self, ends: np.ndarray) -> np.ndarray:
        word = ends >> 6
        mask = (np.uint64(1) << (ends & 63).view(np.uint64)) - 1
        return self._ones_before_word[word] + np.bitwise_count(self.bits[word] & mask)


class FMIndex:
    """FM-index over sequences ``symbols[offsets[i]:offsets[i + 1]]``, weighted by ``copies[i]``.

    Symbol ids are contiguous from 1; 0 is the sequence terminator. The suffix array is not stored.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        order, lcp = _suffix_array(text)
        self._tree = WaveletTree(text[order - 1])
        self._copies_before = sizes_to_offsets(
            np.repeat(copies, np.diff(offsets) + 1)[order]
        )
        self._common = np.concatenate(([-1], lcp, [-1]), dtype=np.int32)
        self._left = _previous_smaller(self._common)
        self._right = len(text) - _previous_smaller(self._common[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        A match must occur at least ``min_count`` times in the index. Each sequence is scanned
        right to left, extending the match by backward search. When an extension fails, the match
        is truncated on the right, which widens its suffix array interval.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        start, pos = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [len(self._common) - 1]], len(pos), axis=1)
        length = np.zeros(len(pos), np.int32)
        while (active := pos >= start).any():
            start = start[active]
            pos = pos[active]
            length = length[active]
            intervals = intervals.compress(active, axis=1)
            symbol = symbols[pos]
            extended = self._tree.smaller[symbol] + self._tree.rank(symbol, intervals)
            found = (
                self._copies_before[extended[1]] - self._copies_before[extended[0]]
                >= min_count
            )
            retry = ~found & (length > 0)
            intervals = np.where(found, extended, intervals)
            length = length + found
            intervals[:, retry], length[retry] = self._enclosing(*intervals[:, retry])
            match_lengths[pos] = length
            pos = pos - ~retry
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their common prefix lengths."""
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return (
            np.stack((self._left[boundary], self._right[boundary])),
            self._common[boundary],
        )


def _suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling."""
    is_end = text == 0
    rank = np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)
    ranks = []
    while True:
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
        order = np.argsort(keys)
        is_new_key = np.diff(keys[order], prepend=-1) > 0
        if is_new_key.all():
            break
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(is_new_key, dtype=np.int32)
    lcp = np.zeros(len(text) - 1, np.int32)
    while ranks:
        rank = ranks.pop()
        equal = rank[order[:-1] + lcp] == rank[order[1:] + lcp]
        lcp += equal * np.int32(1 << len(ranks))
    return order, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position.

    The first value must be smaller than every interior value.
    """
    left = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending.compress(values[left[pending]] >= values[pending])):
        left[pending] = left[left[pending]]
    return left
