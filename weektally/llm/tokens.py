"""Tokenizes a batch of texts into a flat sequence of bytes or words split on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from weektally.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    segment_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def uint64_windows(padded: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view of the uint64 at each byte offset. ``padded`` must end in 8 padding bytes."""
    return np.ndarray(len(padded) - 7, f"{byte_order}u8", padded, strides=(1,))


class ByteTokens:
    """Byte-level tokens for a batch. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        data, self.bounds = to_byte_buffer(texts)
        self.padded = data.tobytes() + bytes(8)

    def gram_hashes(self, start: int, count: int, length: int) -> np.ndarray:
        """Hash ``count`` consecutive n-grams of ``length`` tokens, beginning at ``start``."""
        windows = uint64_windows(self.padded)[start : start + count + length].copy()
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, length, 8):
            hashes += (
                windows[offset : offset + count]
                & _LOW_BYTE_MASKS[min(8, length - offset)]
            )
            hashes ^= hashes >> 32
            hashes *= _FIRST
        return hashes

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return [
            self.padded[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]


class WordTokens:
    """Word-level counterpart of ``ByteTokens``. Extracted spans join words with single spaces."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = to_byte_buffer(texts)
        data = np.insert(data, byte_offsets[1:], ord(" "))
        keep_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts, stops = boundaries[0::2], boundaries[1::2]
        self.bounds = np.searchsorted(
            starts, byte_offsets + np.arange(len(byte_offsets))
        )
        data[stops], keep_mask[stops] = ord(" "), True
        self._padded = data[keep_mask].tobytes() + bytes(8)
        self._places = sizes_to_offsets(stops - starts + 1)

    def words(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return binary_array(self._padded, self._places)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        windows = uint64_windows(self._padded)
        starts = self._places[:-1]
        lengths = np.diff(self._places)
        hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        word_idx, block_idx = segment_indices((lengths - 1) // 8)
        offsets = 8 * (block_idx + 1)
        tails = (
            windows[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tails) + offsets.astype(np.uint64) * _GOLDEN)
        )
        return mix64(hashes)

    def gram_hashes(self, start: int, count: int, length: int) -> np.ndarray:
        hashes = np.zeros(count, np.uint64)
        for offset in range(start, start + length):
            hashes += self.hashes[offset : offset + count]
            hashes ^= hashes >> 32
            hashes *= _FIRST
        return hashes

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Extract the given word spans as bytes. Spans must not be empty."""
        byte_ranges = zip(self._places[starts].tolist(), self._places[stops].tolist())
        return [self._padded[start : stop - 1] for start, stop in byte_ranges]


Tokens = ByteTokens | WordTokens
