"""Splits a batch of texts into sentences of normalized words, reversing common obfuscations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weektally.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    segment_indices,
    list_array,
    concat_ranges,
)

# Words and sentences over these limits are split rather than truncated.
WORD_BYTES = 32
SENTENCE_WORDS = 24


class Sentences:
    """Sentences stored as sets of lowercase words, with non-letter ASCII characters removed.

    Consecutive single letters are merged into one word. Sentence ``i`` belongs to text ``text[i]``
    and contains the words ``vocabulary[words[bounds[i]:bounds[i + 1]]]``. No sentence is empty.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_byte_buffer(pc.utf8_lower(texts))
        data = np.insert(data, text_offsets[1:], ord("\n"))
        is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
        separators = np.flatnonzero(data <= ord(" "))
        ends_sentence = (data[separators] == ord("\n")) | np.isin(
            data[separators - 1], list(b".!?")
        )
        text_idx = (text_offsets + np.arange(len(text_offsets))).searchsorted(
            separators[ends_sentence], "right"
        ) - 1

        stops = np.cumsum(is_letter, dtype=np.int32)[separators]
        sentence_idx = np.cumsum(ends_sentence) - ends_sentence
        non_empty = np.diff(stops, prepend=0) > 0
        stops = stops[non_empty]
        sentence_idx = sentence_idx[non_empty]
        is_single_letter = np.diff(stops, prepend=0) == 1
        merge_with_next = (
            is_single_letter
            & np.roll(is_single_letter, -1)
            & (np.diff(sentence_idx, append=-1) == 0)
        )
        stops = stops[~merge_with_next]
        sentence_idx = sentence_idx[~merge_with_next]

        lengths = np.diff(stops, prepend=0)
        word_idx, chunk_idx = segment_indices(-(-lengths // WORD_BYTES))
        word_offsets = np.append(
            (stops - lengths)[word_idx] + chunk_idx * WORD_BYTES, lengths.sum()
        )
        encoded = pc.dictionary_encode(binary_array(data[is_letter], word_offsets))
        starts_sentence = (
            segment_indices(np.bincount(sentence_idx[word_idx]))[1] % SENTENCE_WORDS
            == 0
        )
        keys = np.sort(
            (np.cumsum(starts_sentence) - 1) << 32 | encoded.indices.to_numpy()
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]

        self.vocabulary = encoded.dictionary.cast(pa.binary())
        self.words = keys & 0xFFFFFFFF
        self.bounds = sizes_to_offsets(np.bincount(keys >> 32))
        self.text = text_idx[sentence_idx[word_idx[starts_sentence]]]

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary word, over each sentence."""
        return np.add.reduceat(word_values[self.words], self.bounds[:-1])

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the word lists of the sentences at ``indices``."""
        sizes = np.diff(self.bounds)[indices]
        word_ids = self.words[concat_ranges(self.bounds[indices], sizes)]
        return list_array(self.vocabulary.take(word_ids), sizes_to_offsets(sizes))
