"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is parsed greedily, left to right, into the longest phrases found in a language's
reference text. Phrases per byte, multiplied by the log of the reference length, estimates the
text's cross-entropy under that language. The language with the lowest cross-entropy is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektally.llm.arrays import (
    to_byte_buffer,
    segment_indices,
    release_memory_after,
    text_chunk_slices,
)
from weektally.llm.columns import with_fields

UNDETERMINED = "und"

SNIPPET_CHARS = 128

# Texts are split into lanes of this size for vectorized parsing. Each lane starts a new phrase.
_LANE_BYTES = 256
_LANES_PER_BATCH = 8192

# Pads the last lane of a text; this byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a reference. ``edges`` has rows (state, byte, next)."""

    edges: np.ndarray
    n_bytes: int

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        transitions = [{}]
        suffix_link = [-1]
        max_len = [0]
        last = 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_len.append(max_len[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][byte]
            if max_len[target] > max_len[state] + 1:
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_len.append(max_len[state] + 1)
                suffix_link[target] = suffix_link[last] = clone = len(transitions) - 1
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ]
        return cls(np.array(edges, np.int32), len(reference))

    def parser(self) -> "PhraseCounter":
        return PhraseCounter(self.edges)


class PhraseCounter:
    """Dense transition table for a suffix automaton. A missing transition starts a new phrase."""

    def __init__(self, edges: np.ndarray):
        state, byte, target = edges.T
        alphabet = np.unique(byte)
        unknown_col = len(alphabet)
        pad_col = len(alphabet) + 1
        width = len(alphabet) + 2
        self._column = np.full(256, unknown_col, np.uint8)
        self._column[alphabet], self._column[_PAD_BYTE] = (
            np.arange(unknown_col),
            pad_col,
        )
        # Each entry is the next state's row offset, negated when a new phrase starts. The last
        # state has no edges: it is used at the start of a lane and after an out-of-alphabet byte.
        n_states = int(target.max()) + 2
        self._start = (n_states - 1) * width
        default_row = np.full(width, -self._start, np.int32)
        default_row[self._column[byte[state == 0]]] = -target[state == 0] * width
        default_row[pad_col] = self._start
        self._table = np.tile(default_row, n_states)
        self._table[state * width + self._column[byte]] = target * width

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of ``lanes``."""
        state = np.full(lanes.shape[1], self._start, np.int32)
        count = np.zeros_like(state)
        for byte_row in lanes:
            state = self._table.take(np.abs(state) + self._column.take(byte_row))
            count += state < 0
        return count


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls, documents: DataFrame, max_snippets: int = 256, max_languages: int = 256
    ):
        """Fit on ``documents (doc_id, text, lang)``, skipping rows with no label or no letters.

        Each language's reference consists of up to ``max_snippets`` snippets of ``SNIPPET_CHARS``
        characters, sampled deterministically by hash. At the default, a task needs about 8 MB per
        language. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
        """
        labelled = documents.filter(F.col("lang").isNotNull())
        counts = dict(
            labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(counts) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")
        if not counts:
            return cls({})
        # Downsample during the scan to about twice the rows needed, regardless of input size.
        n_rows = F.map_from_arrays(F.lit([*counts]), F.lit([*counts.values()]))[
            F.col("lang")
        ]
        candidates = labelled.filter(
            F.pmod(F.xxhash64("text", "doc_id"), n_rows) < 2 * max_snippets
        )
        texts = _sample(
            candidates.withColumn("text", F.make_valid_utf8("text")), max_snippets
        )
        snippet_array = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{SNIPPET_CHARS}}}"), 0
        )
        snippets = texts.withColumn("text", F.explode(snippet_array))
        reference = F.array_join(F.sort_array(F.collect_set("text")), " ")
        sample = (
            _sample(snippets, max_snippets).groupBy("lang").agg(reference).collect()
        )
        references = {
            lang: _normalize_texts(pa.array([text]))[0] for lang, text in sorted(sample)
        }
        return cls(
            {
                lang: SuffixAutomaton.of(data.tobytes())
                for lang, data in references.items()
            }
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict the language of each row's full ``text``, adding or overwriting these columns.

        - ``lang_pred``: the predicted language, with ties broken alphabetically;
        - ``bits_per_byte``: the cross-entropy under that language, which is high for gibberish;
        - ``score``: that language's likelihood normalized over all languages, from 0 to 1.

        Texts that are null or have no letters get ``und``, score 0 and null entropy, as do all
        texts if the model is empty. Rows are scored independently, with no deduplication or
        shuffle.
        """
        labels = pa.array([*self.automata, UNDETERMINED])
        bits_per_phrase = np.log2(
            [1 + automaton.n_bytes for automaton in self.automata.values()]
        )

        def predict_batch(texts: pa.Array, parsers: list[PhraseCounter]) -> pa.Array:
            data, offsets = _normalize_texts(texts)
            sizes = np.diff(offsets)
            bits = _count_phrases(data, offsets, parsers) * bits_per_phrase[:, None]
            bits = np.vstack((bits, np.where((sizes > 0) & bool(parsers), np.inf, -1)))
            best = bits.argmin(axis=0)
            min_bits = bits.min(axis=0)
            is_unknown = best == len(parsers)
            # Phrases are highly correlated, so scale the margin to avoid overconfident scores.
            score = 1 / np.exp2((min_bits - bits) / bits_per_phrase.max(initial=1)).sum(
                axis=0
            )
            entropy = pa.array(min_bits / np.maximum(sizes, 1), mask=is_unknown)
            fields = [labels.take(best), np.where(is_unknown, 0, score), entropy]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "bits_per_byte"]
            )

        @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parsers = [automaton.parser() for automaton in self.automata.values()]
            for texts in release_memory_after(batches):
                for chunk in text_chunk_slices(texts):
                    yield predict_batch(texts[chunk], parsers)

        return with_fields(
            documents, predict(F.when(_has_letter(), F.make_valid_utf8("text")))
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose text contains a letter and scores at least ``min_score``.

        Rows are returned unchanged. If the model is empty, only the letter check applies.
        """
        if not self.automata:
            return documents.filter(_has_letter())
        candidates = documents.filter(_has_letter()).select(
            F.struct("*").alias("whole"), "text"
        )
        return (
            self.identify(candidates)
            .filter(F.col("score") >= min_score)
            .select("whole.*")
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample(texts: DataFrame, max_per_language: int) -> DataFrame:
    window = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"))
    ranked = texts.filter(_has_letter()).withColumn("draw", F.row_number().over(window))
    return ranked.filter(F.col("draw") <= max_per_language).select(
        "doc_id", "text", "lang"
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing runs of non-letter ASCII to one space."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    after_letter = np.append(False, is_letter)
    after_letter[offsets] = False
    drop_mask = ~(is_letter | after_letter[:-1])
    normalized = np.where(is_letter, data, ord(" "))[~drop_mask]
    return normalized, offsets - np.flatnonzero(drop_mask).searchsorted(offsets)


def _count_phrases(
    data: np.ndarray, offsets: np.ndarray, parsers: list[PhraseCounter]
) -> np.ndarray:
    """Return phrase counts with one row per language and one column per text."""
    text_ids, lane_idx = segment_indices(-(-np.diff(offsets) // _LANE_BYTES))
    starts = offsets[text_ids] + lane_idx * _LANE_BYTES
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _LANE_BYTES)), _LANE_BYTES
    )
    counts = np.zeros((len(parsers), len(offsets) - 1))
    for i in range(0, len(starts), _LANES_PER_BATCH):
        text_id, start = (
            values[i : i + _LANES_PER_BATCH] for values in (text_ids, starts)
        )
        lanes = windows[start]
        lanes[np.arange(_LANE_BYTES) >= (offsets[text_id + 1] - start)[:, None]] = (
            _PAD_BYTE
        )
        lanes = np.ascontiguousarray(lanes.T)
        for lang_counts, parser in zip(counts, parsers):
            lang_counts += np.bincount(text_id, parser.phrases(lanes), len(lang_counts))
    return counts
