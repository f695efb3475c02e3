"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The sentence kernel sums the subsequence kernel over all word pairs, so toxic words still match
with gaps or inserted characters. It is approximated using a few hundred landmark words (the
Nystroem method), which reduces a sentence's margin to a sum of per-word scores.
A document's score is the maximum of its sentence scores.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektally.llm.arrays import (
    segment_indices,
    split_batches,
    list_sizes,
    text_chunk_slices,
)
from weektally.llm.columns import with_fields
from weektally.llm.sentences import Sentences
from weektally.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from weektally.session import staging

# Sigmoid slope: margins of 1 and -1 map to scores of 0.95 and 0.05.
_STEEPNESS = 3.0

_SENTENCES_PER_DOCUMENT = 2
_VOTES_PER_DOCUMENT = 3
_WORDS_PER_BATCH = 256
_WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    kernel: SubsequenceKernel
    landmarks: list[bytes]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 3000,
        n_landmarks: int = 512,
        rounds: int = 2,
        cost: float = 1.0,
        kernel: SubsequenceKernel = SubsequenceKernel(),
        augment_fraction: float = 0.5,
    ) -> "ToxicityModel":
        """Train on ``documents (doc_id, text)`` and binary (0 or 1) ``labels (doc_id, toxic)``.

        Up to ``rows_per_class`` texts per class are sampled by hash. A text may be one labelled
        sentence or a whole document. All sentences of a clean text are treated as clean; in a toxic
        text, the sentences the current model scores highest are treated as toxic. Each of the
        ``rounds`` trains on these positives and on the hard negatives mined so far. Half of the
        landmarks are the most discriminative words, and the rest are the highest-scoring words
        from the hard negatives.

        For robustness to obfuscated spellings, ``augment_fraction`` of the toxic sentences are
        duplicated with a random letter inserted into the toxic word (virtual examples).

        Null labels and texts are skipped, texts are deduplicated, and conflicting labels resolve to
        toxic. If no two toxic texts share a word, the model classifies everything as clean.
        """
        model = cls(kernel, [], np.zeros(0), -1.0)
        with staging(documents.sparkSession) as stage:
            sample = stage(_sample(documents, labels, rows_per_class))
            if not (
                seed_words := _select_discriminative_words(sample, n_landmarks // 2)
            ):
                return model
            model = cls(
                kernel, list(seed_words), 2 * np.array(list(seed_words.values())), -1.0
            )
            clean = pa.array([], pa.list_(pa.binary()))
            for _ in range(rounds):
                toxic, hard_negatives = model._worst_sentences(sample)
                toxic = pa.concat_arrays(
                    [toxic, model._disguised(toxic, augment_fraction)]
                )
                clean = pa.concat_arrays([clean, hard_negatives])
                new_landmarks = model._most_alike(clean, n_landmarks // 2 // rounds)
                model = cls.of_sentences(
                    toxic, clean, model.landmarks + new_landmarks, cost, kernel
                )
        return model

    @classmethod
    def of_sentences(
        cls,
        toxic: pa.Array,
        clean: pa.Array,
        landmark_words: list[bytes],
        cost: float,
        kernel: SubsequenceKernel,
    ) -> "ToxicityModel":
        """Fit an SVM on arrays of toxic and clean sentences, each sentence a list of words."""
        landmarks = Landmarks(kernel, landmark_words)
        sentences = pa.concat_arrays([toxic, clean])
        whitening = landmarks.whitening()
        features = np.empty((len(sentences), whitening.shape[1]))
        for start in range(0, len(sentences), 128):
            batch = sentences[start : start + 128]
            encoded = pc.dictionary_encode(batch.flatten())
            bag_of_words = np.zeros((len(batch), len(encoded.dictionary)))
            bag_of_words[
                segment_indices(list_sizes(batch))[0], encoded.indices.to_numpy()
            ] = 1
            similarities = bag_of_words @ landmarks.similarities(encoded.dictionary)
            features[start : start + len(batch)] = similarities @ whitening
        weights, bias = fit_svm(features, np.arange(len(sentences)) < len(toxic), cost)
        return cls(kernel, landmark_words, whitening @ weights, bias)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the toxicity of each row's full ``text`` from 0 to 1.

        Text that is null or has no words gets the low score of an empty sentence. Rows are scored
        independently, including duplicates, without a shuffle.
        """

        @F.arrow_udf("double")
        def compute_max_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _WordScorer(self)
            for texts in batches:
                for chunk in text_chunk_slices(texts):
                    sentences = Sentences(texts[chunk])
                    max_scores = np.zeros(chunk.stop - chunk.start)
                    np.maximum.at(
                        max_scores, sentences.text, scorer.of_sentences(sentences)
                    )
                    yield pa.array(max_scores + self.bias)

        margin = compute_max_margin(F.make_valid_utf8("text"))
        score = 1 / (1 + F.exp(-_STEEPNESS * margin))
        return with_fields(documents, F.struct(score.alias("score")))

    def _worst_sentences(self, sample: DataFrame) -> tuple[pa.Array, pa.Array]:
        """Return the highest-margin sentences of each text as (toxic, clean) arrays."""

        def select_top_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = _WordScorer(self)
            for batch in split_batches(batches):
                sentences = Sentences(batch["text"])
                margins = scorer.of_sentences(sentences) + self.bias
                order = np.lexsort((-margins, sentences.text))
                text_idx, rank = segment_indices(np.bincount(sentences.text))
                is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
                # Skip low-margin sentences in toxic texts, since they would add label noise.
                above_threshold = margins[order] > np.where(rank == 0, self.bias / 2, 0)
                selected = (rank < _SENTENCES_PER_DOCUMENT) & (
                    above_threshold | ~is_toxic
                )
                words = sentences.spelled(order[selected])
                yield pa.record_batch({"toxic": is_toxic[selected], "words": words})

        top_sentences = sample.mapInArrow(
            select_top_sentences, "toxic boolean, words array<binary>"
        ).toArrow()
        rows = sorted(
            zip(top_sentences["words"].to_pylist(), top_sentences["toxic"].to_pylist())
        )
        return tuple(
            pa.array(
                [words for words, is_toxic in rows if is_toxic == label],
                pa.list_(pa.binary()),
            )
            for label in (True, False)
        )

    def _disguised(self, sentences: pa.Array, fraction: float) -> pa.Array:
        """Return augmented sentences with a random letter inserted into the top-scoring word.

        Samples ``fraction`` of the sentences in which that word alone gives a positive margin.
        """
        encoded = pc.dictionary_encode(sentences.flatten())
        rng = random.Random(0)
        augmented = []
        word_scores = _WordScorer(self).of_words(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        scores_by_sentence = np.split(word_scores, np.cumsum(list_sizes(sentences)))
        for words, scores in zip(sentences.to_pylist(), scores_by_sentence):
            if scores.max() + self.bias > 0 and rng.random() < fraction:
                toxic_word = words.pop(scores.argmax())
                position = rng.randint(1, len(toxic_word))
                letter = rng.choice(ascii_lowercase).encode()
                augmented.append(
                    [*words, toxic_word[:position] + letter + toxic_word[position:]]
                )
        return pa.array(augmented, sentences.type)

    def _most_alike(self, sentences: pa.Array, count: int) -> list[bytes]:
        """Return the ``count`` highest-scoring words in ``sentences`` that are not landmarks."""
        words = sorted(
            set(sentences.flatten().unique().to_pylist()) - set(self.landmarks)
        )
        scores = _WordScorer(self).of_words(pa.array(words, pa.binary()))
        return [words[i] for i in np.argsort(-scores, kind="stable")[:count]]


class _WordScorer:
    """Computes each word's contribution to the margin, caching the scores within a task."""

    def __init__(self, model: ToxicityModel):
        self._landmarks = model.landmarks and Landmarks(model.kernel, model.landmarks)
        self._weights, self._known = model.weights, {}

    def of_words(self, words: pa.Array) -> np.ndarray:
        if not self._landmarks:
            return np.zeros(len(words))
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        cache_keys = words.to_numpy(zero_copy_only=False)
        scores = np.fromiter(
            map(self._known.get, cache_keys, repeat(np.nan)), float, len(words)
        )
        uncached = np.flatnonzero(np.isnan(scores))
        uncached = uncached[
            np.argsort(pc.binary_length(words).to_numpy()[uncached], kind="stable")
        ]
        for start in range(0, len(uncached), _WORDS_PER_BATCH):
            word_idx = uncached[start : start + _WORDS_PER_BATCH]
            scores[word_idx] = self._landmarks.weighted(
                words.take(word_idx), self._weights
            )
        self._known.update(zip(cache_keys[uncached], scores[uncached].tolist()))
        return scores

    def of_sentences(self, sentences: Sentences) -> np.ndarray:
        return sentences.sums(self.of_words(sentences.vocabulary))


def _sample(documents: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Return a hash-based stratified sample with columns ``text, toxic, draw``.

    The sampled ids, at most ``2 * rows_per_class``, are broadcast for the join.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    toxic, clean = (
        doc_labels.filter(predicate).orderBy(F.xxhash64("doc_id")).limit(rows_per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .filter(F.col("text").isNotNull())
        .groupBy(F.make_valid_utf8("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )


def _select_discriminative_words(sample: DataFrame, count: int) -> dict[bytes, float]:
    """Map the most discriminative words to the smoothed toxic rate of the texts containing them.

    Each toxic text votes only for its few top-ranked words. This avoids selecting words that merely
    co-occur with a toxic word, even if they are rare elsewhere.
    """

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences = Sentences(batch["text"])
            text_idx = np.repeat(sentences.text, np.diff(sentences.bounds))
            keys = pc.unique(text_idx << 32 | sentences.words).to_numpy()
            words = sentences.vocabulary.take(keys & 0xFFFFFFFF)
            yield batch.select(["draw", "toxic"]).take(keys >> 32).append_column(
                "word", words
            )

    doc_words = sample.mapInArrow(
        extract_distinct_words, "draw bigint, toxic boolean, word binary"
    )
    word_window = Window.partitionBy("word")
    n_toxic = F.count_if("toxic").over(word_window)
    rank_window = Window.partitionBy("draw").orderBy(F.desc("share"), "word")
    top_words = (
        doc_words.withColumns(
            {
                "n_toxic": n_toxic,
                "share": n_toxic / (F.count("*").over(word_window) + 3),
            }
        )
        .filter("toxic AND n_toxic > 1")
        .withColumns(
            {
                "vote": F.row_number().over(rank_window),
                "best": F.max("share").over(rank_window),
            }
        )
        .filter(
            (F.col("vote") <= _VOTES_PER_DOCUMENT)
            & (F.col("share") >= 0.8 * F.col("best"))
        )
        .groupBy("word", "share")
        .count()
        .orderBy(F.desc("count"), F.desc("share"), "word")
        .limit(count)
    )
    return {bytes(row["word"]): row["share"] for row in top_words.collect()}
