"""Queries that run the operators with production settings, given a session and a data directory."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.llm.bit_sliced import BitSlicedIndex
from weektally.llm.language import LanguageModel
from weektally.llm.mixing import Mix, Source, mix_sources
from weektally.llm.near_dedup import near_duplicate_groups
from weektally.llm.piece_model import PieceModel
from weektally.llm.projection_forest import ProjectionForest
from weektally.llm.sentence_pieces import tokenize
from weektally.llm.substring_dedup import remove_repeated_passages
from weektally.llm.suffix_dedup import remove_later_repeats
from weektally.llm.toxicity import ToxicityModel
from weektally.sources.tables import read_table


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(_read_texts(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    texts = _read_texts(spark, sf_dir)
    is_held_out = _fold_id(4) == 2
    model = ToxicityModel.fit(
        texts, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(texts).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, sf_dir, "documents")).usage()


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th vector, return the top five others by inner product, quantizing to 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return BitSlicedIndex.build(vectors, scale=256).top_k(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    is_held_out = _fold_id(5) == 0
    model = LanguageModel.fit(
        read_table(spark, sf_dir, "documents").filter(~is_held_out)
    )
    return model.identify(_read_texts(spark, sf_dir)).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document's SentencePiece token ids and whether they decode back to its text."""
    return tokenize(_read_texts(spark, sf_dir), PieceModel.load()).drop("text")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 100th vector, return the ten nearest found by a random-projection forest."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return ProjectionForest.build(vectors).nearest(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing 100-byte substrings that occurred earlier."""
    return remove_later_repeats(_read_texts(spark, sf_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing every copy of duplicated 35-word passages."""
    return remove_repeated_passages(_read_texts(spark, sf_dir), min_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


QUERIES = {
    query.__name__: query
    for query in (
        document_languages,
        toxicity_scores,
        near_duplicates,
        repeated_bytes,
        repeated_passages,
        source_mix,
        document_tokens,
        top_inner_products,
        nearest_neighbours,
    )
}


def training_mix(documents: DataFrame) -> Mix:
    """Build a training mix with a budget of 1.5 times the corpus word count.

    Source weights cycle through 3, 1, 2, and each source is capped at two epochs.
    """

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle((3, 1, 2))))

    return mix_sources(documents, assign_weights, budget=1.5, max_epochs=2)


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
