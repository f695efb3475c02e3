"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including extra columns with any name. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.llm.arrays import CHUNK_BYTES
from weektally.llm.language import LanguageModel
from weektally.llm.near_dedup import drop_near_duplicates
from weektally.llm.piece_model import PieceModel
from weektally.llm.queries import training_mix
from weektally.llm.sentence_pieces import tokenize
from weektally.llm.suffix_dedup import remove_later_repeats
from weektally.llm.tokens import WORD_PATTERN
from weektally.session import stage, staging
from weektally.sources.tables import read_table

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with probability above 0.5.

    The model is fitted on rows with a ``lang`` label and applied to all rows. If no row is
    labelled, any text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to exactly one row, with the lowest ``doc_id``.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier in the corpus and update ``n_chars``.

    Documents left with no words by the removal are dropped. Null texts, empty texts and rows with
    a null id pass through unchanged. Duplicate rows get the same result.
    """
    _use_small_batches(spark)
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_later_repeats(
        docs.select("doc_id", "text", metadata.alias("others"))
    )
    updated_row = F.col("others").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast("bigint")
        )
    should_keep = (F.col("n_removed") == 0) | F.col("kept_text").rlike(WORD_PATTERN)
    return (
        deduped_df.filter(should_keep)
        .select(updated_row.alias("changed"))
        .select("changed.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix, returning each one zero, one or two times.

    A null source is treated as a separate source, and texts with no words are never sampled.
    Duplicate rows are sampled together.
    """
    return training_mix(docs).repeat(docs.filter(F.col("text").rlike(WORD_PATTERN)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and check that they round-trip.

    A null text yields null ids and an empty text yields an empty array. The model is loaded from
    ``$TOKENIZER_DIR``.
    """
    _use_small_batches(spark)
    return tokenize(docs, PieceModel.load()).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage in the shared folder.

    A stage's output is deleted once the next one is written, so at most two exist at a time. The
    session config is restored afterwards.
    """

    def run_stages(
        n_stages: int, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, transform = PIPELINE_STAGES[n_stages - 1]
        with staging(spark) as materialize_temp:
            return materialize(
                transform(spark, run_stages(n_stages - 1, materialize_temp), sf_dir)
            )

    original_batch_bytes = spark.conf.get(_BATCH_BYTES)
    try:
        return run_stages(len(PIPELINE_STAGES), stage)
    finally:
        spark.conf.set(_BATCH_BYTES, original_batch_bytes)


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Operators process small chunks, so larger batches waste memory.

    A batch includes the row that exceeds the limit, so the limit leaves headroom for that row. The
    setting stays on the session because a stage is evaluated lazily, after its function returns.
    """
    spark.conf.set(_BATCH_BYTES, CHUNK_BYTES * 7 // 8)
