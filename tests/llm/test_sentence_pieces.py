import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import create_df, words
from weektally.llm.piece_model import DEFAULT_MODEL, PieceModel, Segmenter
from weektally.llm.sentence_pieces import decode, tokenize

EDGE_CASE_TEXTS = ["", " ", "  a  b   ", "a\n\tb\r\n", "x" * 3000, " " * 70]
EDGE_CASE_TEXTS += ["▁a ▁", "<s> <0x41>", "🦜 梦 \x00 1234"]


@pytest.fixture(scope="module")
def model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


def generate_random_texts(
    rng: random.Random, model: PieceModel, count: int
) -> list[str]:
    """Concatenate random vocabulary pieces to exercise BPE merges across piece boundaries."""
    pieces = [piece.replace("▁", " ") for piece in model.pieces[259:]]
    return [
        "".join(rng.choices(pieces[: rng.choice((300, 32_000))], k=12))
        for _ in range(count)
    ]


def test_token_ids_match_sentencepiece_library(spark, model, model_bytes):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(rng, model, 3000),
        " ".join(words(rng, 400_000)),
    ]
    result = (
        tokenize(create_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .toArrow()
    )
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert result["ids"].to_pylist() == expected
    assert result["n_tokens"].to_pylist() == [*map(len, expected)]
    assert result["round_trip"].to_pylist() == ["▁" not in text for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, model_bytes):
    # Build a synthetic model with the same vocabulary and the model type set to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01")
    )
    model = PieceModel.load(path)
    scores = dict(zip(model.pieces, model.scores))

    def compute_best_score(word: str) -> float:
        splits = (n for n in range(1, len(word) + 1) if word[:n] in scores)
        return max(
            (scores[word[:n]] + compute_best_score(word[n:]) for n in splits), default=0
        )

    unique_words = sorted(set(words(random.Random(1), 300, "in ter na tion al e s")))
    assert not model.merges
    for word, ids in zip(unique_words, Segmenter(model).segment(unique_words)):
        assert "".join(model.pieces[i] for i in ids) == word
        assert sum(model.scores[i] for i in ids) == compute_best_score(word)


def test_supports_remove_extra_whitespaces_option(spark, tmp_path, model_bytes):
    # Build a synthetic model with the same vocabulary and remove_extra_whitespaces enabled.
    path = tmp_path / "squeezing.model"
    path.write_bytes(model_bytes.replace(b"\x18\x01 \x002\x00", b"\x18\x01 \x012\x00"))
    texts = ["  a   b ", "   ", "a\n  b"]
    result = tokenize(
        create_df(spark, list(enumerate(texts))), PieceModel.load(path)
    ).orderBy("doc_id")
    assert [row.ids for row in result.collect()] == SentencePieceProcessor(
        str(path)
    ).encode(texts)


def test_decode_handles_special_invalid_and_null_ids(spark, model, model_bytes):
    processor = SentencePieceProcessor(model_proto=model_bytes)
    hello_ids = processor.encode("Hello wörld")
    valid_ids = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [3 + 0xC3, *hello_ids],
        [1, 2],
    ]
    rows = list(enumerate([*valid_ids, None, [None, -4, 32_000]]))
    decoded_df = create_df(spark, rows, "n int, ids array<int>").withColumn(
        "text", decode("ids", model)
    )
    texts = [row.text for row in decoded_df.orderBy("n").collect()]
    assert texts == [*map(processor.decode, valid_ids), None, " ⁇ " * 3]


def test_handles_null_texts_duplicate_rows_and_conflicting_columns(spark, model):
    rows = [(None, None, *"ir"), (1, "a", *"ir"), (1, "a", *"ir")]
    result = tokenize(
        create_df(spark, rows, "doc_id int, text string, ids string, row string"), model
    )
    expected_row = (1, "a", "r", [model.pieces.index("▁a")], 1, True)
    assert result.orderBy("doc_id").collect() == [
        (None, None, "r", None, 0, True),
        expected_row,
        expected_row,
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert tokenize(create_df(spark, []), model).collect() == []
