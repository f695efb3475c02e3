import random

import numpy as np
import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import create_df, words
from weektally.llm.language import LanguageModel, SuffixAutomaton

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo sch ung ör ei",
    "cc": "да не ли mi ка то",
}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(words(rng, n_words, SYLLABLES[lang])).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [*SYLLABLES] * 8 + ["aa"] * 30
    rows = [(i, generate_text(rng, lang, 200), lang) for i, lang in enumerate(labels)]
    edge_cases = [
        (None, generate_text(rng, "aa", 9), "aa"),
        (90, None, "dd"),
        (91, "12", "dd"),
        (92, "abc", None),
    ]
    return LanguageModel.fit(
        create_df(spark, rows + rows[:3] + edge_cases, LABELLED_SCHEMA)
    )


def test_phrase_counts_match_greedy_longest_match_parsing():
    rng = random.Random(1)
    reference = bytes(rng.choices(b"abc ", [5, 3, 1, 1], k=400))
    texts = [bytes(rng.choices(b"abcd ", [5, 3, 1, 0.3, 1], k=60)) for _ in range(50)]
    texts.append(reference[100:160])

    def count_phrases(text: bytes) -> int:
        length = max(n for n in range(len(text) + 1) if text[:n] in reference)
        return 1 + count_phrases(text[max(length, 1) :]) if text else 0

    byte_matrix = np.array([*map(list, texts)], np.uint8).T
    assert SuffixAutomaton.of(reference).parser().phrases(byte_matrix).tolist() == [
        *map(count_phrases, texts)
    ]


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, lang, 15), lang)
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    result = model.identify(create_df(spark, rows, LABELLED_SCHEMA)).collect()
    assert list(model.automata) == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result)


def test_long_document_is_classified_on_full_text(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, "aa", 20_000) + generate_text(rng, "bb", 2000) * 200
    assert model.identify(create_df(spark, [(1, text)])).first().lang_pred == "bb"


def test_handles_texts_without_letters_duplicate_rows_and_conflicting_columns(
    spark, model
):
    texts = [None, "", "12 — 3!", "ДА НЕ ЛИ", "ДА НЕ ЛИ"]
    schema = "doc_id bigint, text string, Score string, result string, whole string"
    documents = create_df(spark, [(None, text, *"srw") for text in texts], schema)
    result = model.identify(documents)
    assert result.columns[2:] == [
        "result",
        "whole",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    predictions = collect_sorted(
        result.selectExpr("lang_pred", "score > 0", "bits_per_byte IS NULL")
    )
    assert predictions == [("cc", True, False)] * 2 + [("und", False, True)] * 3
    assert (
        model.keep_identified(documents).collect() == [(None, "ДА НЕ ЛИ", *"srw")] * 2
    )


def test_ties_are_broken_alphabetically(spark):
    same_text_df = create_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
    )
    prediction = LanguageModel.fit(same_text_df).identify(same_text_df).first()
    assert (prediction.lang_pred, prediction.score) == ("yy", 0.5)
    with pytest.raises(ValueError, match="more than 1"):
        LanguageModel.fit(same_text_df, max_languages=1)


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    unlabelled_df = create_df(spark, [(1, "abc")])
    model = LanguageModel.fit(empty_df)
    assert model.identify(empty_df).collect() == []
    assert model.identify(unlabelled_df).collect() == [(1, "abc", "und", 0, None)]
    assert model.keep_identified(unlabelled_df).count() == 1
