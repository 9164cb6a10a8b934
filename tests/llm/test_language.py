"""Tests for language identification: codewords, decoding, and accuracy on held-out texts in synthetic languages."""

import math
import random
import string
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricesift.llm import queries
from pricesift.llm.language import (
    LanguageModel,
    LanguageTrainingSettings,
    decode,
    fit_language_model,
    identify_languages,
    least_distance,
    make_codewords,
)
from pricesift.session import create_small_df
from tests.helpers import stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED_DOCS = [
    (seed, prose(120, seed, language), language)
    for seed in range(100, 130)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [
        (1, None, "none"),
        (2, "123 ...", "digits"),
        (None, prose(50, 1), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_small_df(spark, LABELLED_DOCS + invalid_rows, SCHEMA),
            "label",
            "draw",
            "rate",
        )
    )


def predict_languages(
    spark, model: LanguageModel, texts: list[str | None], **options
) -> list:
    return sorted(
        identify_languages(
            make_docs_df(spark, list(enumerate(texts))), model, **options
        )
        .drop("text")
        .collect()
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_decode_corrects_bit_errors(languages, distance):
    codewords = make_codewords(languages, 0)
    assert least_distance(codewords) >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()
    model = LanguageModel((), codewords, np.empty(0), np.ones_like(codewords))
    for language_index, margins in enumerate(codewords.copy()):
        margins[: (distance - 1) // 2] *= -1
        assert decode(model, margins).argmin() == language_index


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([1.0, -1.5])
    for reliability, expected_index in (([1.0, 1.0], 1), ([1.6, 0.4], 0)):
        model = LanguageModel((), codewords, np.empty(0), np.array([reliability] * 2))
        assert decode(model, margins).argmin() == expected_index


def test_identifies_language_of_short_and_long_texts(spark, model):
    cases = [
        (language, num_words, seed)
        for language in SYLLABLES
        for num_words in (3, 30, 9000)
        for seed in range(4)
    ]
    rows = predict_languages(
        spark,
        model,
        [
            prose(num_words, seed, language).upper()
            for language, num_words, seed in cases
        ],
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        (language, True) for language, _, _ in cases
    ]


def test_scores_full_text_and_flags_ambiguous_predictions(spark, model):
    texts = [
        prose(8000, 1, "sch") + " " + prose(60_000, 1),
        "ภาษาที่ไม่เคยเรียน",
        prose(300, 1),
    ]
    mixed, unknown, monolingual = predict_languages(spark, model, texts, min_lead=0.5)
    assert mixed.lang_pred == "ka"
    assert (unknown.ambiguous, unknown.accepted, monolingual.ambiguous) == (
        True,
        False,
        False,
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*EDGE_CASE_DOCS, (0, "12 + ½ 🚚")]),
        "lang",
        "score",
        "lang_pred",
    )
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    for row in rows:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (
            row.lang_pred in model.languages
            if has_letter
            else row[-4:] == ("und", 0.0, False, False)
        )
        assert 0 <= row.score <= 1
    assert identify_languages(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "guess"), [([], ("und", 0.0)), (LABELLED_DOCS[:1], ("ka", 1.0))]
)
def test_fewer_than_two_languages(spark, tmp_path, rows, guess):
    model = fit_language_model(create_small_df(spark, rows, SCHEMA))
    model.save(spark, f"{tmp_path}/model")
    for model_under_test in (model, LanguageModel.load(spark, f"{tmp_path}/model")):
        assert predict_languages(spark, model_under_test, ["text"]) == [
            (0, *guess, False, True)
        ]


def test_save_and_load_preserve_scores(spark, tmp_path, model):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    texts = [prose(2, 0, language) for language in SYLLABLES]
    assert predict_languages(spark, loaded_model, texts) == predict_languages(
        spark, model, texts
    )


def test_fit_separates_similar_languages_and_is_partition_invariant(spark):
    def generate_text(language: int, seed: int) -> str:
        rng = random.Random(language)
        vocabulary = [
            "".join(rng.choices(string.ascii_lowercase[:12], k=rng.randint(2, 6)))
            for _ in range(150)
        ]
        return " ".join(random.Random(seed).choices(vocabulary, k=60))

    docs_df = create_small_df(
        spark,
        [(seed, generate_text(seed % 12, seed), str(seed % 12)) for seed in range(600)],
        SCHEMA,
    )
    train_df = docs_df.filter("doc_id >= 120")
    settings = LanguageTrainingSettings(docs_per_language=25)
    model = fit_language_model(train_df, settings)
    assert (
        identify_languages(docs_df.filter("doc_id < 120"), model)
        .filter("lang_pred != lang")
        .count()
        <= 1
    )
    refitted_model = fit_language_model(
        train_df.union(train_df).repartition(5, F.col("text")), settings
    )
    assert np.allclose(refitted_model.weights, model.weights, atol=1e-6)


def test_query_holdout_split_and_accuracy(spark, data):
    labels = {row["doc_id"]: row["lang"] for row in stored(data, "documents")}
    rows = queries.language_predictions(spark, data).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def reference_language_shares(model: LanguageModel, text: str) -> list[float]:
    """Compute each language's normalised score with naive loops over n-grams and codeword bits."""
    letters = "".join(
        char if char.isalpha() or not char.isascii() else " " for char in text.lower()
    )
    padded_bytes = b" " + b" ".join(letters.encode().split()) + b" "
    features = []
    for start in range(len(padded_bytes)):
        ngram_hash = 0
        for byte in padded_bytes[start : start + 4]:
            ngram_hash = (ngram_hash ^ byte) * 0x9E3779B1 % 2**32
            features.append(ngram_hash >> 16)
    margins = (
        sum(model.weights[features].astype(float))
        * math.sqrt(min(len(features), 800))
        / len(features)
    )
    likelihoods = []
    for bits, weights in zip(model.codewords, model.reliability):
        loss = sum(
            weight * math.log1p(math.exp(-bit * margin))
            for bit, weight, margin in zip(bits, weights, margins)
        )
        likelihoods.append(math.exp(-loss / least_distance(model.codewords)))
    return [likelihood / sum(likelihoods) for likelihood in likelihoods]


def test_predictions_and_scores_match_reference(spark, model):
    texts = [
        prose(num_words, 7, language)
        for num_words in (1, 3, 40)
        for language in SYLLABLES
    ]
    texts += ["x", "Ka, 12 SCH!", prose(9, 1) + prose(7, 1, "sch"), prose(7000, 2)]
    for text, row in zip(texts, predict_languages(spark, model, texts), strict=True):
        scores = reference_language_shares(model, text)
        assert (row.lang_pred, row.score) == (
            model.languages[np.argmax(scores)],
            pytest.approx(max(scores), rel=1e-4),
        )


def test_tie_predicts_first_language_and_is_flagged_ambiguous(spark, model):
    [row] = predict_languages(
        spark,
        replace(model, weights=model.weights * 0, reliability=model.reliability**0),
        ["any"],
    )
    assert (row.lang_pred, row.score, row.ambiguous) == (
        min(SYLLABLES),
        pytest.approx(1 / 3),
        True,
    )
