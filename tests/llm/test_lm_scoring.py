"""Tests for the HMM recursions against path enumeration, and for scores against a unigram reference."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricesift.llm import lm_scoring, markov, queries
from pricesift.llm.lm_scoring import (
    CorpusModel,
    MarkovTrainingSettings,
    fit_corpus_model,
    score_with_model,
    score_documents,
)
from pricesift.llm.markov import ExpectationStep, Markov, Sequences, log10_likelihoods
from pricesift.operators import skew
from tests.helpers import assert_same_rows, collect_dicts, stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

FAST_TRAINING_CONFIG = MarkovTrainingSettings(states=3, iterations=1)
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def random_model(num_states: int, num_symbols: int) -> Markov:
    dirichlet = np.random.default_rng(0).dirichlet
    return Markov(
        dirichlet(np.ones(num_states)),
        dirichlet(np.ones(num_states), num_states),
        dirichlet(np.ones(num_symbols), num_states).T.copy(),
    )


def to_sequences(symbol_lists: list[list[int]]) -> Sequences:
    lengths = np.array([len(symbols) for symbols in symbol_lists])
    return Sequences(np.concatenate(symbol_lists), lengths.cumsum() - lengths, lengths)


def expected_base_rows(docs: list[tuple], is_held_out) -> list[dict]:
    def tokenize(text: str | None) -> list:
        return [
            *re.findall(
                "[^ \t-\r]+",
                re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
            ),
            None,
        ]

    counts = Counter(
        token
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    rows, total = [], counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            dict(
                zip(
                    BASE_COLUMNS,
                    (
                        doc_id,
                        is_held_out(doc_id),
                        len(token_counts),
                        sum(map(bool, token_counts)),
                        total,
                        score,
                    ),
                )
            )
        )
    return rows


@pytest.mark.parametrize("span", [1, 2, 1024])
def test_likelihoods_and_counts_match_path_enumeration(span):
    model = random_model(3, 4)
    symbol_lists = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
    expected = np.zeros_like(np.vstack(model))
    likelihoods = []
    for symbols in symbol_lists:
        sequence_counts = Markov.of_rows(np.zeros_like(expected))
        for path in product(range(3), repeat=len(symbols)):
            state_pairs = list(pairwise(path))
            path_prob = model.start[path[0]] * math.prod(
                model.transition[pair] for pair in state_pairs
            )
            path_prob *= model.emission[symbols, path].prod()
            sequence_counts.start[path[0]] += path_prob
            np.add.at(sequence_counts.emission, (symbols, path), path_prob)
            for pair in state_pairs:
                sequence_counts.transition[pair] += path_prob
        likelihoods.append(sequence_counts.start.sum())
        expected += np.vstack(sequence_counts) / likelihoods[-1]

    actual = np.zeros_like(expected)
    total = ExpectationStep(Markov.of_rows(actual), model, span).add(
        to_sequences(symbol_lists)
    )
    assert actual == pytest.approx(expected) and total == pytest.approx(
        np.log10(likelihoods).sum()
    )
    assert log10_likelihoods(model, to_sequences(symbol_lists)) == pytest.approx(
        np.log10(likelihoods)
    )


def test_long_sequences_do_not_underflow_or_lose_counts_across_spans():
    model = random_model(3, 4)._replace(emission=np.full((4, 3), 0.25))
    sequences = to_sequences([[0, 1, 2, 3, 1] * 2001, [2]])
    assert log10_likelihoods(model, sequences) == pytest.approx(
        sequences.lengths * math.log10(0.25)
    )
    counts = Markov.of_rows(np.zeros((8, 3)))
    ExpectationStep(counts, model, 64).add(sequences)
    assert counts.start.sum() == pytest.approx(2)
    assert counts.emission.sum(axis=1) == pytest.approx(np.bincount(sequences.symbols))


@pytest.mark.parametrize("states", [1, 4, 5])
@pytest.mark.parametrize("rarity", [1.0, 1e-40, 1e-250])
def test_counts_match_reference_forward_backward_with_rare_symbols(states, rarity):
    start, transition, emission = model = random_model(states, 6)
    emission[0] *= rarity
    symbol_lists = [
        np.random.default_rng(length).integers(0, 6, length).tolist()
        for length in (1, 40, 5000)
    ] + [[0] * 300]
    expected = Markov.of_rows(np.zeros_like(np.vstack(model)))
    log_likelihoods = []
    for symbols in symbol_lists:
        forward = []
        scales = []
        backward = np.ones(states)
        for symbol in symbols:
            joint = (forward[-1] @ transition if forward else start) * emission[symbol]
            scales.append(joint.sum())
            forward.append(joint / joint.sum())
        for t in reversed(range(len(symbols))):
            expected.emission[symbols[t]] += forward[t] * backward
            if t:
                weighted_backward = backward * emission[symbols[t]] / scales[t]
                expected.transition[:] += (
                    np.outer(forward[t - 1], weighted_backward) * transition
                )
                backward = transition @ weighted_backward
        expected.start[:] += forward[0] * backward
        log_likelihoods.append(np.log10(scales).sum())

    actual = np.zeros_like(np.vstack(model))
    total = ExpectationStep(Markov.of_rows(actual), model, 1024).add(
        to_sequences(symbol_lists)
    )
    assert actual == pytest.approx(
        np.vstack(expected), rel=1e-9
    ) and total == pytest.approx(sum(log_likelihoods), rel=1e-12)
    assert log10_likelihoods(model, to_sequences(symbol_lists)) == pytest.approx(
        log_likelihoods, rel=1e-12
    )


@pytest.mark.parametrize(
    ("tokens_per_run", "tokens_at_once"), [(1, 8), (16, 64), (64, 64), (2**12, 2**19)]
)
def test_batched_counts_match_per_sequence_counts(
    monkeypatch, tokens_per_run, tokens_at_once
):
    model = random_model(4, 6)
    rng = np.random.default_rng(1)
    symbol_lists = [
        rng.integers(0, 6, length).tolist()
        for length in [*(64 // n + 1 for n in range(1, 99)), 150, 149, 100]
    ]
    unbatched_counts, batched_counts = np.zeros((2, *np.vstack(model).shape))
    unbatched_step = ExpectationStep(Markov.of_rows(unbatched_counts), model, 1024)
    log_likelihoods = [
        unbatched_step.add(to_sequences([symbols])) for symbols in symbol_lists
    ]

    monkeypatch.setattr(markov, "_TOKENS_PER_RUN", tokens_per_run)
    monkeypatch.setattr(markov, "_TOKENS_AT_ONCE", tokens_at_once)
    total = ExpectationStep(Markov.of_rows(batched_counts), model, 50).add(
        to_sequences(symbol_lists)
    )
    assert batched_counts == pytest.approx(
        unbatched_counts, rel=1e-12
    ) and total == pytest.approx(sum(log_likelihoods), rel=1e-12)
    assert log10_likelihoods(model, to_sequences(symbol_lists)) == pytest.approx(
        log_likelihoods, rel=1e-12
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = [*EDGE_CASE_DOCS, (10, "w" * 500), (5, "w" * 500)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "row", "word", "score", "held_out", "count"
    )
    scored_df = score_documents(
        docs_df, F.col("doc_id").isin(2, 5, 9), FAST_TRAINING_CONFIG
    ).cache()
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        expected_base_rows(docs, lambda doc_id: doc_id in (2, 5, 9)),
        1e-9,
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_handles_empty_training_set(spark):
    assert (
        score_documents(
            make_docs_df(spark, []), F.lit(False), FAST_TRAINING_CONFIG
        ).count()
        == 0
    )
    [row] = score_documents(
        make_docs_df(spark, [(1, "new words")]), F.lit(True), FAST_TRAINING_CONFIG
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score < 0


def test_scores_match_between_join_and_in_memory_lookup(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 50)
    docs_df = make_docs_df(
        spark,
        [(doc_id, prose(80, doc_id)) for doc_id in range(30)] + [(-1, "unseen " * 300)],
    )
    small_vocab_settings = replace(
        FAST_TRAINING_CONFIG, state_words=20, common_words=20
    )
    join_scores_df = score_documents(docs_df, F.col("doc_id") < 5, small_vocab_settings)
    lookup_scores_df = score_documents(
        docs_df.coalesce(1),
        F.col("doc_id") < 5,
        replace(small_vocab_settings, common_words=10**5),
    )
    assert_same_rows(join_scores_df, lookup_scores_df, 1e-9)


def reference_forward_score(
    model: CorpusModel, counts: Counter, min_count: int, text: str
) -> float:
    """Return the log10 likelihood of `text` using the forward algorithm. All emissions must be in memory."""

    def suffix_class(word: str) -> int:
        return (
            int.from_bytes(word.encode()[-3:].rjust(3, b"\0"), "little")
            % lm_scoring.NUM_SUFFIX_CLASSES
        )

    symbols = dict(zip(model.lexicon.words.to_pylist(), model.lexicon.symbols))
    forward, transition, emission = model.chain
    for word in [*text.lower().split(), ""]:
        if counts[word] >= min_count:
            emission_probs = emission[symbols[word]]
        else:
            class_counts = (
                n + 1
                for other, n in counts.items()
                if n < min_count and suffix_class(other) == suffix_class(word)
            )
            emission_probs = (
                emission[suffix_class(word)]
                * (counts[word] + 1)
                / (1 + sum(class_counts))
            )
        forward = (forward * emission_probs) @ transition
    return math.log10(forward.sum())


def test_scores_match_forward_algorithm_with_in_memory_or_joined_emissions(
    spark, tmp_path
):
    train_docs = [(seed, prose(150, seed)) for seed in range(30)]
    eval_docs = [*train_docs[:2], (50, ""), (51, "Unseen wordka " + prose(40, 51))]
    eval_docs = [(doc_id, " ".join(text.split()[:40])) for doc_id, text in eval_docs]
    settings = MarkovTrainingSettings(
        states=3, iterations=3, state_words=5, state_count=3, tolerance=0
    )
    in_memory_model = fit_corpus_model(make_docs_df(spark, train_docs), settings)
    join_model = fit_corpus_model(
        make_docs_df(spark, train_docs), replace(settings, head_words=9, span=7)
    )
    assert (
        len(join_model.lexicon.words) == 9
        and join_model.tail.rows.count() > 100
        and in_memory_model.tail.rows is None
    )
    assert join_model.curve == pytest.approx(in_memory_model.curve, rel=1e-9)

    join_model.save(spark, f"{tmp_path}/model")
    counts = Counter(word for _, text in train_docs for word in [*text.split(), ""])
    expected = {
        doc_id: reference_forward_score(
            in_memory_model, counts, settings.state_count, text
        )
        for doc_id, text in eval_docs
    }
    for model in (in_memory_model, CorpusModel.load(spark, f"{tmp_path}/model")):
        scored_df = score_with_model(make_docs_df(spark, eval_docs), model).select(
            "doc_id", "score"
        )
        assert dict(scored_df.collect()) == pytest.approx(expected, rel=1e-9)


def test_scoring_with_fitted_model_matches_held_out_scores(spark):
    train_docs = [(doc_id, prose(80, doc_id)) for doc_id in range(100, 130)]
    eval_docs = EDGE_CASE_DOCS[:-3]
    model = fit_corpus_model(make_docs_df(spark, train_docs), FAST_TRAINING_CONFIG)
    is_held_out = F.col("doc_id").isNull() | (F.col("doc_id") < 100)
    expected_df = (
        score_documents(
            make_docs_df(spark, train_docs + eval_docs),
            is_held_out,
            FAST_TRAINING_CONFIG,
        )
        .filter("held_out")
        .drop("held_out")
    )
    assert_same_rows(
        score_with_model(
            with_conflicting_columns(make_docs_df(spark, eval_docs), "held_out", "row"),
            model,
        ),
        expected_df,
        1e-9,
    )
    assert score_with_model(make_docs_df(spark, []), model).count() == 0


@pytest.mark.parametrize("texts", [0, 20])
def test_save_and_load_preserves_scores(spark, tmp_path, texts):
    train_df = make_docs_df(spark, [(seed, prose(80, seed)) for seed in range(texts)])
    eval_df = make_docs_df(spark, EDGE_CASE_DOCS[:9])
    model = fit_corpus_model(
        train_df, replace(FAST_TRAINING_CONFIG, state_words=20, common_words=50)
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = CorpusModel.load(spark, f"{tmp_path}/model")
    assert loaded.curve == model.curve
    assert_same_rows(
        score_with_model(eval_df, loaded), score_with_model(eval_df, model), 1e-12
    )


def test_training_stops_when_likelihood_gain_is_below_tolerance(spark):
    docs_df = make_docs_df(
        spark,
        [
            (seed, prose(300, seed, language))
            for seed, language in enumerate(["ka", "sch"] * 20)
        ],
    )
    settings = MarkovTrainingSettings(states=3, iterations=30, tolerance=0.01)
    gains = np.diff(fit_corpus_model(docs_df, settings).curve)
    assert (
        2 <= len(gains) < 20 and min(gains[:-1]) >= settings.tolerance > gains[-1] > 0
    )


def test_larger_steps_converge_faster_and_overshoot_is_rolled_back(spark, small_data):
    docs_df = queries.documents(spark, small_data)
    settings = MarkovTrainingSettings(iterations=4, tolerance=0)
    base_curve, accelerated_curve, overshoot_curve = (
        fit_corpus_model(docs_df, replace(settings, stride=step_size)).curve
        for step_size in (1, 1.5, 10)
    )
    assert (
        accelerated_curve[:2] == pytest.approx(base_curve[:2])
        and accelerated_curve[-1] > base_curve[-1]
    )
    assert overshoot_curve == pytest.approx(base_curve[:3])


def test_default_training_converges_before_max_iterations(spark, data):
    curve = fit_corpus_model(queries.documents(spark, data)).curve
    settings = MarkovTrainingSettings()
    assert (
        5 < len(curve) < settings.iterations
        and 0 < curve[-1] - curve[-2] < settings.tolerance
    )


def test_each_frequent_word_has_distinct_emission_symbol(spark, tmp_path):
    words = [f"{i}ing" for i in range(66_000)] + ["long" * 20]
    docs_df = make_docs_df(
        spark,
        [(doc_id, " ".join(words[doc_id % 100 :: 100])) for doc_id in range(2400)]
        + [(-1, "once")],
    )
    model = fit_corpus_model(
        docs_df,
        replace(FAST_TRAINING_CONFIG, common_words=FAST_TRAINING_CONFIG.state_words),
    )
    symbols = dict(zip(model.lexicon.words.to_pylist(), model.lexicon.symbols))
    assert len(set(symbols.values())) == len(words) + 1 and symbols.keys() == {
        *words,
        "",
    }

    model.save(spark, f"{tmp_path}/model")
    last_word, (start, transition, emission) = (
        max(symbols, key=symbols.get),
        model.chain,
    )
    [row] = score_with_model(
        make_docs_df(spark, [(1, last_word)]),
        CorpusModel.load(spark, f"{tmp_path}/model"),
    ).collect()
    assert row.score == pytest.approx(
        math.log10(
            start * emission[symbols[last_word]] @ transition @ emission[symbols[""]]
        )
    )


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    word_classes = [
        ["the", "a", "this"],
        ["cat", "dog", "bird", "fox"],
        ["runs", "sleeps", "eats"],
    ]
    texts = [
        [rng.choice(word_class) for word_class in word_classes * 30] for _ in range(41)
    ]
    docs = [*enumerate(map(" ".join, texts)), (-1, " ".join(rng.sample(texts[0], 90)))]
    scored_df = score_documents(make_docs_df(spark, docs), F.col("doc_id") <= 0)
    shuffled, ordered = sorted(scored_df.filter("held_out").collect())
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > ordered.base_score + 10 > shuffled.score


def test_markov_scores_query_beats_unigram_baseline_on_held_out_documents(spark, data):
    scored_rows = collect_dicts(queries.markov_scores(spark, data))
    docs = [(row["doc_id"], row["text"]) for row in stored(data, "documents")]
    expected = expected_base_rows(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(
        [{name: row[name] for name in BASE_COLUMNS} for row in scored_rows],
        expected,
        1e-9,
    )
    held_out = [row for row in scored_rows if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.3 * sum(
        row["n_tokens"] for row in held_out
    )
