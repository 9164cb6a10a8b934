"""Tests for quality metrics against a reference implementation, and for each compression-ratio rule."""

import base64
import math
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pydoc_data.topics import topics

import numpy as np
import pytest
import zstandard

from pricesift.errors import InputError
from pricesift.llm import queries
from pricesift.llm.quality import (
    CompressionBand,
    QualityRules,
    fit_limits,
    evaluate_quality,
)
from pricesift.operators import skew
from pricesift.session import create_small_df
from tests.helpers import assert_same_rows, get_executed_plan, stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    line_counts = Counter(
        line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)
    )
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * len(repeated) > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        line_counts.total() - len(line_counts),
        len(repeated),
        failed,
    )


def make_noise_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def make_repetitive_text(n_words: int) -> str:
    """Return highly repetitive text with no duplicate word 5-grams."""
    return " ".join(f"{'buy-now-' * 4}{i}" for i in range(n_words))


def make_low_entropy_text(text: str) -> str:
    """Make `text` more compressible than prose while staying well within the default compression bands."""
    return " ".join(f"{word} #|#|#" for word in text.split())


def peers(language: str, count: int = 500) -> list[str]:
    return [prose(150 + 600 * seed // count, seed, language) for seed in range(count)]


def get_rejected_texts(spark, docs: list[tuple]) -> set[str]:
    """Fit limits to the given (text, language) pairs and return the rejected texts."""
    docs_df = create_small_df(spark, docs, "text string, lang string").repartition(3)
    return {
        row.text
        for row in evaluate_quality(docs_df, fitted=fit_limits(docs_df, ["lang"]))
        .filter("NOT kept")
        .collect()
    }


def get_rejection_reasons(
    spark, texts: list[str], rules: QualityRules = QualityRules()
) -> list[str | None]:
    rows = (
        evaluate_quality(make_docs_df(spark, list(enumerate(texts))), rules)
        .drop("text")
        .collect()
    )
    assert all(row.kept == (row.reason is None) for row in rows)
    return [row.reason for row in sorted(rows)]


@pytest.mark.parametrize(
    "fit", [lambda docs_df: None, fit_limits], ids=["general", "fitted"]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, fit):
    conflicting_columns = (
        "n_words",
        "RATIO",
        "kept",
        "reason",
        "kind",
        "peer_group",
        "fitted_low",
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_DOCS), *conflicting_columns
    )
    empty_df = make_docs_df(spark, [])
    quality_df = evaluate_quality(docs_df, fitted=fit(docs_df))
    assert collect_sorted_tuples(quality_df.select(*BASE_COLUMNS)) == sort_rows(
        expected_base_counts(*doc) for doc in EDGE_CASE_DOCS
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert evaluate_quality(empty_df, fitted=fit(empty_df)).count() == 0


def test_limits_are_inclusive(spark):
    words = prose(40, 0).split()
    at_repeat_limit = ["a b c d e", *words, "a b c d e"]
    texts = [
        " ".join(part)
        for part in (
            words[:10],
            words[:9],
            at_repeat_limit,
            at_repeat_limit[:1] + at_repeat_limit[2:],
        )
    ]
    assert get_rejection_reasons(spark, texts) == [
        None,
        "few_words",
        None,
        "repeated_words",
    ]


def test_compression_rules_report_expected_rejection_reasons(spark):
    texts = [
        make_repetitive_text(12),
        make_repetitive_text(3000),
        make_noise_text(40),
        f"{prose(900, 1)} {make_repetitive_text(160)}",
        f"{make_noise_text(160)} {prose(1300, 1)}",
    ]
    assert get_rejection_reasons(spark, texts) == [
        "repetitive",
        "repetitive",
        "incompressible",
        "repetitive_chunks",
        "incompressible_chunks",
    ]


def test_accepts_prose_across_lengths_and_scripts(spark):
    english_texts = [
        topics["objects"][:size] for size in (90, 200, 300, 600, 1100, 2500, 5000)
    ]
    synthetic_texts = [
        prose(n_words, 2, language)
        for n_words in (12, 50, 400, 30_000)
        for language in ("ka", "sch", "ость")
    ]
    assert set(get_rejection_reasons(spark, english_texts + synthetic_texts)) == {None}


def test_limits_depend_on_text_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(0, 0.0, 9.0), CompressionBand(500, 0.9, 9.0)),
        chunk_bytes=100,
    )
    assert get_rejection_reasons(
        spark, [prose(500, 3)[:499], prose(500, 3)[:500]], rules
    ) == [None, "repetitive"]
    with pytest.raises(InputError, match="rise in length"):
        QualityRules(bands=rules.bands[::-1])


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MOST_BROADCAST_BYTES])
def test_fitted_limits_reject_outliers_missed_by_default_bands(
    spark, as_on_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", broadcast_bytes)
    outliers = [
        make_low_entropy_text(prose(n_words, -n_words)) for n_words in (130, 180, 250)
    ]
    assert get_rejection_reasons(spark, outliers) == [None] * 3
    assert get_rejected_texts(
        spark, [(text, None) for text in peers("ka") + outliers]
    ) == set(outliers)


def test_majority_language_limits_do_not_apply_to_rare_languages_or_scripts(spark):
    majority_docs = [(text, "ka") for text in peers("ka")]
    rare_texts = [
        " ".join(f"{word}-{word}" for word in text.split()) for text in peers("ka", 10)
    ]
    assert get_rejected_texts(
        spark, majority_docs + [(text, "ka") for text in rare_texts]
    )
    cyrillic_docs = [(text, "ka") for text in peers("ость", 10)]
    assert not get_rejected_texts(
        spark, majority_docs + cyrillic_docs + [(text, "ka-ka") for text in rare_texts]
    )


def test_duplicates_and_near_duplicates_do_not_bias_fitted_limits(spark):
    low_entropy_text = make_low_entropy_text(prose(130, -1))
    high_entropy_text = f"{prose(175, -2)} {prose(175, -3).upper()}"
    texts = [
        *peers("ka"),
        *[low_entropy_text] * 500,
        *(f"{high_entropy_text} {i}" for i in range(500)),
    ]
    assert get_rejected_texts(spark, [(text, "ka") for text in texts]) == {
        low_entropy_text
    }


def test_applying_fitted_limits_does_not_shuffle(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert "ShuffleQueryStage" not in get_executed_plan(
        evaluate_quality(docs_df, fitted=fit_limits(docs_df))
    )


def test_compression_quality_query_matches_reference_counts_and_keeps_good_documents(
    spark, data
):
    quality_df = queries.compression_quality(spark, data)
    expected = sort_rows(
        expected_base_counts(row["doc_id"], row["text"])
        for row in stored(data, "documents")
    )
    assert collect_sorted_tuples(quality_df.select(*BASE_COLUMNS)) == expected
    high_quality_ids = [
        row["doc_id"] for row in stored(data, "labels") if row["quality"]
    ]
    assert (
        quality_df.filter(quality_df.doc_id.isin(high_quality_ids))
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )
    symbol_heavy_kept_flags = [
        row.kept
        for row in quality_df.filter(
            "NOT base_failed AND n_symbols > 0.3 * n_words"
        ).collect()
    ]
    assert symbol_heavy_kept_flags.count(False) > 0.2 * len(symbol_heavy_kept_flags)


def test_ratios_limits_and_kept_flags_match_reference(spark, data):
    def compression_ratio(raw: bytes) -> float:
        return len(zstandard.compress(raw, 3)) / len(raw)

    def is_in_band(raw: bytes) -> bool:
        _, low, high = max(
            band for band in QualityRules().bands if band.least_bytes <= len(raw)
        )
        return low <= compression_ratio(raw) <= high

    def get_group_key(row: dict, offset: int = 0) -> tuple:
        size = len(row["text"].encode())
        return (
            row["lang"],
            math.floor(2 * size / len(row["text"]) + 0.5),
            math.floor(4 * math.log2(size)) + offset,
        )

    docs = stored(data, "documents")
    texts_by_group = defaultdict(set)
    limits = {}
    expected = []
    for row in docs:
        texts_by_group[get_group_key(row)].add(row["text"].encode())
    for group, texts in texts_by_group.items():
        rounded = [
            float(
                Decimal(str(compression_ratio(raw))).quantize(
                    Decimal("0.001"), ROUND_HALF_UP
                )
            )
            for raw in texts
        ]
        q1, median, q3 = np.quantile(rounded, [0.25, 0.5, 0.75])
        limits[group] = median - max(3 * (q3 - q1), 0.05 * median) * (
            1 + 3 / math.sqrt(len(texts))
        )
    for row in docs:
        raw, adjacent_limits = row["text"].encode(), [
            limits.get(get_group_key(row, offset)) for offset in (-1, 0, 1)
        ]
        low = None if None in adjacent_limits else min(adjacent_limits)
        chunks = [
            raw[: start + 1024][-1024:]
            for start in range(0, len(raw), 1024)
            if len(raw) >= 1024
        ]
        passes = (
            is_in_band(raw)
            and compression_ratio(raw) >= (low or 0)
            and sum(not is_in_band(c) for c in chunks) <= 0.3 * len(chunks)
        )
        kept = passes and not expected_base_counts(None, row["text"])[-1]
        expected.append(
            {
                "doc_id": row["doc_id"],
                "kept": bool(kept),
                "ratio": compression_ratio(raw),
                "fitted_low": low,
            }
        )
    assert_same_rows(
        queries.compression_quality(spark, data).select(*expected[0]), expected, 1e-9
    )
