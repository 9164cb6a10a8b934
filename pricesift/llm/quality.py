"""Text quality filters based on word counts, repetition and length-dependent compression ratio thresholds."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from pricesift.errors import InputError
from pricesift.llm.rows import append_text_features, stage
from pricesift.operators.skew import join_lookup

SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_bytes bigint, ratio double, chunk_ratios array<double>"
)
_LENGTH_CLASSES_PER_DOUBLING = 4
# Quartiles estimated from n texts are noisy, so the lower margin is scaled by 1 + this factor / sqrt(n).
_UNCERTAINTY_FACTOR = 3


class CompressionBand(NamedTuple):
    """Accepted compression ratio range, ``low`` to ``high``, for prose of at least ``least_bytes`` bytes."""

    least_bytes: int
    low: float
    high: float


# Thresholds for zstandard level 3. Short texts barely compress, so there is no upper bound below 256 bytes.
PROSE_BANDS = (
    CompressionBand(0, 0.45, float("inf")),
    CompressionBand(128, 0.38, float("inf")),
    CompressionBand(256, 0.32, 0.88),
    CompressionBand(512, 0.27, 0.78),
    CompressionBand(1024, 0.24, 0.73),
    CompressionBand(2048, 0.21, 0.69),
    CompressionBand(4096, 0.18, 0.65),
    CompressionBand(16384, 0.15, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """The limits of ``judge_quality``. Bands rise in length from 0, and hold for the compression ``level``.

    A fitted limit lies below its peers' median by ``fence`` interquartile ranges, and by ``min_drop`` of it at least.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    level: int = 3
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    fence: float = 3.0
    min_drop: float = 0.05

    def __post_init__(self):
        starts = [band.least_bytes for band in self.bands]
        if (
            starts[:1] != [0]
            or starts != sorted(set(starts))
            or min(self.chunk_bytes, self.window_words) < 1
        ):
            raise InputError(
                "Bands must rise in length from 0, and chunks and windows must not be empty."
            )


class FittedLimits(NamedTuple):
    """A lookup ``table`` of ``fitted_low`` per ``peer_group``, and the grouping columns ``by`` used to fit it."""

    table: DataFrame
    by: tuple[str, ...]


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    shifted = [words[shift:] for shift in range(ngram_size)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, zip(*shifted)), np.int64) > 1
    return int(np.convolve(is_repeated, np.ones(ngram_size, bool)).sum())


class _MetricsCalculator:
    """Computes the ``_METRICS_SCHEMA`` fields. The compressor is not picklable, so it is created on the executor."""

    def __init__(self, rules: QualityRules):
        self.rules = rules

    @cached_property
    def _compressor(self) -> ZstdCompressor:
        return ZstdCompressor(level=self.rules.level)

    def ratio(self, text: bytes) -> float | None:
        """Return compressed size divided by original size, or None for empty text."""
        return len(self._compressor.compress(text)) / len(text) if text else None

    def _chunk_ratios(self, text: bytes) -> list[float]:
        """Return the ratio of each fixed-size chunk. The last may overlap the previous one to cover every byte."""
        size = self.rules.chunk_bytes
        starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) >= size
            else []
        )
        return [self.ratio(text[start : start + size]) for start in starts]

    def __call__(self, text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            len(words),
            len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeated_words(words, self.rules.window_words),
            len(text),
            self.ratio(text),
            self._chunk_ratios(text),
        )


def _peer_group_keys(by: Sequence[str]) -> tuple[Column, Column]:
    """Return the ``kind`` and ``length_class`` grouping keys.

    Scripts with more bytes per character compress better, so ``kind`` includes the script width.
    """
    text = F.col("text").cast("string")
    script_width = F.round(2 * F.try_divide(F.octet_length(text), F.length(text)))
    length_class = F.floor(_LENGTH_CLASSES_PER_DOUBLING * F.log2(F.octet_length(text)))
    return F.xxhash64(script_width, *by).alias("kind"), length_class.alias(
        "length_class"
    )


def fit_limits(
    docs: DataFrame, by: Sequence[str] = (), rules: QualityRules = QualityRules()
) -> FittedLimits:
    """Fit compression ratio lower bounds on all of ``docs`` to tighten the language-agnostic bands.

    A peer group shares a length bucket, script width and values of the ``by`` columns, such as language; null is
    treated as a regular value. Only lower bounds are fitted: names, numbers and quotations make good prose harder to
    compress, but not easier. No labels are needed as long as less than a quarter of each group is low quality.

    Texts are deduplicated, and null or empty ones are ignored. Near duplicates can dominate a length bucket, so each
    bucket uses the minimum limit over itself and its two neighbours, and has no limit if either is missing. Empty
    input gives no limits.
    """
    calculator = _MetricsCalculator(rules)
    texts_df = docs.select(
        "text", *_peer_group_keys(by), F.xxhash64("text").alias("text_hash")
    ).filter("length_class IS NOT NULL")
    ratios_df = (
        append_text_features(
            texts_df, "text", "ratio double", lambda text: (calculator.ratio(text),)
        )
        .drop("text")
        .distinct()
    )
    # Rounding bounds the exact percentile's aggregation state to a small histogram, regardless of group size.
    quartiles = F.percentile(F.round("ratio", 3), [0.25, 0.5, 0.75]).alias("quartiles")
    stats_df = ratios_df.groupBy("kind", "length_class").agg(
        quartiles, F.count("*").alias("peers")
    )

    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    margin = F.greatest(rules.fence * (q3 - q1), rules.min_drop * median) * (
        1 + _UNCERTAINTY_FACTOR / F.sqrt("peers")
    )
    neighbour_window = (
        Window.partitionBy("kind").orderBy("length_class").rangeBetween(-1, 1)
    )
    lower_bound = F.when(
        F.count("*").over(neighbour_window) == 3,
        F.min(median - margin).over(neighbour_window),
    )
    limits_df = stats_df.select(
        F.xxhash64("kind", "length_class").alias("peer_group"),
        lower_bound.alias("fitted_low"),
    )
    return FittedLimits(stage(limits_df.dropna(), "quality-limits"), tuple(by))


def _with_fitted_low(docs: DataFrame, fitted: FittedLimits | None) -> DataFrame:
    if fitted is None:
        return docs.withColumn("fitted_low", F.lit(None).cast("double"))
    keyed_df = docs.withColumn(
        "peer_group", F.xxhash64(*_peer_group_keys(fitted.by))
    ).drop("fitted_low")
    return join_lookup(keyed_df, fitted.table, ["peer_group"])


def _get_band_limits(
    bands: tuple[CompressionBand, ...], n_bytes: Column
) -> tuple[Column, Column]:
    starts, lows, highs = zip(*bands)
    index = sum((n_bytes >= start).cast("int") for start in starts) - 1
    return F.lit(list(lows))[index], F.lit(list(highs))[index]


def _rejection_reason(rules: QualityRules) -> Column:
    low, high = _get_band_limits(rules.bands, F.col("n_bytes"))
    chunk_low, chunk_high = _get_band_limits(rules.bands, F.lit(rules.chunk_bytes))
    n_repetitive = F.size(F.filter("chunk_ratios", lambda ratio: ratio < chunk_low))
    n_incompressible = F.size(
        F.filter("chunk_ratios", lambda ratio: ratio > chunk_high)
    )
    return (
        F.when(F.col("n_words") < rules.min_words, "few_words")
        .when(
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"),
            "repeated_words",
        )
        .when(F.col("ratio") < F.greatest(low, "fitted_low"), "repetitive")
        .when(F.col("ratio") > high, "incompressible")
        .when(
            n_repetitive + n_incompressible
            > rules.max_odd_chunk_share * F.size("chunk_ratios"),
            F.when(n_repetitive >= n_incompressible, "repetitive_chunks").otherwise(
                "incompressible_chunks"
            ),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    fitted: FittedLimits | None = None,
) -> DataFrame:
    """Append quality metrics for each full ``text``, plus the rejection ``reason``, ``base_failed`` and ``kept``.

    Counts: ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in those words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    n-gram). ``base_failed`` is true if a text has too few words or too many repeated words.

    Compression: ``ratio`` is the compressed size divided by ``n_bytes``, and must be within the band for that length.
    ``chunk_ratios`` are the ratios of fixed-size chunks, which detect filler or encoded data masked by surrounding
    prose. Only a limited fraction of them may fall outside the band for the chunk size. Bounds are inclusive.
    If ``fitted`` is given, it must have been fitted with the same rules, and ``ratio`` must also be at least the
    ``fitted_low`` of the text's ``peer_group``. Where that is null, only the band applies.

    Null text is treated as empty: its counts are 0, its ratio is null and it is rejected. Duplicate rows are preserved
    and get the same result, which depends only on ``text`` and the grouping columns. Empty input gives an empty result.
    """
    metrics_df = append_text_features(
        _with_fitted_low(docs, fitted),
        "text",
        _METRICS_SCHEMA,
        _MetricsCalculator(rules),
    )
    evaluated_df = metrics_df.withColumn("reason", _rejection_reason(rules))
    base_failed = F.coalesce(
        F.col("reason").isin("few_words", "repeated_words"), F.lit(False)
    )
    return evaluated_df.withColumns(
        {"base_failed": base_failed, "kept": F.isnull("reason")}
    )
