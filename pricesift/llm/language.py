"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit has its own logistic classifier over hashed byte n-grams. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): the distance from a text to a codeword is the sum of the per-bit
losses, each weighted by that classifier's reliability for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm.rows import append_text_features, utf8_bytes
from pricesift.session import materialize, create_small_df, compute_num_partitions

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_WINDOW_BYTES = 2**15
# Training snippets cycle through these word counts, so that the model handles short texts as well as long ones.
_SNIPPET_WORDS = (2, 4, 8, 16, 32)
# Cap the evidence at this many n-grams to avoid overconfident predictions on long mixed-language texts.
_MAX_EVIDENCE_NGRAMS = 800
_SNIPPETS_PER_STEP = 128
_LEARNING_RATE = 0.5
_BYTES_PER_TASK = (2**20, 2**23)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_MODEL_SCHEMA = "languages array<string>, bits int, codewords array<double>, weights array<float>, reliability array<double>"


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Settings for training: ``passes`` epochs over a seeded sample of about ``docs_per_language`` full texts per label."""

    docs_per_language: int = 1000
    passes: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.docs_per_language < 20 or self.passes < 1:
            raise InputError(
                "Training needs a sample of at least 20 texts per language, and a pass over it."
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` (+1 or -1) and ``reliability`` have one row per language; ``weights`` has one row per feature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new ``folder`` as a single Parquet row, with matrices flattened in row-major order."""
        matrices = (
            matrix.ravel()
            for matrix in (self.codewords, self.weights, self.reliability)
        )
        create_small_df(
            spark, [(self.languages, self.weights.shape[1], *matrices)], _MODEL_SCHEMA
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model that ``save`` wrote to ``folder``."""
        languages, num_bits, codewords, weights, reliability = spark.read.parquet(
            folder
        ).first()
        reshape_by_language = partial(np.reshape, shape=(len(languages), num_bits))
        weight_matrix = np.array(weights, np.float32).reshape(
            2**_FEATURE_BITS, num_bits
        )
        return cls(
            tuple(languages),
            reshape_by_language(codewords),
            weight_matrix,
            reshape_by_language(reliability),
        )


def least_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    dot_products = (codewords @ codewords.T)[np.triu_indices(len(codewords), 1)]
    return int(codewords.shape[1] - dot_products.max(initial=-codewords.shape[1])) // 2


def make_codewords(num_languages: int, seed: int) -> np.ndarray:
    """Build the ECOC code matrix, with one codeword per language.

    For a small number of languages, use the exhaustive code of all binary splits. Otherwise, generate random codes of
    10 log2(n) bits and pick the one with the largest minimum Hamming distance.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)), key=least_distance
    )


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _join_and_pad_words(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _hash_ngrams(padded_text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashed feature indices of all byte n-grams, one array per window."""
    for start in range(0, len(padded_text), _WINDOW_BYTES):
        codes = np.frombuffer(
            padded_text[start : start + _WINDOW_BYTES + _MAX_NGRAM_LENGTH - 1], np.uint8
        ).astype(np.uint32)
        hashes = [codes * _HASH_MULTIPLIER]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ codes[shift:]) * _HASH_MULTIPLIER)
        yield np.concatenate(
            [ngram_hashes[:_WINDOW_BYTES] for ngram_hashes in hashes]
        ) >> 32 - _FEATURE_BITS


def _compute_feature_scale(num_ngrams: np.ndarray | int) -> np.ndarray:
    return np.sqrt(np.minimum(num_ngrams, _MAX_EVIDENCE_NGRAMS)) / num_ngrams


def _compute_margins(weights: np.ndarray, text: str) -> np.ndarray:
    """Return each classifier's log-odds that its bit is +1."""
    total, num_ngrams = np.zeros(weights.shape[1]), 0
    for features in _hash_ngrams(_join_and_pad_words(_words(text))):
        total += np.ones(len(features), np.float32) @ weights.take(features, axis=0)
        num_ngrams += len(features)
    return total * _compute_feature_scale(num_ngrams)


def _iter_snippet_features(text: bytes) -> Iterator[np.ndarray]:
    words, start = _words(text.decode(errors="replace")), 0
    for size in cycle(_SNIPPET_WORDS):
        if start >= len(words):
            return
        yield from (
            window.astype(np.uint16)
            for window in _hash_ngrams(_join_and_pad_words(words[start : start + size]))
        )
        start += size


def _fit_shard(
    shard: pa.Table, codewords: np.ndarray, settings: LanguageTrainingSettings
) -> np.ndarray:
    """Fit one row of weights per bit with AdaGrad. The classifiers share mini-batches but no parameters."""
    docs = sorted(zip(shard["text"].to_pylist(), shard["label"].to_pylist()))
    examples = [
        (snippet, label)
        for text, label in docs
        for snippet in _iter_snippet_features(text)
    ]
    weights = np.zeros((codewords.shape[1], 2**_FEATURE_BITS))
    squared_grads = np.full_like(weights, 1e-2)
    rng = np.random.default_rng(settings.seed)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.passes)]
    )
    for start in range(0, len(order), _SNIPPETS_PER_STEP):
        snippets, labels = zip(
            *(examples[index] for index in order[start : start + _SNIPPETS_PER_STEP])
        )
        features = np.concatenate(snippets).astype(np.intp)
        sizes = np.array([len(snippet) for snippet in snippets])
        active_features = np.flatnonzero(np.bincount(features))
        for bit_weights, bit_squared_grads, targets in zip(
            weights, squared_grads, codewords[list(labels)].T
        ):
            margins = np.add.reduceat(
                bit_weights[features], sizes.cumsum() - sizes
            ) * _compute_feature_scale(sizes)
            errors = (
                (np.tanh(margins / 2) - targets) / 2 * _compute_feature_scale(sizes)
            )
            gradient = np.bincount(features, errors.repeat(sizes))[active_features]
            bit_squared_grads[active_features] += gradient**2
            bit_weights[active_features] -= (
                _LEARNING_RATE * gradient / np.sqrt(bit_squared_grads[active_features])
            )
    return weights


def _fit_classifiers(
    sample: DataFrame, codewords: np.ndarray, settings: LanguageTrainingSettings
) -> np.ndarray:
    """Fit the classifiers on random shards in parallel and average their weights."""

    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(shard, codewords, settings).astype(np.float32)
        return pa.table(
            {
                "feature": np.arange(weights.shape[1], dtype=np.int32),
                **dict(zip(bit_cols, weights)),
            }
        )

    bit_cols = [f"bit_{bit}" for bit in range(codewords.shape[1])]
    schema = ", ".join(["feature int", *(f"{bit_col} float" for bit_col in bit_cols)])
    num_shards = compute_num_partitions(
        sample.agg(F.sum(F.length("text"))).first()[0], _BYTES_PER_TASK
    )
    sharded = sample.withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(draw), {num_shards}))")
    ).repartitionById(num_shards, "shard")
    mean_weights = (
        sharded.groupBy("shard")
        .applyInArrow(fit, schema)
        .groupBy("feature")
        .avg(*bit_cols)
    )
    return np.column_stack(
        mean_weights.toArrow().sort_by("feature").columns[1:]
    ).astype(np.float32)


def _estimate_reliability(
    sample: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each classifier's smoothed accuracy per language, normalised to a mean of 1 per row."""

    def score_text(text: bytes) -> tuple:
        return (_compute_margins(weights, text.decode(errors="replace")),)

    scored = append_text_features(sample, "text", "margins array<double>", score_text)
    by_bit = scored.select(
        "label", F.posexplode("margins").alias("bit", "margin")
    ).groupBy("label", "bit")
    accuracy = np.full(codewords.shape, 0.5)
    for label, bit, mean_sign in by_bit.agg(
        F.sum(F.signum("margin")) / (F.count("*") + 2)
    ).collect():
        accuracy[label, bit] += mean_sign * codewords[label, bit] / 2
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, settings: LanguageTrainingSettings = LanguageTrainingSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. ``doc_id`` is only used for deterministic sampling.

    Rows with a null label or no letters are skipped, and rows are deduplicated on these three columns. With fewer than
    two languages, no classifiers are trained. Other columns are ignored.
    """
    sample_key = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id", "text"), F.lit(2**52)) / 2**52
    )
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = valid_docs.select(
        F.col("lang").cast("string"),
        utf8_bytes("text").alias("text"),
        sample_key.alias("draw"),
    )
    counts = sorted(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise InputError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    languages = tuple(lang for lang, _ in counts)
    codewords = make_codewords(len(counts), settings.seed)
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((2**_FEATURE_BITS, 0), np.float32), codewords
        )

    sampling_rates = [
        (lang, label, settings.docs_per_language / count)
        for label, (lang, count) in enumerate(counts)
    ]
    labels = F.broadcast(
        create_small_df(
            docs.sparkSession, sampling_rates, "lang string, label int, rate double"
        )
    )
    sample = materialize(
        labelled.join(labels, "lang")
        .filter("draw < rate")
        .select("label", "draw", "text")
        .distinct()
    )
    weights = _fit_classifiers(sample, codewords, settings)
    return LanguageModel(
        languages, codewords, weights, _estimate_reliability(sample, codewords, weights)
    )


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Return the loss-weighted distance from the classifiers' ``margins`` to each language's codeword."""
    return (model.reliability * np.logaddexp(0, -model.codewords * margins)).sum(axis=1)


def _identify(
    model: LanguageModel, redundancy: int, min_lead: float, raw: bytes
) -> tuple:
    text = raw.decode(errors="replace")
    has_letter = any(map(str.isalpha, text))
    if not has_letter or not model.languages:
        return UNDETERMINED, 0.0, False, has_letter
    distances = decode(model, _compute_margins(model.weights, text))
    # The bits in which two codewords differ carry the same evidence, so divide by the redundancy to count it once.
    likelihoods = np.exp((distances.min() - distances) / redundancy)
    *_, second_score, top_score = (
        0.0,
        *np.sort(likelihoods / likelihoods.sum()).tolist(),
    )
    is_ambiguous = top_score - second_score < min_lead
    return (
        model.languages[distances.argmin()],
        top_score,
        is_ambiguous,
        not is_ambiguous,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Classify each full ``text``, appending ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``accepted``.

    The prediction is the language with the nearest codeword, with ties broken alphabetically. A text is ambiguous if
    the top score exceeds the runner-up by less than ``min_lead``, and accepted if it contains a letter and is not
    ambiguous. Null texts and texts without letters get ``und`` with score 0. A model with no languages returns the same
    for every text, but still accepts those with letters because it has no basis for rejecting them. Rows are classified
    independently, regardless of other columns or duplicates. Empty input yields an empty result.
    """
    predict = partial(
        _identify, model, max(1, least_distance(model.codewords)), min_lead
    )
    schema = "lang_pred string, score double, ambiguous boolean, accepted boolean"
    return append_text_features(docs, "text", schema, predict)
