"""Score texts with a hidden Markov language model trained on the whole corpus using Baum-Welch.

Each frequent word has its own emission probability per state. Every other word is assigned to a suffix class: the
state emits the class, and the class emits the word in proportion to its exact add-one count. The vocabulary is
therefore unbounded and stays in a distributed table. A bounded head of frequent words is sent to the tasks with its
emissions. The remaining frequent words (the tail) are stored in an ``EmissionTable``, trained and applied via joins.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm.emission_table import (
    UNRESOLVED_FLAG,
    EmissionTable,
    Encoded,
    extended,
)
from pricesift.llm.markov import ExpectationStep, Markov, Sequences, log10_likelihoods
from pricesift.llm.rows import block_bounds, blocks, stage
from pricesift.operators.skew import salted_join
from pricesift.session import create_small_df

NUM_SUFFIX_CLASSES = 1021
_SUFFIX_BYTES = 3
_MAX_COMMON_WORD_LENGTH = 48
_MAX_HEAD_WORD_LENGTH = 128
# Arrow rehashes the lexicon on every lookup, so each lookup should cover many more words than the lexicon contains.
_TEXT_BYTES_AT_ONCE = 2**24
TEXT_BYTES_PER_BLOCK = 2**25
# Tasks should be large enough to amortise their head-sized partial sums, but small enough to retry in seconds.
_TOKENS_PER_TASK = 2**24
# Long texts are rare, so buffer them up to this many tokens to vectorise each time step across many texts.
_MAX_BUFFERED_TOKENS = 2**23
_SUMS_PER_BATCH = 2**13
# Pseudocount added to each symbol, distributed across states in proportion to their total counts.
_SMOOTHING = 2.0
# Initial probability of transitioning to a uniformly random state.
_INITIAL_JUMP_PROBABILITY = 0.05
_ENCODED_SCHEMA = "symbols binary, log_counts double, n_common bigint, rare array<string>, block bigint"
_MODEL_SCHEMA = "rows array<array<double>>, curve array<double>, state_words int, common_words int, state_count double"


@dataclass(frozen=True)
class MarkovTrainingSettings:
    """Hyperparameters and memory limits for Baum-Welch training.

    A word gets its own emissions if it occurs at least ``state_count`` times (by default, twice per state) or is among
    the ``state_words`` most frequent. Training stops after ``iterations``, or once the log10 likelihood per token
    improves by less than ``tolerance`` (by default, about 1% of the perplexity). ``stride`` is the over-relaxation
    factor: the step size relative to a standard Baum-Welch update.

    Three settings limit memory without affecting results. Tasks hold emissions for at most ``head_words`` words (25 MB
    by default), and counts for those words or for ``common_words`` words; the rest is joined. The backward pass keeps
    ``span`` time steps in memory.
    """

    states: int = 12
    iterations: int = 30
    state_words: int = 2**14
    common_words: int = 2**18
    span: int = 1024
    seed: int = 42
    tolerance: float = 0.005
    stride: float = 1.5
    state_count: int = 24
    head_words: int = 2**18

    def __post_init__(self):
        if (
            min(self.states, self.span, self.state_count) < 1
            or not 1 <= self.state_words <= self.common_words
        ):
            raise InputError(
                "A model needs a state, a span, a state count, and state words that are all common words."
            )
        if self.head_words < self.state_words:
            raise InputError("The head must hold at least the state words.")
        if not 1 <= self.stride <= 10:
            raise InputError("The stride must lie between 1 and 10.")


class _Lexicon(NamedTuple):
    """Common words with their counts and symbol ids, plus each symbol's mass (the total add-one count of its words)."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int
    state_count: float


class CorpusModel(NamedTuple):
    """A trained model: all word ``counts``, the in-memory ``lexicon``, its HMM (``chain``) and the ``tail`` emissions.

    ``curve`` is the learning curve: the mean log10 probability of the training symbols before each iteration.
    """

    counts: DataFrame
    lexicon: _Lexicon
    chain: Markov
    curve: list[float]
    tail: EmissionTable

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new ``folder`` as Parquet tables, so it persists after the scratch folder is removed."""
        self.counts.write.parquet(f"{folder}/counts")
        lexicon_params = (
            len(self.lexicon.masses) - NUM_SUFFIX_CLASSES,
            len(self.lexicon.words),
            self.lexicon.state_count,
        )
        chain_df = create_small_df(
            spark,
            [(list(np.vstack(self.chain)), self.curve, *lexicon_params)],
            _MODEL_SCHEMA,
        )
        if self.tail.rows is not None:
            self.tail.rows.drop("before").write.parquet(f"{folder}/tail")
        chain_df.write.parquet(f"{folder}/chain")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CorpusModel":
        """Load a model written by ``save``. Word counts stay in ``folder`` and are read at scoring time."""
        rows, curve, *lexicon_params = spark.read.parquet(f"{folder}/chain").first()
        counts_df = spark.read.parquet(f"{folder}/counts")
        lexicon, tail_words_df = _build_lexicon(
            counts_df, *lexicon_params, head_words=lexicon_params[0]
        )
        tail = EmissionTable(
            None if tail_words_df is None else spark.read.parquet(f"{folder}/tail")
        )
        return cls(counts_df, lexicon, Markov.of_rows(np.array(rows)), curve, tail)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, followed by an empty string as the end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


def _endings(words: pa.Array) -> np.ndarray:
    """Return each word's suffix class, which is also its symbol id unless the word has a dedicated symbol."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    padded = np.append(np.frombuffer(data, np.uint8), np.uint8(0))
    suffix_codes = np.zeros(len(words), np.int32)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        suffix_codes = (
            suffix_codes << 8
            | padded[np.where(np.diff(bounds) >= from_end, bounds[1:] - from_end, -1)]
        )
    return suffix_codes % NUM_SUFFIX_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in blocks((batch["text"] for batch in batches), _TEXT_BYTES_AT_ONCE):
        words, counts = _tokenize(texts).flatten().value_counts().flatten()
        yield pa.record_batch(
            {"word": words, "ending": _endings(words), "count": counts}
        )


def _select_most_common_words(
    counts_df: DataFrame, limit: int, state_count: float
) -> pa.Table:
    """Return the end-of-text token, then the most frequent words. A histogram of counts determines the cutoff."""
    max_length = F.when(F.col("count") >= state_count, _MAX_HEAD_WORD_LENGTH).otherwise(
        _MAX_COMMON_WORD_LENGTH
    )
    eligible_df = counts_df.filter(F.octet_length("word") <= max_length)
    histogram = (
        eligible_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(limit)
    )
    cutoff_index = np.searchsorted(
        np.cumsum([num_words for _, num_words in histogram]), limit
    )
    min_count = histogram[cutoff_index]["count"] if cutoff_index < len(histogram) else 0
    frequent_df = eligible_df.filter(
        (F.col("count") >= min_count) | (F.col("word") == "")
    )
    return (
        frequent_df.orderBy(F.col("word") != "", F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _build_lexicon(
    counts_df: DataFrame,
    state_words: int,
    common_words: int,
    state_count: float = math.inf,
    *,
    head_words: int,
) -> tuple[_Lexicon, DataFrame | None]:
    """Return the lexicon for ``counts_df`` and the frequent words that do not fit in its head (None if all fit).

    For a model saved without a ``state_count``, only the top ``state_words`` words have their own emissions.
    """
    frequent_df = counts_df.filter(
        (F.col("count") >= state_count) | (F.col("word") == "")
    )
    num_frequent, num_eligible = frequent_df.agg(
        F.count("*"), F.count_if(F.octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    ).first()
    head_size = min(head_words, max(state_words, num_eligible))
    common = _select_most_common_words(
        counts_df,
        head_size if num_eligible > head_size else max(common_words, head_size),
        state_count,
    )
    symbols = common["ending"].to_numpy().copy()
    word_counts = common["count"].to_numpy()
    head_masses = word_counts[:head_size] + 1
    class_stats = np.zeros((NUM_SUFFIX_CLASSES, 2), np.int64)
    for suffix_class, *stats in (
        counts_df.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_stats[suffix_class] = stats
    # Out-of-vocabulary words get a pseudocount of one per class seen in training, and share one across all other classes.
    oov_masses = np.where(class_stats.any(axis=1), 1, 1 / NUM_SUFFIX_CLASSES)
    class_masses = (
        oov_masses
        + class_stats.sum(axis=1)
        - np.bincount(symbols[: len(head_masses)], head_masses, NUM_SUFFIX_CLASSES)
    )
    tail_df = None
    if num_frequent > min(num_eligible, head_size):
        head_df = counts_df.sparkSession.createDataFrame(
            common.select(["word"])[:head_size]
        )
        tail_df = frequent_df.join(head_df, "word", "left_anti").selectExpr(
            "word", "ending", "count + 1 AS mass"
        )
        for suffix_class, mass in tail_df.groupBy("ending").sum("mass").collect():
            class_masses[suffix_class] -= mass
    symbols[: len(head_masses)] = NUM_SUFFIX_CLASSES + np.arange(len(head_masses))
    masses = np.append(class_masses, head_masses)
    num_tokens, vocab_size = class_stats.sum(axis=0).tolist()
    return (
        _Lexicon(
            common["word"].combine_chunks(),
            word_counts,
            symbols,
            masses,
            num_tokens,
            vocab_size,
            state_count,
        ),
        tail_df,
    )


def _encode(
    lexicon: _Lexicon, has_tail: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's symbols, sum of log10(count + 1) over common words, rare words and task-local block index."""
    bytes_processed = 0
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    symbol_lookup = np.append(lexicon.symbols, 0).astype(np.uint32)
    for batch in batches:
        for start, end in block_bounds(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_AT_ONCE
        ):
            docs = batch[start:end]
            tokens = _tokenize(docs["text"])
            words, bounds = tokens.flatten(), tokens.offsets.to_numpy()
            lexicon_indices = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
            symbols, rare_positions = symbol_lookup[lexicon_indices], np.flatnonzero(
                lexicon_indices < 0
            )
            rare_words = words.take(rare_positions)
            symbols[rare_positions] = _endings(rare_words) + UNRESOLVED_FLAG * has_tail
            bytes_processed += docs.nbytes
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "held_out": docs["held_out"],
                    "symbols": pa.array(
                        [
                            doc_symbols.tobytes()
                            for doc_symbols in np.split(symbols, bounds[1:-1])
                        ]
                    ),
                    "log_counts": np.add.reduceat(
                        log_counts[lexicon_indices], bounds[:-1]
                    ),
                    "n_common": np.add.reduceat(
                        lexicon_indices >= 0, bounds[:-1], dtype=np.int64
                    ),
                    "rare": pa.ListArray.from_arrays(
                        rare_positions.searchsorted(bounds), rare_words
                    ),
                    "block": np.full(
                        len(docs), bytes_processed // TEXT_BYTES_PER_BLOCK
                    ),
                }
            )


def _to_sequences(encoded: pa.Array) -> Sequences:
    """Return a zero-copy view of the symbols in the Arrow buffer."""
    _, offsets, data = encoded.buffers()
    bounds = (
        np.frombuffer(offsets, np.int32, encoded.offset + len(encoded) + 1)[
            encoded.offset :
        ].astype(np.int64)
        // 4
    )
    return Sequences(
        np.frombuffer(data, np.uint32, bounds[-1]), bounds[:-1], np.diff(bounds)
    )


def _batch_by_length(
    batches: Iterable[pa.RecordBatch], length_threshold: int
) -> Iterator[Sequences]:
    """Yield each batch's short texts immediately, and buffer long texts across batches to yield them together."""
    buffered = []
    for batch in batches:
        symbols, starts, lengths = _to_sequences(batch["symbols"])
        is_long = lengths > length_threshold
        if not is_long.all():
            yield Sequences(symbols, starts[~is_long], lengths[~is_long])
        if is_long.any():
            buffered.append(batch["symbols"].filter(is_long))
        if sum(texts.nbytes for texts in buffered) > 4 * _MAX_BUFFERED_TOKENS:
            yield _to_sequences(pa.concat_arrays(buffered))
            buffered = []
    if buffered:
        yield _to_sequences(pa.concat_arrays(buffered))


class _Model(NamedTuple):
    """HMM probabilities or expected counts, split into the in-memory ``head`` and the distributed ``tail`` emissions."""

    head: Markov
    tail: EmissionTable


def _compute_expected_counts(
    training_data: Encoded, model: _Model, span: int
) -> tuple[_Model, float]:
    """Run the E-step and return the expected counts and the log10 likelihood.

    Each task computes partial sums, which Spark aggregates by ``row`` for the head and by ``word`` for the tail.
    Row 0 carries the log likelihood.
    """
    head = model.head
    state_cols = [f"state_{state}" for state in range(len(model.head.start))]
    num_head_rows = 2 + len(head.transition) + len(head.emission)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch], words: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((num_head_rows + len(words), len(state_cols)))
        e_step = ExpectationStep(
            Markov.of_rows(partial_counts[1:]),
            head._replace(emission=extended(head.emission, words)),
            span,
        )
        partial_counts[0, 0] = sum(map(e_step.add, _batch_by_length(batches, 2 * span)))
        tail_words = words["word"].combine_chunks()
        for offset in range(0, len(partial_counts), _SUMS_PER_BATCH):
            nonzero_rows = offset + np.flatnonzero(
                partial_counts[offset : offset + _SUMS_PER_BATCH].any(axis=1)
            )
            in_tail = nonzero_rows >= num_head_rows
            keys = {
                "row": pa.array(nonzero_rows, mask=in_tail),
                "word": tail_words.take(
                    pa.array(nonzero_rows - num_head_rows, mask=~in_tail)
                ),
            }
            yield pa.record_batch(
                keys | dict(zip(state_cols, partial_counts[nonzero_rows].T))
            )

    schema = ", ".join(
        ["row bigint, word string", *(f"{col_name} double" for col_name in state_cols)]
    )
    tail = model.tail
    key_cols = ["row"] if model.tail.rows is None else ["row", "word"]
    # Keys are unique within a block, so map-side aggregation before the shuffle would have nothing to combine.
    sums_df = (
        tail.over_blocks(training_data, compute_partial_counts, schema)
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .sum(*state_cols)
        .toDF(*key_cols, *state_cols)
    )
    if tail.rows is not None:
        sums_df = stage(sums_df, "expected-counts")
        tail = tail.counted(
            sums_df.select("word", F.array(*state_cols).alias("by_state"))
        )
    head_sums_df = sums_df.filter("row IS NOT NULL").drop("word")
    head_sums = head_sums_df.toArrow()
    # Otherwise Spark keeps every iteration's shuffle files until the driver runs garbage collection.
    head_sums_df.rdd.cleanShuffleDependencies(blocking=True)
    totals = np.zeros((num_head_rows, len(state_cols)))
    totals[head_sums["row"].to_numpy()] = np.column_stack(head_sums.columns[1:])
    return _Model(Markov.of_rows(totals[1:]), tail), float(totals[0, 0])


def _normalise_model(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray, tail: EmissionTable
) -> _Model:
    tail = tail.stored()
    totals = emission.sum(axis=0) + tail.totals(len(start))
    head = Markov(
        start / start.sum(),
        transition / transition.sum(axis=1)[:, None],
        emission / totals,
    )
    return _Model(head, tail.divided(totals))


def _run_m_step(counts: _Model, masses: np.ndarray) -> _Model:
    """Run the M-step, with smoothing so that no text has zero probability."""
    start, transition, emission_counts = counts.head
    state_totals = emission_counts.sum(axis=0) + counts.tail.totals(len(start)) + 1
    prior = _SMOOTHING * state_totals / state_totals.sum()
    smoothed_counts = emission_counts + prior
    emission = (
        masses[:, None] * smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return _normalise_model(
        start + 0.1, transition + 0.1, emission, counts.tail.shared_out(prior)
    )


def _initialise_model(
    lexicon: _Lexicon, tail_words_df: DataFrame | None, settings: MarkovTrainingSettings
) -> _Model:
    """Build a seeded random initial model.

    Half of the states are sticky (high self-transition probability) and capture language and style. The others switch
    frequently and capture word order. Suffix classes and the top ``state_words`` words get random emission weights.
    Every other word starts with the weights of its suffix class, whether it is in the head or the tail.
    """
    rng = np.random.default_rng(settings.seed)
    num_states = settings.states
    num_fast_states = settings.states // 2
    num_sampled = min(len(lexicon.masses), NUM_SUFFIX_CLASSES + settings.state_words)
    emission_weights = rng.gamma(1.0, 100.0, (num_sampled, num_states))
    transition = np.eye(num_states)
    transition[:num_fast_states, :num_fast_states] = (
        rng.dirichlet(np.full(num_fast_states, 0.3), num_fast_states)
        * (1 - np.eye(num_fast_states))
        + 0.02
    )
    transition = (1 - _INITIAL_JUMP_PROBABILITY) * transition / transition.sum(
        axis=1, keepdims=True
    ) + _INITIAL_JUMP_PROBABILITY / num_states
    if len(
        remaining_head_words := lexicon.words[
            settings.state_words : len(lexicon.masses) - NUM_SUFFIX_CLASSES
        ]
    ):
        emission_weights = np.vstack(
            [emission_weights, emission_weights[_endings(remaining_head_words)]]
        )
    if tail_words_df is not None:
        class_weights = list(enumerate(emission_weights[:NUM_SUFFIX_CLASSES]))
        class_weights_df = create_small_df(
            tail_words_df.sparkSession,
            class_weights,
            "ending int, by_state array<double>",
        )
        tail_words_df = tail_words_df.join(
            F.broadcast(class_weights_df), "ending"
        ).drop("ending")
    return _run_m_step(
        _Model(
            Markov(np.ones(num_states), 1000 * transition, emission_weights),
            EmissionTable(tail_words_df),
        ),
        lexicon.masses,
    )


def _extrapolate_model(previous: _Model, updated: _Model, stride: float) -> _Model:
    """Scale the step from ``previous`` to ``updated`` by ``stride`` in log-probability space."""
    transition, emission = (
        old * (new / old) ** stride
        for old, new in zip(previous.head[1:], updated.head[1:])
    )
    return _normalise_model(
        updated.head.start, transition, emission, updated.tail.beyond(stride)
    )


def _train(
    training_data: Encoded,
    initial_model: _Model,
    lexicon: _Lexicon,
    settings: MarkovTrainingSettings,
) -> tuple[_Model, list[float]]:
    """Train with over-relaxed Baum-Welch (Salakhutdinov and Roweis, 2003), extrapolating past each estimate.

    If an extrapolated model lowers the likelihood, that iteration is discarded and training falls back to standard steps.
    """
    candidate = estimate = initial_model
    curve, stride = [], settings.stride
    for _ in range(settings.iterations):
        counts, log_likelihood = _compute_expected_counts(
            training_data, candidate, settings.span
        )
        mean_log_likelihood = log_likelihood / max(lexicon.tokens, 1)
        improvement = mean_log_likelihood - curve[-1] if curve else math.inf
        if improvement < 0 and candidate is not estimate:
            candidate, stride = estimate, 1
            continue
        curve.append(mean_log_likelihood)
        estimate = _run_m_step(counts, lexicon.masses)
        if improvement < settings.tolerance:
            break
        # The first update mostly removes initialisation noise, so its direction is not worth extrapolating.
        candidate = (
            _extrapolate_model(candidate, estimate, stride)
            if stride > 1 and len(curve) > 1
            else estimate
        )
    return estimate, curve


def _score(
    per_count: Markov, batches: Iterable[pa.RecordBatch], words: pa.Table
) -> Iterator[pa.RecordBatch]:
    chain = per_count._replace(emission=extended(per_count.emission, words))
    for batch in batches:
        sequences = _to_sequences(batch["symbols"])
        with_lengths = batch.drop_columns("symbols").append_column(
            "n_tokens", pa.array(sequences.lengths)
        )
        yield with_lengths.append_column(
            "log_chain", pa.array(log10_likelihoods(chain, sequences))
        )


def _aggregate_rare_words(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """For each row, count the rare words seen in training and sum their log10(count + 1)."""
    rare_df = encoded_df.select("row", "held_out", F.explode("rare").alias("word"))
    # Words frequent in training are already in the lexicon unless too long, so only held-out or long words can be hot keys.
    skew_candidates_df = rare_df.filter(
        F.col("held_out") | (F.octet_length("word") > _MAX_COMMON_WORD_LENGTH)
    )
    matched_df = salted_join(
        counts_df,
        rare_df.drop("held_out"),
        ["word"],
        "inner",
        skew_candidates_df.groupBy("word").count(),
    )
    return matched_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )


def _prepare_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return docs.select(
        "doc_id", is_held_out, F.coalesce("text", F.lit("")).alias("text")
    )


def _encode_texts(texts: DataFrame, lexicon: _Lexicon, tail: EmissionTable) -> Encoded:
    encode = partial(_encode, lexicon, tail.rows is not None)
    encoded_df = texts.mapInArrow(
        encode, f"{texts.drop('text').schema.toDDL()}, {_ENCODED_SCHEMA}"
    )
    id_cols = {
        "row": F.monotonically_increasing_id(),
        "block": F.col("block") * 2**32 + F.spark_partition_id(),
    }
    return tail.localised(
        stage(encoded_df.withColumns(id_cols), "symbols"), len(lexicon.masses)
    )


def _fit(
    texts: DataFrame, settings: MarkovTrainingSettings
) -> tuple[CorpusModel, Encoded]:
    """Fit a model on the texts that are not held out, and return it along with all texts encoded as symbols."""
    partial_counts_df = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_words, "word string, ending int, count bigint")
    )
    counts_df = stage(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    lexicon_params = settings.state_words, settings.common_words, settings.state_count
    lexicon, tail_words_df = _build_lexicon(
        counts_df, *lexicon_params, head_words=settings.head_words
    )
    initial_model = _initialise_model(lexicon, tail_words_df, settings)
    encoded = _encode_texts(texts, lexicon, initial_model.tail)

    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(1, round(lexicon.tokens / _TOKENS_PER_TASK / num_cores))
    training_df = (
        encoded.texts.filter("NOT held_out")
        .select("block", "symbols")
        .coalesce(tasks_per_core * num_cores)
    )
    (chain, tail), curve = _train(
        encoded._replace(texts=training_df), initial_model, lexicon, settings
    )
    return CorpusModel(counts_df, lexicon, chain, curve, tail), encoded


def _compute_scores(model: CorpusModel, encoded: Encoded) -> DataFrame:
    (counts_df, lexicon, chain, _, tail), encoded_df = model, encoded.texts
    # Dividing each emission by its symbol's mass leaves a per-word factor of count + 1, as in the base score.
    per_count = chain._replace(
        emission=chain.emission / np.maximum(lexicon.masses, 1)[:, None]
    )
    schema = f"{encoded_df.drop('rare', 'symbols').schema.toDDL()}, n_tokens bigint, log_chain double"
    scoring_input = encoded._replace(texts=encoded_df.drop("rare"))
    scored_df = tail.per_mass().over_blocks(
        scoring_input, partial(_score, per_count), schema
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    score = log_counts + F.col("log_chain")
    return scored_df.join(
        _aggregate_rare_words(encoded_df, counts_df), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(lexicon.tokens + lexicon.distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: MarkovTrainingSettings = MarkovTrainingSettings(),
) -> DataFrame:
    """Train a model on the rows where ``held_out`` is not true, then score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one unigram model), ``score`` (under the hidden Markov model) and per-token ``perplexity``.

    A null or empty text has only the end-of-text token. Rows with null ids are scored normally. Duplicate rows all
    count in training and each produce an output row. With no training data, all tokens are unknown and ``base_score``
    is 0. Empty input gives an empty result, and other columns are ignored. Each text is modelled as a single sequence
    regardless of length, in both training and scoring.
    """
    return _compute_scores(*_fit(_prepare_texts(docs, held_out), settings))


def fit_corpus_model(
    docs: DataFrame, settings: MarkovTrainingSettings = MarkovTrainingSettings()
) -> CorpusModel:
    """Train on all of ``docs`` as ``score_documents`` does, e.g. on a trusted reference corpus to score others against."""
    model, _ = _fit(_prepare_texts(docs, F.lit(False)), settings)
    return model


def score_with_model(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score ``docs`` with a pretrained model. Returns the columns of ``score_documents`` except ``held_out``."""
    return _compute_scores(
        model,
        _encode_texts(_prepare_texts(docs, F.lit(True)), model.lexicon, model.tail),
    ).drop("held_out")
