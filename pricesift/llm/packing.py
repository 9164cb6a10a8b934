"""Build training batches using length buckets whose boundaries minimise padding."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm.rows import append_text_features
from pricesift.operators.ordering import with_row_index
from pricesift.session import materialize, create_small_df

_PLAN_SCHEMA = "n_tokens int, bucket int, padded_length int, capacity int, first_position bigint, first_batch bigint"


@dataclass(frozen=True)
class Packing:
    """Batching limits: ``max_length`` tokens per sequence, ``buckets`` length buckets, ``token_budget`` tokens per batch."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65536
    seed: int = 42

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise InputError(
                "Packing needs at least one bucket, and a token budget that holds the longest sequence."
            )


def _compute_next_bucket_costs(
    costs: list[int], cumulative_counts: list[int], lengths: list[int]
) -> tuple[list[int], list[int]]:
    """For each prefix of ``lengths``, return the minimum padded size with one more bucket, and that bucket's start index.

    Uses the convex hull trick: each candidate start is a linear function of the bucket's length. Slopes decrease and
    lengths increase, so the best start is always at the front of the lower envelope, and the step takes linear time.
    """

    def is_dominated(first: int, middle: int, last: int) -> bool:
        cost_delta = costs[middle] - costs[first]
        count_delta = cumulative_counts[middle] - cumulative_counts[first]
        return (costs[last] - costs[first]) * count_delta <= cost_delta * (
            cumulative_counts[last] - cumulative_counts[first]
        )

    def compute_cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (
            cumulative_counts[end] - cumulative_counts[start]
        )

    envelope = deque([0])
    next_costs = [0]
    starts = [0]
    for end in range(1, len(cumulative_counts)):
        while len(envelope) > 1 and compute_cost(envelope[1], end) < compute_cost(
            envelope[0], end
        ):
            envelope.popleft()
        next_costs.append(compute_cost(envelope[0], end))
        starts.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return next_costs, starts


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to ``max_buckets`` ascending boundaries that minimise the cost of padding each sequence to the next one."""
    lengths = sorted(histogram)
    cumulative_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [count * length for count, length in zip(cumulative_counts, [0, *lengths])]
    backpointers = [[0] * len(cumulative_counts)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        costs, starts = _compute_next_bucket_costs(costs, cumulative_counts, lengths)
        backpointers.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _build_bucket_plan(histogram: Mapping[int, int], settings: Packing) -> list[tuple]:
    """Return one ``_PLAN_SCHEMA`` row per distinct sequence length, so at most ``max_length`` rows."""
    plan, first_position, first_batch, prev_boundary = [], 0, 0, 0
    for bucket, boundary in enumerate(
        find_optimal_boundaries(histogram, settings.buckets)
    ):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        capacity, count = settings.token_budget // boundary, sum(
            map(histogram.get, lengths)
        )
        plan += [
            (length, bucket, boundary, capacity, first_position, first_batch)
            for length in lengths
        ]
        first_position, first_batch, prev_boundary = (
            first_position + count,
            first_batch + (count + capacity - 1) // capacity,
            boundary,
        )
    return plan


def _starts(total_tokens: Column, max_length: int) -> Column:
    return F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length))


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    totals_df = docs.select(
        "doc_id", F.col("n_tokens").cast("bigint").alias("total")
    ).filter("total > 0")
    pieces_df = totals_df.select(
        "*",
        F.posexplode(_starts(F.col("total"), max_length)).alias("piece", "token_start"),
    )
    length = F.least(F.col("total") - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    return pieces_df.select("doc_id", "piece", "token_start", length.alias("n_tokens"))


def _assign_batch_slots(sequences_df: DataFrame, settings: Packing) -> DataFrame:
    """Append ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to each sequence, based on its ``n_tokens``."""
    # The unique row id is a tiebreaker that lets range partitioning split even exact duplicates across partitions.
    indexed_df = materialize(
        sequences_df.withColumn("row", F.monotonically_increasing_id())
    )
    histogram = dict(indexed_df.groupBy("n_tokens").count().collect())
    plan_df = F.broadcast(
        create_small_df(
            sequences_df.sparkSession,
            _build_bucket_plan(histogram, settings),
            _PLAN_SCHEMA,
        )
    )

    bucketed_df = indexed_df.join(plan_df.select("n_tokens", "bucket"), "n_tokens")
    bucketed_df = bucketed_df.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "doc_id", "piece")
    )
    ranked_df = with_row_index(
        bucketed_df, ["bucket", "draw", *sequences_df.columns, "row"], "position"
    )
    return ranked_df.join(plan_df.drop("bucket"), "n_tokens").selectExpr(
        *sequences_df.columns,
        "bucket",
        "padded_length",
        "first_batch + (position - first_position) DIV capacity AS batch_id",
        "int((position - first_position) % capacity) AS slot",
    )


def with_word_token_count(docs: DataFrame) -> DataFrame:
    """Append ``n_tokens``: the number of ASCII-whitespace-separated words plus one end token. A null text counts as 1."""
    return append_text_features(
        docs, "text", "n_tokens bigint", lambda text: (len(text.split()) + 1,)
    )


def assign_bucket_batches(docs: DataFrame, settings: Packing = Packing()) -> DataFrame:
    """Assign documents to length-bucketed batches, given their ``doc_id`` and ``n_tokens`` from any tokenizer.

    Documents longer than ``max_length`` are split into pieces, never truncated. Returns one row per piece: ``doc_id``,
    ``piece``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. Each batch holds
    sequences from one bucket in seeded random order, and fits the token budget including padding. Only a bucket's last
    batch can be partially filled. Batch ids are consecutive, and the result is independent of input partitioning.

    Documents with a null or non-positive length are dropped. Rows with null ids and duplicate rows are kept, and each
    gets its own slot. Empty input produces no batches, and other columns are ignored.
    """
    return _assign_batch_slots(
        _split_into_sequences(docs, settings.max_length), settings
    )


def build_token_batches(
    docs: DataFrame, pad_id: int, settings: Packing = Packing()
) -> DataFrame:
    """Build padded training batches from each document's ``doc_id`` and token ``ids``, as in ``assign_bucket_batches``.

    Returns one row per batch: ``batch_id``, ``bucket``, ``padded_length`` and ``sequences`` in slot order, each with
    ``doc_id``, ``piece``, ``n_tokens`` and ``ids`` right-padded with ``pad_id``. The token budget bounds the row size.

    Documents with null or empty ``ids`` are dropped. Other edge cases are handled as in ``assign_bucket_batches``.
    """
    starts = _starts(F.size("ids"), settings.max_length)
    pieces = F.when(
        F.size("ids") > 0,
        F.transform(
            starts, lambda start: F.slice("ids", start + 1, settings.max_length)
        ),
    )
    pieces_df = docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids"))
    assigned_df = _assign_batch_slots(
        pieces_df.select("doc_id", "piece", F.size("ids").alias("n_tokens"), "ids"),
        settings,
    )

    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    )
    sequence = F.struct("doc_id", "piece", "n_tokens", padded_ids.alias("ids")).alias(
        "sequence"
    )
    sorted_sequences = F.sort_array(F.collect_list(F.struct("slot", sequence)))[
        "sequence"
    ]
    return assigned_df.groupBy("batch_id", "bucket", "padded_length").agg(
        sorted_sequences.alias("sequences")
    )
