"""Dataset splits, cross-validation folds and class balancing with exact sizes.

Sampling compares a seeded hash of each key with the hash at an exact rank. Row assignment is therefore a projection
that needs no shuffle and is deterministic across storage layouts and task retries.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import to_indicator
from pricesift.operators.quantiles import values_at_ranks

SEED = 42
LABEL = "match_with_user"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNSEEN = "unseen"
# Each fraction applies to the remainder after the preceding splits. Sizes are rounded up.
HOLD_OUT = {TEST: Fraction(1, 5)}
HOLD_OUT_WITH_VALIDATION = {TEST: Fraction(1, 5), VALIDATION: Fraction(1, 10)}

COPIES_PER_CHUNK = 1000


def draw(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash a 64-bit key to a pseudo-random number. The hash is a bijection, so distinct keys never collide."""
    return F.xxhash64(F.lit(salt), F.lit(seed), F.col(key).cast("bigint"))


def _split(
    rows: DataFrame,
    sampling_units: DataFrame,
    key: str,
    shares: Mapping[str, Fraction],
    seed: int,
) -> DataFrame:
    def get_cutoff_ranks(count: int) -> list[int]:
        cumulative_sizes = accumulate(
            shares.values(),
            lambda acc, share: acc + math.ceil((count - acc) * share),
            initial=0,
        )
        return [size - 1 for size in cumulative_sizes][1:]

    key_hash = draw(key, "split", seed)
    hashes = sampling_units.select(F.lit(0).alias("group"), key_hash.alias("value"))
    split_cases = [
        F.when(key_hash <= ranked.at[rank], name)
        for ranked in values_at_ranks(
            hashes, lambda group, sizes: get_cutoff_ranks(sizes[group])
        ).values()
        for name, rank in zip(shares, get_cutoff_ranks(ranked.count))
    ]
    return rows.withColumn("split", F.coalesce(*split_cases, F.lit(TRAIN)))


def split_rows(
    rows: DataFrame, shares: Mapping[str, Fraction] = HOLD_OUT, seed: int = SEED
) -> DataFrame:
    """Add ``split``, randomly holding out exact ``shares`` of the rows by ``row_id``. The remainder is ``train``."""
    return _split(rows, rows, "row_id", shares, seed)


def split_pages(
    rows: DataFrame, shares: Mapping[str, Fraction] = HOLD_OUT, seed: int = SEED
) -> DataFrame:
    """Add ``split``, randomly holding out exact ``shares`` of the pages so that no page spans multiple splits."""
    return _split(
        rows, rows.select("raw_data_id").distinct(), "raw_data_id", shares, seed
    )


def split_shops_and_pages(
    rows: DataFrame, unseen_share: Fraction = Fraction(1, 5), seed: int = SEED
) -> DataFrame:
    """Add ``split``, randomly holding out an exact share of domains as ``unseen`` and splitting the rest by page.

    A null ``domain`` does not identify a shop, so it is never assigned to ``unseen``.
    """
    has_shop = F.col("domain").isNotNull()
    keyed = rows.withColumn("_shop", F.xxhash64("domain"))
    shop_split = _split(
        keyed,
        keyed.filter(has_shop).select("_shop").distinct(),
        "_shop",
        {UNSEEN: unseen_share},
        seed,
    )
    flagged = shop_split.withColumn(
        "_shop", F.when(has_shop & (F.col("split") == UNSEEN), UNSEEN)
    )
    pages = flagged.filter("_shop IS NULL").select("raw_data_id").distinct()
    page_split = _split(flagged, pages, "raw_data_id", HOLD_OUT, seed)
    return page_split.withColumn("split", F.coalesce("_shop", "split")).drop("_shop")


def part(rows: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return rows.filter(F.col("split") == split)


def assign_folds(rows: DataFrame, num_folds: int = 3) -> DataFrame:
    """Add a stratified ``fold`` by dividing each label's rows into contiguous ranges in ``row_id`` order.

    Range sizes match a round-robin assignment of all rows sorted by label. Fold sizes therefore differ by at most
    one, both overall and within each label.
    """

    def get_start_ranks(label: int, sizes: Mapping[int, int]) -> list[int]:
        offset = sum(size for other_label, size in sizes.items() if other_label < label)
        fold_indices = (
            range(fold, offset + sizes[label], num_folds)
            for fold in range(num_folds - 1)
        )
        starts = accumulate(
            len(indices) - bisect_left(indices, offset) for indices in fold_indices
        )
        return [start for start in starts if start < sizes[label]]

    label_stats = values_at_ranks(
        rows.select(F.col(LABEL).alias("group"), F.col("row_id").alias("value")),
        get_start_ranks,
    )
    sizes = {label: ranked.count for label, ranked in label_stats.items()}
    boundary_indicators = (
        to_indicator((F.col(LABEL) == label) & (F.col("row_id") >= ranked.at[start]))
        for label, ranked in label_stats.items()
        for start in get_start_ranks(label, sizes)
    )
    return rows.withColumn("fold", sum(boundary_indicators, F.lit(0)))


def assign_page_folds(
    rows: DataFrame, num_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign each page to a random ``fold``. Page counts differ by at most one between folds."""

    def get_start_ranks(num_pages: int) -> list[int]:
        starts = (
            math.ceil(Fraction(num_pages * fold, num_folds))
            for fold in range(1, num_folds)
        )
        return [start for start in starts if start < num_pages]

    key_hash = draw("raw_data_id", "fold", seed)
    hashes = (
        rows.select("raw_data_id")
        .distinct()
        .select(F.lit(0).alias("group"), key_hash.alias("value"))
    )
    boundary_indicators = (
        to_indicator(key_hash >= ranked.at[rank])
        for ranked in values_at_ranks(
            hashes, lambda group, sizes: get_start_ranks(sizes[group])
        ).values()
        for rank in get_start_ranks(ranked.count)
    )
    return rows.withColumn("fold", sum(boundary_indicators, F.lit(0)))


def repeat_rows(rows: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row ``copies`` times. Large copy counts are chunked and repartitioned to avoid skew."""
    if max_copies <= COPIES_PER_CHUNK:
        return rows.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
    chunks = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "row_id", "_first"
    )
    chunk_end = F.least(F.col("_first") + (COPIES_PER_CHUNK - 1), "copies")
    return repartitioned.withColumn(
        "copy_no", F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")


def oversample(
    rows: DataFrame, among: Column | None = None, seed: int = SEED
) -> DataFrame:
    """Oversample the minority class to balance the labels, optionally only within rows matching ``among``.

    Minority rows get the same base number of ``copies``, and a random subset gets one extra. Each copy retains all
    original columns and has a 1-based ``copy_no``.
    """

    def get_remainder_ranks(label: int, sizes: Mapping[int, int]) -> list[int]:
        return [remainder] if (remainder := max(sizes.values()) % sizes[label]) else []

    among = F.lit(True) if among is None else among
    key_hash = draw("row_id", "oversample", seed)
    label_stats = values_at_ranks(
        rows.filter(among).select(F.col(LABEL).alias("group"), key_hash.alias("value")),
        get_remainder_ranks,
    )
    sizes = [ranked.count for ranked in label_stats.values()] or [1]
    copies = F.lit(1)
    for label, ranked in label_stats.items():
        label_copies = sum(
            (to_indicator(key_hash < cutoff) for cutoff in ranked.at.values()),
            max(sizes) // ranked.count,
        )
        copies = F.when(among & (F.col(LABEL) == label), label_copies).otherwise(copies)
    return repeat_rows(
        rows.withColumn("copies", copies), math.ceil(max(sizes) / min(sizes))
    )
