"""Sampling with replacement for bootstrap confidence intervals and random oversampling.

Draw counts are sampled hierarchically instead of one draw at a time. Sampling units are hashed by content to the
leaves of a tree. The root splits all draws among its branches with one weighted multinomial sample, and each branch
recursively does the same. This has exactly the distribution of independent draws, its cost does not depend on the
number of draws, and a task processes only one node's few hundred branches at a time. Each node seeds its own random
generator, so the result does not depend on data layout or task retries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.evaluation import once
from pricesift.operators.sampling import LABEL, SEED, repeat_rows
from pricesift.session import materialize

BRANCHES = 256


@dataclass(frozen=True)
class BootstrapSettings:
    """Percentile bootstrap settings: the number of ``resamples``, the confidence ``level`` and the random ``seed``."""

    resamples: int = 1000
    level: float = 0.95
    seed: int = SEED

    def __post_init__(self):
        if self.resamples < 2 or not 0 < self.level < 1:
            raise InputError(
                "A bootstrap needs at least two resamples, and a level between 0 and 1."
            )

    @property
    def end_rank(self) -> int:
        """The 1-based rank of each interval bound, counted from its own tail: 25 for 95% of 1000 resamples."""
        return math.ceil(self.resamples * (1 - Fraction(str(self.level))) / 2)


def _sample_branch_counts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Sample each branch's draw counts per resample, given each node's seed, draw counts and branch weights."""
    for batch in batches:
        for seed, draws, weights in zip(*batch):
            rng = np.random.default_rng(seed.as_py() % 2**64)
            weights = weights.values.to_numpy()
            counts = rng.multinomial(draws.values.to_numpy(), weights / weights.sum()).T
            by_branch = pa.ListArray.from_arrays(
                np.arange(len(counts) + 1) * len(draws), counts.ravel()
            )
            yield pa.ListArray.from_arrays([0, len(counts)], by_branch)


def with_draw_counts(
    units: DataFrame,
    group: Sequence[str] = (),
    resamples: int = 1,
    draws: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``drawn``: the number of times each of the distinct ``units`` is sampled from its ``group``, per resample.

    A unit represents ``weight`` identical observations and is sampled in proportion to that weight. ``draws`` is the
    sample size per group and resample, and defaults to the group's total weight. Units without a positive weight
    are dropped.
    """
    members_df = materialize(
        units.filter("weight > 0").select(
            F.struct(F.lit(seed), *group).alias("urn"),
            F.xxhash64(F.lit(seed), "*").alias("node"),
            F.struct("*").alias("member"),
            F.col("weight").cast("bigint"),
        )
    )
    max_group_size = (
        members_df.groupBy("urn").count().agg(F.max("count")).first()[0] or 0
    )
    num_buckets = 1
    while num_buckets * BRANCHES < max_group_size:
        num_buckets *= BRANCHES

    def allocate_draws(children_df: DataFrame, num_parents: int) -> DataFrame:
        """Return ``urn``, ``member`` and ``drawn`` for each child, hashed into ``num_parents`` nodes per group."""
        branches = F.sort_array(F.collect_list(F.struct("member", "weight"))).alias(
            "branches"
        )
        parents_df = children_df.groupBy(
            "urn", F.pmod("node", F.lit(num_parents)).alias("node")
        )
        parents_df = parents_df.agg(F.sum("weight").alias("weight"), branches)
        if num_parents == 1:
            total_draws = (
                F.col("weight") if draws is None else F.lit(draws).cast("bigint")
            )
            parents_df = parents_df.withColumn(
                "drawn", F.array_repeat(total_draws, resamples)
            )
        else:
            parent_draws_df = allocate_draws(
                parents_df.withColumn("member", F.col("node")), num_parents // BRANCHES
            )
            parents_df = parents_df.join(
                parent_draws_df.withColumnRenamed("member", "node").hint("merge"),
                ["urn", "node"],
            )
        node_seed = F.xxhash64("urn", "node", F.lit(num_parents))
        counts = F.arrow_udf(_sample_branch_counts, "array<array<bigint>>")(
            node_seed, "drawn", "branches.weight"
        )
        return parents_df.select(
            "urn", F.inline(F.arrays_zip("branches.member", counts))
        ).toDF("urn", "member", "drawn")

    return allocate_draws(members_df, num_buckets).select("member.*", "drawn")


def bootstrap_means(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Compute ``count``, ``total`` and ``mean`` of an integer ``value`` per ``group``, with a bootstrap interval.

    ``interval_low``, ``interval_high`` and ``std_error`` describe the means of resamples that each draw ``count`` rows
    with replacement. Rows with equal values are collapsed into one weighted unit, so only one aggregation scans the
    input. Null values are ignored.
    """
    units_df = (
        rows.filter(F.isnotnull(value))
        .groupBy(*group, value)
        .agg(F.count("*").alias("weight"))
    )
    draw_counts_df = with_draw_counts(
        units_df, group, settings.resamples, seed=settings.seed
    )
    resamples_df = draw_counts_df.select(
        *units_df.columns, F.posexplode("drawn").alias("resample", "times")
    )
    means_df = resamples_df.groupBy(*group, "resample").agg(
        F.sum("weight").alias("count"),
        F.sum(F.col(value) * F.col("weight")).alias("total"),
        (F.sum(F.col(value) * F.col("times")) / F.sum("weight")).alias("mean"),
    )
    sorted_means_df = means_df.groupBy(*group, "count", "total").agg(
        F.sort_array(F.collect_list("mean")).alias("means")
    )

    # Sum the means in sorted order so that the floating-point result does not depend on partitioning.
    grand_mean = (
        F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
        / settings.resamples
    )
    sum_of_squares = F.aggregate(
        "means", F.lit(0.0), lambda acc, mean: acc + (mean - F.col("centre")) ** 2
    )
    return sorted_means_df.withColumn("centre", once(grand_mean)).select(
        *group,
        "count",
        "total",
        (F.col("total") / F.col("count")).alias("mean"),
        F.element_at("means", settings.end_rank).alias("interval_low"),
        F.element_at("means", -settings.end_rank).alias("interval_high"),
        F.sqrt(sum_of_squares / (settings.resamples - 1)).alias("std_error"),
    )


def oversample_by_draws(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Oversample like ``sampling.oversample``, but draw each added copy independently, so ``copies`` varies by row."""
    class_counts = dict(rows.groupBy(LABEL).count().collect()) or {0: 1}
    minority_label = min(class_counts, key=class_counts.get)
    units_df = rows.filter(F.col(LABEL) == minority_label).select(
        "row_id", F.lit(1).alias("weight")
    )
    draw_counts_df = with_draw_counts(
        units_df,
        draws=max(class_counts.values()) - class_counts[minority_label],
        seed=seed,
    )
    copies_df = draw_counts_df.select(
        "row_id", (F.col("drawn")[0] + 1).cast("int").alias("copies")
    )
    minority_df = rows.filter(F.col(LABEL) == minority_label).join(copies_df, "row_id")
    combined_df = (
        rows.filter(F.col(LABEL) != minority_label)
        .withColumn("copies", F.lit(1))
        .unionByName(minority_df)
    )
    return repeat_rows(
        combined_df,
        math.ceil(max(class_counts.values()) / class_counts[minority_label]),
    )
