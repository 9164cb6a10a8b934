"""Shard vectors by hash prefix and choose the prefixes each query must probe (multi-probe LSH; Lv et al., 2007).

Each bit of a random-hyperplane hash differs between two vectors with probability angle / pi. The angle to a query's
current k-th result therefore gives a probabilistic bound on the Hamming distance to a better neighbour's prefix.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ANGLE_GRID = np.linspace(0, 1, 2**12 + 1)


def augment_to_equal_norm(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale vectors by their norm bound ``max_norm`` and append a component that gives each unit norm.

    For a query padded with a zero, a larger inner product then corresponds to a smaller angle.
    """
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    return np.column_stack(
        [vectors / max_norm, np.sqrt((1 - (norms / max_norm) ** 2).clip(min=0))]
    )


def norm(vector_col: str) -> Column:
    """Return the L2 norm of a vector column, using ``hypot`` to avoid overflow and underflow."""
    return F.aggregate(vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


class PrefixRouter(NamedTuple):
    """Routes vectors with norm up to ``reach`` by a hash prefix of ``bits`` bits.

    A true neighbour's prefix is probed with probability at least ``recall``.
    """

    bits: int
    reach: float
    recall: float
    seed: int

    def prefix(self, is_query: bool) -> Column:
        """Return the hash prefix of ``embedding``, using hyperplanes independent of those within the shards."""

        def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in batches:
                dims = embeddings.value_lengths().to_numpy()
                prefixes = np.zeros(len(embeddings), np.int64)
                for dim in np.unique(dims):
                    vectors = (
                        embeddings.filter(dims == dim)
                        .flatten()
                        .to_numpy()
                        .reshape(-1, dim)
                    )
                    planes = np.random.default_rng([self.seed, 1]).standard_normal(
                        (dim + 1, self.bits)
                    )
                    projections = (
                        vectors @ planes[:-1]
                        if is_query
                        else augment_to_equal_norm(vectors, self.reach) @ planes
                    )
                    prefixes[dims == dim] = (projections > 0) @ (
                        1 << np.arange(self.bits)
                    )
                yield pa.array(prefixes)

        return F.arrow_udf(hash_batches, "bigint")("embedding")

    def least_cosines(self) -> np.ndarray:
        """Return, for each Hamming radius below ``bits``, the minimum cosine at which it meets the target recall."""
        probs = [
            math.comb(self.bits, n)
            * _ANGLE_GRID**n
            * (1 - _ANGLE_GRID) ** (self.bits - n)
            for n in range(self.bits)
        ]
        return np.cos(
            [np.pi * _ANGLE_GRID[cdf >= self.recall].max() for cdf in accumulate(probs)]
        )

    def probes(
        self, queries: DataFrame, min_distance: int, max_distance: int
    ) -> DataFrame:
        """Explode each query into one row per ``prefix`` to probe, within the inclusive Hamming distance range.

        Only prefixes required by the query's minimum score (``floor``) are generated, so finished queries add no rows.
        """

        def get_xor_masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            masks_by_distance = pa.array(
                np.bitwise_count(np.arange(2**self.bits)).argsort(kind="stable")
            )
            yield from map(masks_by_distance.take, batches)

        cosine = F.coalesce(
            F.nanvl(F.try_divide("floor", norm("embedding") * self.reach), F.lit(-1.0)),
            F.lit(-1.0),
        )
        offsets = [
            0,
            *accumulate(
                math.comb(self.bits, distance) for distance in range(self.bits + 1)
            ),
        ]
        num_probes = F.lit(offsets[max_distance + 1])
        for distance, min_cosine in reversed(
            list(enumerate(self.least_cosines()[:max_distance].tolist()))
        ):
            num_probes = F.when(
                F.col("cosine") >= min_cosine, offsets[distance + 1]
            ).otherwise(num_probes)
        pending_df = queries.withColumn("cosine", cosine).filter(
            num_probes > offsets[min_distance]
        )
        probes_df = pending_df.withColumn(
            "probe", F.explode(F.sequence(F.lit(offsets[min_distance]), num_probes - 1))
        )
        probe_prefix = F.col("prefix").bitwiseXOR(
            F.arrow_udf(get_xor_masks, "bigint")("probe")
        )
        return probes_df.withColumn("prefix", probe_prefix).drop("cosine", "probe")
