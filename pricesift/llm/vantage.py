"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node partitions fingerprints by their distance to its vantage point. By the triangle inequality, two fingerprints
within ``radius`` of each other differ by at most ``radius`` in that distance, so only those near the boundary can have
a match across it. Spark evaluates the upper levels, whose leaves are shards that overlap along every boundary. Each
task builds the lower levels for its own shard.

Replication from the overlap compounds at each level and is lower for a smaller radius. A matching pair is within half
the radius in at least one 32-bit half, so there are two upper trees, each measuring distances on one half. The lower
levels use all 64 bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_SIZE = 2**20
_HALF_MASKS = (2**32 - 1, -(2**32))
_MIN_LEVELS = 4
_MAX_LEVELS = 32
# Skip a level if its larger side exceeds this fraction, as it would replicate fingerprints without a useful split.
_USEFUL_SHARE = 0.85
_LEAF_PAIRS = 2**16
_MAX_PENDING_PAIRS = 2**20


class _TreeLevel(NamedTuple):
    """A split that routes distances up to ``boundary`` + overlap to the inner side, and above ``boundary`` to the outer."""

    vantage: int
    boundary: int


def _hamming_distance(vantage: int, mask: int) -> Column:
    return F.expr(f"bit_count((fingerprint ^ bigint('{vantage}')) & {mask}L)")


def _sample_vantage_points(prints: DataFrame) -> list[int]:
    """Sample vantage points, alternating each half's bit parity so the same fingerprints are not in every overlap."""
    sampled = [
        row.fingerprint
        for row in prints.orderBy(F.xxhash64("fingerprint")).take(_MAX_LEVELS)
    ] or [0]
    return [
        vantage
        ^ sum(
            mask & -mask
            for mask in _HALF_MASKS
            if ((vantage & mask) % 2**64).bit_count() % 2 != level % 2
        )
        for level, vantage in enumerate(sampled)
    ]


def _build_upper_levels(
    vantages: list[int], histograms: np.ndarray, overlap: int, shard_size: int
) -> list[_TreeLevel]:
    """Build levels with one vantage point each, using its global distance histogram to balance the split."""
    levels, expected_size = [], histograms[:1].sum()
    for vantage, histogram in zip(vantages, histograms):
        cdf = histogram.cumsum() / max(histogram.sum(), 1)
        larger_fraction = np.maximum(cdf[overlap:], 1 - cdf[: len(cdf) - overlap])
        if larger_fraction.min() <= _USEFUL_SHARE and (
            expected_size > shard_size or len(levels) < _MIN_LEVELS
        ):
            levels.append(_TreeLevel(vantage, int(larger_fraction.argmin())))
            expected_size *= larger_fraction.min()
    return levels


def _descend(
    prints: DataFrame, tree_index: int, levels: list[_TreeLevel], overlap: int
) -> DataFrame:
    sharded_df = prints.withColumn("shard", F.lit(2 + tree_index).cast("bigint"))
    inner = F.col("shard") * 2
    outer = F.col("shard") * 2 + 1
    for vantage, boundary in levels:
        distance = _hamming_distance(vantage, _HALF_MASKS[tree_index])
        children = F.when(distance <= boundary, F.array(inner)).when(
            distance > boundary + overlap, F.array(outer)
        )
        sharded_df = sharded_df.withColumn(
            "shard", F.explode(children.otherwise(F.array(inner, outer)))
        )
    return sharded_df


def _route_to_shards(prints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return one row per fingerprint and assigned shard. Any pair within ``radius`` shares at least one shard."""
    vantages = _sample_vantage_points(prints)
    distances = F.array(
        *(
            _hamming_distance(vantage, mask)
            for mask in _HALF_MASKS
            for vantage in vantages
        )
    )
    histograms = np.zeros((len(_HALF_MASKS), len(vantages), 65))
    for position, distance, count in (
        prints.select(F.posexplode(distances)).groupBy("pos", "col").count().collect()
    ):
        histograms[*divmod(position, len(vantages)), distance] = count
    low_half_df, high_half_df = (
        _descend(
            prints,
            tree_index,
            _build_upper_levels(vantages, tree_histograms, radius // 2, shard_size),
            radius // 2,
        )
        for tree_index, tree_histograms in enumerate(histograms)
    )
    return low_half_df.union(high_half_df)


def _split_skewed_shards(sharded_df: DataFrame, shard_size: int) -> DataFrame:
    """Hash oversized shards into buckets, with one tile per bucket pair, as vantage points cannot split dense clusters."""
    skewed_df = (
        sharded_df.groupBy("shard").count().filter(F.col("count") > 2 * shard_size)
    )
    sized_df = sharded_df.join(
        skewed_df.select("shard", F.ceil(F.col("count") / shard_size).alias("lanes")),
        "shard",
        "left",
    )
    num_buckets = F.coalesce("lanes", F.lit(1))
    bucket = F.pmod(F.xxhash64("fingerprint"), num_buckets)
    paired_df = sized_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    tile = F.least(bucket, "other") * num_buckets + F.greatest(bucket, "other")
    return paired_df.filter((num_buckets == 1) | (bucket != F.col("other"))).select(
        "shard", tile.alias("tile"), "fingerprint"
    )


def _partition_by_boundary(
    indices: np.ndarray, distances: np.ndarray, boundary: int, radius: int
) -> list[np.ndarray]:
    """Return the indices inside and outside the boundary, then the subset of each that could match across it."""
    inside = distances <= boundary
    near = (distances > boundary - radius) & (distances <= boundary + radius)
    return [indices[mask] for mask in (inside, ~inside, inside & near, ~inside & near)]


def find_close_pairs(prints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield all index pairs within ``radius`` as one (2, n) array per leaf. ``prints`` must be distinct and unsigned."""
    all_indices = np.arange(len(prints))
    rng = np.random.default_rng(0)
    stack = [(all_indices, all_indices)]
    while stack:
        points, queries = sorted(stack.pop(), key=len, reverse=True)
        if len(points) * len(queries) <= _LEAF_PAIRS:
            matches = np.flatnonzero(
                np.bitwise_count(prints[queries, None] ^ prints[points]) <= radius
            )
            pairs = np.stack(
                [queries[matches // len(points)], points[matches % len(points)]]
            )
            yield pairs[:, pairs[0] < pairs[1]] if points is queries else pairs
            continue
        vantage = prints[points[rng.integers(len(points))]]
        distances = np.bitwise_count(prints[points] ^ vantage)
        boundary = min(int(np.median(distances)), int(distances.max()) - 1)
        inner, outer, inner_margin, outer_margin = _partition_by_boundary(
            points, distances, boundary, radius
        )
        if points is queries:
            stack += [(inner, inner), (outer, outer), (inner_margin, outer_margin)]
        else:
            query_splits = _partition_by_boundary(
                queries, np.bitwise_count(prints[queries] ^ vantage), boundary, radius
            )
            stack += zip((inner, outer, outer_margin, inner_margin), query_splits)


def _union_components(roots: np.ndarray, pair_batches: list[np.ndarray]) -> np.ndarray:
    """Merge the components connected by ``pair_batches`` and return the smallest index in each element's component."""
    pairs = np.hstack([np.empty((2, 0), int), *pair_batches])
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _spanning_links(prints: np.ndarray, radius: int) -> pa.Table:
    roots = np.arange(len(prints))
    pair_batches = []
    num_pending = 0
    for pairs in find_close_pairs(prints.view(np.uint64), radius):
        pair_batches.append(pairs)
        num_pending += pairs.shape[1] + 1
        if num_pending > _MAX_PENDING_PAIRS:
            roots = _union_components(roots, pair_batches)
            pair_batches = []
            num_pending = 0
    linked = prints[_union_components(roots, pair_batches)]
    return pa.table({"fingerprint": prints, "linked": linked}).filter(prints != linked)


def find_near_duplicate_links(
    prints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Link distinct ``fingerprint`` values into the same connected components as all pairs within ``radius`` bits.

    Each task finds every pair in its shard but emits at most one link per fingerprint. A task holds at most about
    twice ``shard_size`` fingerprints. The setting does not affect the resulting components.
    """
    prints = prints.select("fingerprint")
    tiles_df = _split_skewed_shards(
        _route_to_shards(prints, radius, shard_size), shard_size
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _spanning_links(np.sort(tile["fingerprint"].to_numpy()), radius)

    return tiles_df.groupBy("shard", "tile").applyInArrow(
        find_tile_links, "fingerprint bigint, linked bigint"
    )
