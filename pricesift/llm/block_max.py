"""Exact top-k inner product search over integer vectors with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector is treated as a document whose terms are its dimensions. The index orders documents by similarity and splits
them into blocks. Each block stores its documents' weights (the forward index) and the maximum and minimum weight of
every term, which give an upper bound on a query's score in that block. A query visits blocks in descending bound order,
scores each through its forward index, and stops once the bounds drop below its k-th best score.

Ranges of shards also store per-term maxima and minima, so a query can skip shards that cannot affect its results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.numbers import is_finite
from pricesift.llm.rows import stage
from pricesift.llm.shard_search import NO_SCORE_THRESHOLD, flat, search_in_two_phases
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.skew import MOST_BROADCAST_BYTES
from pricesift.session import compute_num_partitions

_INT64_INFO = np.iinfo(np.int64)
_MAX_BOUNDS_PER_TILE = 2**21
_NUM_ORDERING_TERMS = 4
_BLOCK_SCHEMA = "ids array<bigint>, forward array<bigint>, maxima array<bigint>, minima array<bigint>"

# DuckDB query for the top 20 inner products of every 20th row of the ``embeddings`` table, with vectors scaled by 64.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.weights, other.weights)]), 0) AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM products
QUALIFY rank <= 20
"""


@dataclass(frozen=True)
class BlockSearchSettings:
    """Search settings. ``results`` is the number of results per query; the other fields only affect performance.

    Smaller blocks give tighter bounds but require computing more of them. Each task holds about ``shard_bytes`` of
    weights, and the per-shard maxima and minima are merged until they fit in ``directory_bytes``.
    """

    results: int = 20
    block_size: int = 32
    shard_bytes: int = 2**26
    queries_per_task: int = 2**12
    directory_bytes: int = MOST_BROADCAST_BYTES

    def __post_init__(self):
        if (
            min(self.results, self.block_size, self.shard_bytes, self.queries_per_task)
            < 1
        ):
            raise InputError(
                "A search needs a result, and blocks, shards and tasks that hold something."
            )


class BlockIndex(NamedTuple):
    """Index with one row per block: ``shard``, ``ids``, ``forward`` index, and per-term ``maxima`` and ``minima``."""

    blocks: DataFrame
    terms: int
    settings: BlockSearchSettings


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Multiply by ``scale`` and round down. Return null if the vector is null or has a null or non-finite component."""
    weights = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(
        F.forall(vector, lambda component: is_finite(component.cast("double"))), weights
    )


def _cast_for_exact_products(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to doubles for speed, or to Python integers if a product could lose precision."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    dtype = np.float64 if max_abs**2 * matrices[0].shape[1] < 2**53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _clip_to_int64(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(_INT64_INFO.min, _INT64_INFO.max)
        if products.dtype == object
        else products
    ).astype(np.int64)


def compute_upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score for any vector within each pair of ``minima`` and ``maxima``."""
    queries, maxima, minima = _cast_for_exact_products(queries, maxima, minima)
    return _clip_to_int64(
        np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    )


class _TopKResults:
    """Running top-k results as rows of query index, document id and score, plus each query's score threshold."""

    def __init__(self, thresholds: np.ndarray, results: int):
        self._results = results
        self._last_ids = np.full(len(thresholds), _INT64_INFO.max)
        self.floors = thresholds.copy()
        self.found = np.empty((3, 0), np.int64)

    def rivals(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the candidates in the query-by-document ``scores`` matrix that qualify for the current top k."""
        rows, columns = np.nonzero(scores >= self.floors[query_indices, None])
        queries, ids, scores = candidates = np.stack(
            [query_indices[rows], ids[columns], scores[rows, columns]]
        )
        return candidates[
            :, (scores > self.floors[queries]) | (ids <= self._last_ids[queries])
        ]

    def admit(self, candidates: np.ndarray) -> None:
        """Merge ``candidates`` into the top k and raise the thresholds of queries that have k results."""
        queries, ids, scores = merged = np.hstack([self.found, candidates])
        merged = merged[:, np.lexsort((ids, ~scores, queries))]
        ranks = np.arange(len(queries)) - merged[0].searchsorted(merged[0])
        self.found = merged[:, ranks < self._results]
        full_queries, last_ids, thresholds = merged[:, ranks == self._results - 1]
        self._last_ids[full_queries], self.floors[full_queries] = last_ids, thresholds


class Blocks:
    """The blocks of one shard. ``scored`` counts the (query, block) pairs scored through a forward index."""

    def __init__(self, rows: pa.Table):
        self._ids = flat(rows["ids"])
        self._starts = np.append(
            0, rows["ids"].combine_chunks().value_lengths()
        ).cumsum()
        self._forward = flat(rows["forward"]).reshape(len(self._ids), -1)
        self._extremes = [
            flat(rows[name]).reshape(len(rows), -1) for name in ("maxima", "minima")
        ]
        self.scored = 0

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        results: int,
    ) -> np.ndarray:
        """Return rows of query id, document id and score for each query's top matches at or above its threshold.

        Self-matches are excluded. Queries advance together in rounds of doubling size, so each round reads a block once.
        """
        bounds = compute_upper_bounds(queries, *self._extremes)
        order = np.argsort(~bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        top_k = _TopKResults(thresholds, results)
        offset = 0
        queries, forward = _cast_for_exact_products(queries, self._forward)
        while (
            needs_scoring := bounds[:, offset : 2 * offset + 1] >= top_k.floors[:, None]
        ).any():
            query_indices, steps = np.nonzero(needs_scoring)
            block_indices = order[query_indices, offset + steps]
            by_block = np.argsort(block_indices)
            blocks, group_starts = np.unique(block_indices[by_block], return_index=True)
            candidates = []
            for block, group in zip(
                blocks, np.split(query_indices[by_block], group_starts[1:])
            ):
                docs = slice(self._starts[block], self._starts[block + 1])
                candidates.append(
                    top_k.rivals(
                        group,
                        self._ids[docs],
                        _clip_to_int64(queries[group] @ forward[docs].T),
                    )
                )
            matches = np.hstack(candidates)
            top_k.admit(matches[:, matches[1] != query_ids[matches[0]]])
            self.scored, offset = self.scored + len(query_indices), 2 * offset + 1
        return np.vstack([query_ids[top_k.found[0]], top_k.found[1:]])


def _iter_query_tiles(num_queries: int, bounds_per_query: int) -> Iterator[slice]:
    tile_size = max(1, _MAX_BOUNDS_PER_TILE // bounds_per_query)
    return (
        slice(start, start + tile_size) for start in range(0, num_queries, tile_size)
    )


def _search_shard(results: int, shard: pa.Table, visits: pa.Table) -> np.ndarray:
    blocks = Blocks(shard)
    queries = flat(visits["weights"]).reshape(len(visits), -1)
    query_ids = visits["query_id"].to_numpy()
    thresholds = visits["floor"].to_numpy()
    tiles = _iter_query_tiles(len(visits), len(shard))
    return np.hstack(
        [
            blocks.best(query_ids[tile], queries[tile], thresholds[tile], results)
            for tile in tiles
        ]
    )


def split_into_blocks(
    ids: np.ndarray, weights: np.ndarray, block_size: int
) -> pa.Table:
    """Order documents by recursive bisection on the highest-variance term, then split them into blocks."""
    order = np.arange(len(ids))
    ranges = [(0, len(ids))]
    for start, end in ranges:
        if end - start > block_size:
            subset = weights[order[start:end]]
            order[start:end] = order[start:end][
                subset[:, subset.var(axis=0).argmax()].argsort()
            ]
            ranges += pairwise(
                [
                    start,
                    start + math.ceil((end - start) / block_size / 2) * block_size,
                    end,
                ]
            )
    weights, offsets, dims = (
        weights[order],
        np.append(np.arange(0, len(ids), block_size), len(ids)),
        weights.shape[1],
    )
    columns = {
        "ids": (offsets, ids[order]),
        "forward": (offsets * dims, weights.ravel()),
    }
    for name, ufunc in (("maxima", np.maximum), ("minima", np.minimum)):
        columns[name] = (
            np.arange(len(offsets)) * dims,
            ufunc.reduceat(weights, offsets[:-1]).ravel(),
        )
    return pa.table(
        {name: pa.ListArray.from_arrays(*arrays) for name, arrays in columns.items()}
    )


def _index_shard(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if shard_batches := list(batches):
        table = pa.Table.from_batches(shard_batches)
        weights = flat(table["weights"]).reshape(len(table), -1)
        yield from split_into_blocks(
            table["vec_id"].to_numpy(), weights, block_size
        ).to_batches()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("weights", lambda weight: weight.isNotNull())
    )


def _deduplicate_by_id(vectors: DataFrame, dims: int) -> DataFrame:
    padded = F.slice(
        F.concat(F.min("weights"), F.array_repeat(F.lit(0).cast("bigint"), dims)),
        1,
        dims,
    )
    return _filter_valid_vectors(vectors).groupBy("vec_id").agg(padded.alias("weights"))


def _top_weighted_terms() -> Column:
    """Return the terms with the largest absolute weights and their signs, which similar vectors tend to share."""

    def to_sort_key(weight: Column, term: Column) -> Column:
        return F.struct(
            -F.abs(weight.cast("double")),
            (2 * term + (weight < 0).cast("int")).alias("term"),
        )

    return F.slice(
        F.sort_array(F.transform("weights", to_sort_key))["term"],
        1,
        _NUM_ORDERING_TERMS,
    )


def build_block_index(
    vectors: DataFrame, settings: BlockSearchSettings = BlockSearchSettings()
) -> BlockIndex:
    """Build a reusable index of the integer ``weights`` of each ``vec_id``. Other columns are ignored.

    Identical vectors always tie, so only their ``results`` + 1 smallest ids can ever be returned. Only those ids are
    indexed, so a vector with billions of duplicates costs no more than any other.

    Rows with a null id, vector or weight are dropped. Duplicate ids are deduplicated by keeping the smallest vector.
    Zero and empty vectors are kept, and short vectors are padded with zeros.
    """
    count, dims = (
        _filter_valid_vectors(vectors)
        .agg(F.count("*"), F.greatest(F.max(F.size("weights")), F.lit(1)))
        .first()
    )
    num_shards = compute_num_partitions(
        8 * count * dims, (math.ceil(settings.shard_bytes / 64), settings.shard_bytes)
    )
    candidates = top_n_per_group(
        _deduplicate_by_id(vectors, dims), ["weights"], ["vec_id"], settings.results + 1
    )
    sharded = candidates.withColumn(
        "heaviest", _top_weighted_terms()
    ).repartitionByRange(num_shards, "heaviest", "vec_id")
    blocks = sharded.select("vec_id", "weights").mapInArrow(
        partial(_index_shard, settings.block_size), _BLOCK_SCHEMA
    )
    return BlockIndex(
        stage(blocks.withColumn("shard", F.spark_partition_id()), "blocks"),
        dims,
        settings,
    )


class _Directory(NamedTuple):
    """Per-term maxima and minima for each range of ``span`` consecutive shards, keyed by the range's first shard."""

    span: int
    firsts: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, index: BlockIndex) -> "_Directory":
        num_shards = (index.blocks.agg(F.max("shard")).first()[0] or 0) + 1
        span = math.ceil(
            num_shards / max(1, index.settings.directory_bytes // (16 * index.terms))
        )
        terms_df = index.blocks.selectExpr(
            f"shard - shard % {span} AS first", "posexplode(arrays_zip(maxima, minima))"
        )
        extrema = F.max("col.maxima").alias("maxima"), F.min("col.minima").alias(
            "minima"
        )
        table = terms_df.groupBy("first", "pos").agg(*extrema).toArrow()
        table = table.sort_by(
            [("first", "ascending"), ("pos", "ascending")]
        ).drop_columns("pos")
        first_shards, *extrema = (
            column.to_numpy().reshape(-1, index.terms) for column in table.columns
        )
        return cls(span, first_shards[:, 0], *extrema)

    def runs_reaching(self, threshold: Column) -> Column:
        """Return the shard ranges whose bound for the ``weights`` column is at least ``threshold``, highest first."""

        def select_shard_ranges(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for weights, thresholds in batches:
                queries = weights.flatten().to_numpy().reshape(len(thresholds), -1)
                thresholds = thresholds.to_numpy()
                for tile in _iter_query_tiles(len(queries), len(self.firsts)):
                    bounds = compute_upper_bounds(
                        queries[tile], self.maxima, self.minima
                    )
                    order = np.argsort(~bounds, axis=1, kind="stable")
                    mask = (
                        np.take_along_axis(bounds, order, axis=1)
                        >= thresholds[tile, None]
                    )
                    yield pa.ListArray.from_arrays(
                        np.append(0, mask.sum(axis=1).cumsum()),
                        self.firsts[order[mask]],
                    )

        if not len(self.firsts):
            return F.array().cast("array<int>")
        return F.arrow_udf(select_shard_ranges, "array<int>")("weights", threshold)

    def visits(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per ``shard`` that could meet its score threshold, ``floor``."""
        ranges_df = queries.withColumn(
            "shard", F.explode(self.runs_reaching(F.col("floor")))
        )
        return ranges_df.withColumn(
            "shard", F.explode(F.sequence("shard", F.col("shard") + (self.span - 1)))
        )


def search_top_inner_products(queries: DataFrame, index: BlockIndex) -> DataFrame:
    """Return each query's exact top inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``weights``, with edge cases handled as in ``build_block_index``. Self-matches are
    excluded, and ties go to the smaller id. A query with fewer candidates than requested returns them all, and an empty
    table on either side gives an empty result. Products that overflow 64 bits are clipped to the int64 range.
    """
    directory = _Directory.of(index)
    settings = index.settings
    query_df = _deduplicate_by_id(queries, index.terms).withColumnRenamed(
        "vec_id", "query_id"
    )
    query_df = stage(
        query_df.withColumn(
            "first_shard", F.get(directory.runs_reaching(F.lit(NO_SCORE_THRESHOLD)), 0)
        ),
        "queries",
    )
    search_fn = partial(_search_shard, settings.results)
    top_k_df = search_in_two_phases(
        index.blocks,
        query_df,
        directory.visits,
        search_fn,
        settings.results,
        settings.queries_per_task,
    )
    return top_k_df.withColumnRenamed("found_id", "vec_id")
