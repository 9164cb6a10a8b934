"""Largest-inner-product search by a forest of sorted hash strings (LSH Forest; Bawa, Condie and Ganesan, 2005).

A tree is the sorted array of its vectors' random-hyperplane hashes, so those that share a prefix are a range. A query
descends to its longest matching prefix, then ascends in all trees at once, and scores exactly whatever the widening
ranges add. It stops when even its last true neighbour is unlikely to be still unseen, so recall does not
depend on the size or the shape of the data.

The vectors lie in shards by one more hash prefix, each with a forest of its own. A query begins under its own prefix,
and widens to others only as far as its results so far demand.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm.prefix_routing import PrefixRouter, augment_to_equal_norm, norm
from pricesift.llm.rows import stage
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.skew import join_lookup
from pricesift.session import materialize, compute_num_partitions

HASH_BITS = 48
_SPARSE_MATCHES = 128
_BIT_VALUES = 2.0 ** np.arange(HASH_BITS)
_PREFIX_KEYS = ["dimensions", "prefix"]
_RUN_KEYS = [*_PREFIX_KEYS, "part", "parts", "is_query"]
# An odd step through a power of two of tasks, so that no two parts of a prefix meet in one.
_PART_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class ForestSearchSettings:
    """Each true neighbour is found with a chance of at least ``recall``. A task indexes up to ``shard_bytes``."""

    neighbours: int = 20
    recall: float = 0.95
    trees: int = 64
    shard_bytes: int = 2**26
    seed: int = 42

    def __post_init__(self):
        if (
            self.neighbours < 1
            or not 1 <= self.trees < 2**14
            or not 0 < self.recall <= 1
        ):
            raise InputError(
                "A search needs a neighbour, 1 to 16,383 trees, and a recall above 0 and up to 1."
            )


class PrefixForest:
    """The trees over one of ``shards``, in one array: a key holds the number of its tree above its hash."""

    def __init__(
        self, vectors: np.ndarray, settings: ForestSearchSettings, shards: int = 1
    ):
        self.vectors, self.settings = vectors, settings
        # The chance of each rank that a query's last true neighbour has here, when the others fall into any shard.
        self._last_rank = reduce(
            np.convolve,
            [[1 - 1 / shards, 1 / shards]] * (settings.neighbours - 1),
            np.ones(1),
        )
        shape = settings.trees, vectors.shape[1] + 1, HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        self._reach = np.hypot.reduce(vectors, axis=1, initial=0).max()
        keys = self._hash(augment_to_equal_norm(vectors, self._reach))
        self._members = np.pad(keys.argsort(axis=1).astype(np.int32).ravel(), 1)
        keys.sort(axis=1)
        self._keys = np.pad(
            keys.ravel(), 1, constant_values=(0, settings.trees + 1 << HASH_BITS)
        )
        self._tickets = np.full(len(vectors), -1)
        self._issued = 0

    def _hash(self, lifted: np.ndarray) -> np.ndarray:
        hashes = (
            ((lifted @ planes > 0) @ _BIT_VALUES).astype(np.int64)
            for planes in self._planes
        )
        return np.stack(
            [bits | tree << HASH_BITS for tree, bits in enumerate(hashes, 1)]
        )

    def _unseen(
        self, starts: np.ndarray, ends: np.ndarray, first_ticket: int
    ) -> np.ndarray:
        """Each member of the ranges once, unless the search that began at ``first_ticket`` has met it before."""
        sizes = ends - starts
        members = self._members[
            np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        ]
        members = members[self._tickets[members] < first_ticket]
        tickets = self._issued + np.arange(len(members))
        self._tickets[members], self._issued = tickets, self._issued + len(members)
        return members[self._tickets[members] == tickets]

    def _trees_to_widen(self, cosines: np.ndarray, depth: int, wider_depth: int) -> int:
        """How many trees must go from ``depth`` bits to ``wider_depth``; more than all if that is not enough."""
        same_bit = 1 - np.arccos(cosines.clip(-1, 1)) / np.pi
        trees = self.settings.trees
        # Before whole hashes have been matched, no neighbour has had any chance.
        depths = np.array([[depth], [wider_depth]])
        missed, missed_wider = np.log(
            1 - same_bit**depths * (depths <= HASH_BITS) + 1e-300
        )
        chances = np.exp(
            trees * missed + np.arange(trees + 1)[:, None] * (missed_wider - missed)
        )
        return np.count_nonzero(chances @ self._last_rank >= 1 - self.settings.recall)

    def _ascend(
        self, query: np.ndarray, keys: np.ndarray, excluded: int, floor: float
    ) -> tuple[np.ndarray, ...]:
        wanted = self.settings.neighbours
        first_ticket = self._issued
        scale = math.hypot(*query) * self._reach
        best, scores = np.empty(0, np.int32), np.empty(0)
        low = high = self._keys.searchsorted(keys)
        trees, free_bits = len(keys) + 1, 0
        while trees > len(keys):
            # The keys just outside the ranges have the longest prefix match that is still to be visited.
            next_match = int(
                np.minimum(self._keys[low - 1] ^ keys, self._keys[high] ^ keys).min()
            ).bit_length()
            if next_match > HASH_BITS:
                break
            free_bits = min(max(free_bits, next_match), HASH_BITS)
            if floor > -np.inf:
                cosines = np.append(scores, [floor] * (wanted - len(best))) / scale
                trees = self._trees_to_widen(
                    cosines, HASH_BITS - next_match + 1, HASH_BITS - free_bits
                )
            prefixes = keys[:trees] >> free_bits << free_bits
            wider_low, wider_high = self._keys.searchsorted(
                [prefixes, prefixes + (1 << free_bits)]
            )
            starts = np.concatenate([wider_low, high[:trees]])
            ends = np.concatenate([low[:trees], wider_high])
            met = self._unseen(starts, ends, first_ticket)
            met = met[met != excluded]
            low = wider_low
            high = wider_high

            products = np.einsum("ij,j->i", self.vectors.take(met, axis=0), query)
            rivals = products >= floor
            best = np.concatenate([best, met[rivals]])
            scores = np.concatenate([scores, products[rivals]])
            nearest = np.lexsort((best, -scores))[:wanted]
            best, scores = best[nearest], scores[nearest]
            floor = scores[-1] if len(best) == wanted else floor
            # A level about doubles the matches, so the sparse levels are taken several at a time.
            free_bits += (
                _SPARSE_MATCHES // max(1, self._issued - first_ticket)
            ).bit_length()
        return best, scores

    def search(
        self,
        queries: np.ndarray,
        excluded: np.ndarray,
        floors: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each query, the positions and scores of its neighbours from its floor up, but for the ``excluded``."""
        keys = self._hash(np.pad(queries, ((0, 0), (0, 1)))).T
        return map(
            self._ascend, queries, keys, excluded, np.broadcast_to(floors, len(queries))
        )


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray, np.ndarray]]:
    """Key, ids, vectors and floors of each run of rows that agree in shard and role."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _RUN_KEYS])
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(batch)]
        ):
            run = batch[start:end]
            vectors = run["embedding"].flatten().to_numpy().reshape(len(run), -1)
            yield tuple(keys[start]), run["vec_id"].to_numpy(), vectors, run[
                "floor"
            ].to_numpy()


def _search_shards(
    settings: ForestSearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A shard's vectors come first. If it has queries, it is indexed, and they stream past in blocks."""
    held = id_parts = vector_parts = None
    for (*shard, parts, is_query), runs in groupby(_runs(batches), itemgetter(0)):
        if not is_query:
            held, (_, id_parts, vector_parts, _) = shard, zip(*runs)
        elif shard == held:
            ids = np.concatenate(id_parts)
            forest = PrefixForest(np.vstack(vector_parts), settings, parts)
            for _, query_ids, queries, floors in runs:
                own = ids.searchsorted(query_ids) % len(ids)
                positions, scores = zip(
                    *forest.search(
                        queries, np.where(ids[own] == query_ids, own, -1), floors
                    )
                )
                asked = query_ids.repeat([len(part) for part in positions])
                found = ids[np.concatenate(positions)]
                yield pa.record_batch(
                    {
                        "query_id": asked,
                        "vec_id": found,
                        "score": np.concatenate(scores),
                    }
                )


def _visit(
    shards: DataFrame, visits: DataFrame, tasks: int, settings: ForestSearchSettings
) -> DataFrame:
    """What each of the ``visits`` finds in its shard."""
    members = shards.withColumns({"floor": F.lit(-math.inf), "is_query": F.lit(0)})
    rows = members.unionByName(visits.withColumn("is_query", F.lit(1)))
    task = F.pmod(F.col("prefix") + F.col("part") * _PART_STRIDE, F.lit(tasks)).cast(
        "int"
    )
    ordered = rows.repartitionById(tasks, task).sortWithinPartitions(
        *_RUN_KEYS, "vec_id"
    )
    return ordered.mapInArrow(
        partial(_search_shards, settings),
        "query_id bigint, vec_id bigint, score double",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & finite
        & F.exists("embedding", lambda value: value != 0)
    )
    distinct = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return distinct.withColumn("dimensions", F.size("embedding"))


def find_nearest_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    settings: ForestSearchSettings = ForestSearchSettings(),
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's nearest ``vectors`` of another id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A prefix with too many vectors for one
    shard is dealt into parts by id, so equal ones never pile up. Queries go out in three waves: to their own prefix,
    to those one bit away, and to as many further ones as they still need. Ties go to the smaller id. A query with
    fewer candidates than wanted gets them all, and an empty table gives an empty result.

    Rows take no part if their id is null, or their vector is null, zero or has a null or non-finite component. A
    repeated id counts once, with its smallest vector. Only vectors of the same dimensions are compared.
    """
    indexed = materialize(_filter_valid_vectors(vectors))
    footprint = F.sum(8 * F.col("dimensions") + 12 * settings.trees)
    size, reach = indexed.agg(
        F.coalesce(footprint, F.lit(1)),
        F.coalesce(F.max(norm("embedding")), F.lit(1.0)),
    ).first()
    bits = (
        compute_num_partitions(size, (settings.shard_bytes // 16, settings.shard_bytes))
        - 1
    ).bit_length()
    # A neighbour is found if its shard is visited and the forest there meets it, which are independent chances.
    settings = replace(settings, recall=math.sqrt(settings.recall))
    router = PrefixRouter(bits, reach, settings.recall, settings.seed)

    placed = indexed.withColumn("prefix", router.prefix(is_query=False))
    parts = F.ceil(footprint / min(settings.shard_bytes, 2 * size / 2**bits)).alias(
        "parts"
    )
    directory = stage(placed.groupBy(_PREFIX_KEYS).agg(parts), "prefixes")
    shards = join_lookup(placed, directory, _PREFIX_KEYS).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")
    )
    asking = materialize(
        _filter_valid_vectors(queries).withColumn(
            "prefix", router.prefix(is_query=True)
        )
    )

    def wave(floored: DataFrame, nearest: int, farthest: int) -> DataFrame:
        probes = join_lookup(
            router.probes(floored, nearest, farthest), directory, _PREFIX_KEYS
        )
        visits = probes.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        return _visit(shards, visits, 2**bits, settings)

    def ranked(found: DataFrame) -> DataFrame:
        return top_n_per_group(
            found, ["query_id"], [F.desc("score"), "vec_id"], settings.neighbours
        )

    best = ranked(wave(asking.withColumn("floor", F.lit(-math.inf)), 0, 0))
    for distances in [(1, 1), (2, bits)][:bits]:
        best = materialize(best)
        floors = best.filter(F.col("place") == settings.neighbours).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        further = wave(
            asking.join(floors, "vec_id", "left").fillna({"floor": -math.inf}),
            *distances,
        )
        best = ranked(best.drop("place").unionByName(further))
    return best.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
