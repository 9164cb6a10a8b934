"""Tests for the LSH prefix forest against brute-force nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pricesift.llm import prefix_forest, queries
from pricesift.llm.prefix_forest import (
    ForestSearchSettings,
    PrefixForest,
    find_nearest_by_inner_product,
)
from pricesift.llm.prefix_routing import PrefixRouter
from pricesift.session import create_small_df
from tests.helpers import stored
from tests.llm.samples import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours_df, vectors: np.ndarray, query_ids) -> float:
    """Return mean recall@20 after checking ranks, order and scores. Vector IDs are row indices in `vectors`."""
    rows_by_query, recalls = defaultdict(list), []
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert set(rows_by_query) == set(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        recalls.append(
            len(
                {row.vec_id for row in rows}
                & set(np.argsort(-scores, kind="stable")[:20].tolist())
            )
            / 20
        )
    return np.mean(recalls)


@pytest.mark.parametrize("spread_of_norms", [0.0, 0.7])
def test_recall_across_shards_and_batches(spark, configure, spread_of_norms):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, spread_of_norms, (3000, 1))
    vectors_df = create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    neighbours_df = find_nearest_by_inner_product(
        vectors_df.filter("vec_id < 100"),
        vectors_df,
        ForestSearchSettings(shard_bytes=2**18),
    )
    assert recall(neighbours_df, vectors, range(100)) >= 0.95


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.2, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, ForestSearchSettings())
    hits = 0
    for query_id in range(0, 8000, 80):
        first_visit_marker = forest._issued
        [(positions, _)] = forest.search(vectors[[query_id]], np.array([query_id]))
        hits += len(
            set(positions) & set(np.argsort(-vectors @ vectors[query_id])[1:21])
        )
        assert (forest._tickets >= first_visit_marker).mean() < 0.02
    assert hits / 2000 >= ForestSearchSettings().recall


def test_query_probes_only_prefixes_required_by_score_threshold(spark):
    thresholds = [1.0, 0.99, 0.9, 0.5, 0.0, -1.0, -math.inf]
    rows = [
        (vec_id, [0.6, 0.8], 0b10110, threshold)
        for vec_id, threshold in enumerate(thresholds)
    ]
    query_df = create_small_df(spark, rows, f"{SCHEMA}, prefix bigint, floor double")
    router = PrefixRouter(6, 1.0, 0.97, 1)
    probes = [
        row
        for hamming_range in ((0, 0), (1, 1), (2, 6))
        for row in router.probes(query_df, *hamming_range).collect()
    ]
    for vec_id, threshold in enumerate(thresholds):
        flip_prob = math.acos(max(threshold, -1)) / math.pi
        hamming_cdf = np.cumsum(
            [
                math.comb(6, bits) * flip_prob**bits * (1 - flip_prob) ** (6 - bits)
                for bits in range(7)
            ]
        )
        expected = [
            prefix
            for prefix in range(64)
            if (prefix ^ 0b10110).bit_count() <= hamming_cdf.searchsorted(0.97)
        ]
        assert sorted(row.prefix for row in probes if row.vec_id == vec_id) == expected


def test_probes_grow_sublinearly_with_shard_count_for_clustered_vectors(
    spark, monkeypatch
):
    original_visit = prefix_forest._visit
    probe_counts = defaultdict(int)

    def visit_spy(shards, probes_df, num_tasks, settings):
        probe_counts[num_tasks] += probes_df.count()
        return original_visit(shards, probes_df, 8, settings)

    monkeypatch.setattr(prefix_forest, "_visit", visit_spy)
    rng = np.random.default_rng(4)
    settings = ForestSearchSettings(trees=16, shard_bytes=2**16)
    for num_clusters in (20, 320):
        vectors = rng.normal(size=(num_clusters, 32)).repeat(100, axis=0) + rng.normal(
            0, 0.08, (100 * num_clusters, 32)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
        neighbours_df = find_nearest_by_inner_product(
            vectors_df.filter(f"vec_id % {num_clusters} = 0"), vectors_df, settings
        )
        assert (
            recall(neighbours_df, vectors, range(0, len(vectors), num_clusters)) >= 0.95
        )
    assert list(probe_counts) == [16, 256] and probe_counts[256] < 8 * probe_counts[16]


def test_handles_edge_case_vectors_and_ties(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 5.0]),
        (3, [3.0, 1.0]),
        (4, [3.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "score", "shard", "rank", "query_id"
    )
    actual = sorted(find_nearest_by_inner_product(vectors_df, vectors_df).collect())
    assert actual[:4] == [
        (0, 1, 3, 3.0),
        (0, 2, 4, 3.0),
        (0, 3, 2, 0.0),
        (0, 4, 1, -2.0),
    ]
    assert len(actual) == 5 * 4
    for query_df, index_df in (
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(0), vectors_df),
    ):
        assert find_nearest_by_inner_product(query_df, index_df).count() == 0


def test_heavily_duplicated_vector_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 16))
    vectors[::3] = 10 * vectors[0]
    vectors_df = create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    neighbours_df = find_nearest_by_inner_product(
        vectors_df.filter("vec_id % 30 = 0"),
        vectors_df,
        ForestSearchSettings(shard_bytes=2**18),
    )
    assert recall(neighbours_df, vectors, range(0, 900, 30)) == 1


def test_forest_neighbours_query_meets_recall_target(spark, data):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(stored(data, "embeddings"), key=lambda row: row["vec_id"])
        ]
    )
    assert (
        recall(
            queries.forest_neighbours(spark, data), vectors, range(0, len(vectors), 20)
        )
        >= 0.95
    )
