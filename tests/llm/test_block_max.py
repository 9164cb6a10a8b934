"""Tests that compare block-max search with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm import block_max, queries
from pricesift.llm.block_max import (
    Blocks,
    BlockSearchSettings,
    build_block_index,
    split_into_blocks,
    search_top_inner_products,
    quantize,
)
from pricesift.llm.shard_search import NO_SCORE_THRESHOLD
from pricesift.session import create_small_df
from tests.llm.samples import (
    sort_rows,
    run_corpus_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, weights array<bigint>"
MULTI_SHARD_CONFIG = BlockSearchSettings(
    results=5, block_size=3, shard_bytes=600, queries_per_task=4, directory_bytes=300
)


def brute_force_top_k(query_vectors: dict, vectors: dict, top_k: int) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        products = {
            vec_id: sum(int(a) * int(b) for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in products.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:top_k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sort_rows(rows)


def make_clustered_vectors(
    num_vectors: int, num_clusters: int, dim: int = 32
) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.integers(-3, 4, (num_clusters, dim))
    centroids[np.arange(num_clusters), np.arange(num_clusters) % dim] = 60
    return centroids[np.arange(num_vectors) % num_clusters] + rng.integers(
        -2, 3, (num_vectors, dim)
    )


def search(spark, query_vectors: list, vectors: list, config: BlockSearchSettings):
    dfs = (
        with_conflicting_columns(
            create_small_df(spark, rows, SCHEMA), "shard", "floor", "score"
        )
        for rows in (query_vectors, vectors)
    )
    return search_top_inner_products(
        next(dfs), build_block_index(next(dfs).repartition(3), config)
    )


def matrices(most: int):
    return arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=25),
        elements=st.integers(-most, most - 1),
    )


@settings(deadline=None)
@given(
    st.sampled_from([2, 100, 2**31, 2**63]).flatmap(matrices),
    st.integers(1, 6),
    st.integers(1, 4),
)
def test_block_search_matches_brute_force(weights, block_size, top_k):
    ids = np.arange(len(weights))[::-1].copy()
    actual = Blocks(split_into_blocks(ids, weights, block_size)).best(
        ids, weights, np.full(len(ids), NO_SCORE_THRESHOLD), top_k
    )
    vectors = dict(zip(ids.tolist(), weights))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, vectors, top_k)
    ]
    assert sorted(map(tuple, actual.T.tolist())) == sorted(expected)


def test_prunes_most_blocks_for_clustered_vectors():
    weights = make_clustered_vectors(20_000, 32)
    ids = np.arange(20_000)
    blocks = Blocks(split_into_blocks(ids, weights, 32))
    actual = blocks.best(ids[:50], weights[:50], np.full(50, NO_SCORE_THRESHOLD), 10)
    products = np.where(
        ids[:50, None] == ids, NO_SCORE_THRESHOLD, weights[:50] @ weights.T
    )
    assert actual[2].tolist() == np.sort(products)[:, :-11:-1].ravel().tolist()
    assert blocks.scored < 0.15 * 50 * math.ceil(20_000 / 32)


def test_prunes_most_shards_for_clustered_queries(spark):
    vectors = list(enumerate(make_clustered_vectors(3200, 32).tolist()))
    vectors_df = create_small_df(spark, vectors, SCHEMA)
    index = build_block_index(
        vectors_df, BlockSearchSettings(results=5, shard_bytes=100 * 32 * 8)
    )
    result_df = search_top_inner_products(vectors_df.filter("vec_id < 40"), index)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        dict(vectors[:40]), dict(vectors), 5
    )

    thresholds_df = result_df.filter("rank = 5").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    assert index.blocks.select("shard").distinct().count() == 32
    assert (
        block_max._Directory.of(index)
        .visits(vectors_df.join(thresholds_df, "vec_id"))
        .count()
        <= 3 * 40
    )


@pytest.mark.parametrize("chosen", [BlockSearchSettings(), MULTI_SHARD_CONFIG])
def test_handles_edge_cases_and_many_duplicate_vectors(spark, as_on_a_cluster, chosen):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 4, (120, 4)).tolist())
    )
    vectors |= {vec_id: [3, 3, -3, 1] for vec_id in range(0, 120, 3)}
    vectors |= {
        200: [],
        201: [0, 0, 0, 0],
        202: [9],
        203: [1, 1, 1, 1, 1, 50],
        2**63 - 1: [2**62, 2**62],
        -(2**63): [-5],
    }
    ignored_rows = [
        (None, [1, 2, 3, 4]),
        (300, None),
        (301, [1, None, 3, 4]),
        (202, [9]),
        (202, [10, 10]),
    ]
    query_vectors = {
        vec_id: vectors[vec_id] for vec_id in [*range(12), 117, *list(vectors)[-6:]]
    } | {999: [1] * 9}
    result_df = search(
        spark,
        [*query_vectors.items(), *ignored_rows],
        [*vectors.items(), *ignored_rows],
        chosen,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        query_vectors, vectors, chosen.results
    )


def test_index_drops_excess_duplicate_vectors(spark):
    duplicates_df = spark.range(5000).select(
        F.col("id").alias("vec_id"), F.array(F.lit(1), F.lit(2)).alias("weights")
    )
    (ids,) = build_block_index(duplicates_df).blocks.select("ids").first()
    assert sorted(ids) == list(range(21))


def test_too_few_candidates_and_empty_tables(spark):
    vectors = [(1, [1]), (2, [-4])]
    assert collect_sorted_tuples(
        search(spark, vectors, vectors, BlockSearchSettings())
    ) == [(1, 1, 2, -4), (2, 1, 1, -4)]
    assert (
        collect_sorted_tuples(search(spark, vectors, [], BlockSearchSettings()))
        == collect_sorted_tuples(search(spark, [], vectors, BlockSearchSettings()))
        == []
    )
    with pytest.raises(InputError):
        BlockSearchSettings(results=0)


def test_quantizes_embeddings(spark):
    cases = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    embeddings_df = create_small_df(
        spark, [(case,) for case in cases], "embedding array<float>"
    )
    expected = [[32, -1, 0], [], None, None, None, None, [2**63 - 1]]
    assert [
        weights for (weights,) in embeddings_df.select(quantize("embedding")).collect()
    ] == expected


def test_query_matches_reference_sql(spark, data):
    assert collect_sorted_tuples(
        queries.highest_integer_products(spark, data)
    ) == run_corpus_sql(data, block_max.TOP_INNER_PRODUCTS_SQL)
