"""Test SimHash fingerprints, the vantage-point join and connected components against a brute-force reference."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricesift.llm import queries, simhash, vantage
from pricesift.llm.components import connected_components
from pricesift.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pricesift.operators import skew
from pricesift.session import create_small_df
from tests.helpers import stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> set[tuple[int, int]]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
                )
            ).tolist(),
        )
    )


def reference_connected_components(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in list(components[right]):
                components[node] = components[left]
    return components


def expected_groups(docs: list[tuple], radius: int = 3) -> list[tuple]:
    fingerprints = np.array([fingerprint(text) for _, text in docs], np.uint64)
    groups = reference_connected_components(
        len(docs), brute_force_close_pairs(fingerprints, radius)
    )
    min_doc_ids = (
        min({docs[i][0] for i in group} - {None}, default=None) for group in groups
    )
    return list(
        zip(
            [doc_id for doc_id, _ in docs],
            fingerprints.view(np.int64).tolist(),
            min_doc_ids,
            map(len, groups),
        )
    )


def make_clustered_fingerprints(centres: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(centres)
    flip_masks = (
        np.packbits(rng.random((count, 64)) < 0.045, axis=1).view(np.uint64).ravel()
    )
    return np.unique(
        rng.integers(0, 2**64, centres, np.uint64)[rng.integers(centres, size=count)]
        ^ flip_masks
    )


@pytest.mark.parametrize(
    ("centres", "radius"), [(1, 3), (700, 0), (700, 1), (700, 3), (700, 9)]
)
def test_vantage_point_tree_finds_each_close_pair_once(centres, radius, monkeypatch):
    monkeypatch.setattr(vantage, "_LEAF_PAIRS", 2**10)
    fingerprints = make_clustered_fingerprints(centres, 2000)
    actual = np.sort(
        np.hstack(list(vantage.find_close_pairs(fingerprints, radius))), axis=0
    ).T.tolist()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_close_pairs(fingerprints, radius)
    )


@pytest.mark.parametrize(("centres", "shard_size"), [(300, 60), (300, 10**6), (1, 100)])
def test_sharding_and_tiling_preserve_connected_components(
    spark, as_on_a_cluster, centres, shard_size
):
    fingerprints = make_clustered_fingerprints(centres, 1200)
    signed = fingerprints.view(np.int64).tolist()
    links = vantage.find_near_duplicate_links(
        create_small_df(spark, list(zip(signed)), "fingerprint bigint"), 3, shard_size
    ).collect()
    actual = reference_connected_components(
        len(fingerprints), (map(signed.index, link) for link in links)
    )
    assert actual == reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 3)
    )


def test_replication_factor_stays_low_with_many_shards(spark):
    fingerprints_df = spark.range(40_000).select(F.xxhash64("id").alias("fingerprint"))
    replication_factor, num_shards = (
        vantage._route_to_shards(fingerprints_df, 3, 40)
        .agg(F.count("*") / 40_000, F.count_distinct("shard"))
        .first()
    )
    assert num_shards > 4000 and replication_factor < 12


def test_skewed_shard_is_split_into_bounded_tiles(spark):
    routed_df = spark.range(1000).select(
        F.col("id").alias("fingerprint"), F.lit(0).alias("shard")
    )
    assert (
        max(
            row["count"]
            for row in vantage._split_skewed_shards(routed_df, 100)
            .groupBy("tile")
            .count()
            .collect()
        )
        < 260
    )


def test_connected_components_on_long_chain_and_skewed_star_graph(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 40)
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 200)),
        (500, 500),
        (999, 100),
    ]
    roots = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(roots) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 200), 999]),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_DOCS),
        "fingerprint",
        "root",
        "identity",
        "doc",
        "copy",
        "count",
    )
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df)) == sort_rows(
        expected_groups(EDGE_CASE_DOCS)
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 6, 7, None, -(2**63), 2**63 - 1, 8, 9]
    )


def test_deduplication_matches_with_and_without_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    docs = [(doc_id, prose(60, doc_id % 7)) for doc_id in range(20)]
    deduped_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == sort_rows(
        docs[:7]
    )
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )

    docs_df = make_docs_df(spark, EDGE_CASE_DOCS + docs[:2] * 3)
    broadcast_result = collect_sorted_tuples(drop_near_duplicates(docs_df))
    monkeypatch.setattr(simhash, "MOST_BROADCAST_IDENTITIES", 0)
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == broadcast_result


def test_near_duplicates_are_grouped_transitively(spark):
    words = prose(3000, 5).split()
    docs = [
        (step, " ".join(["changed"] * 4 * step + words[4 * step :]))
        for step in range(12)
    ] + [(99, prose(3000, 6))]
    expected = expected_groups(docs, 5)
    assert (expected[0][1] ^ expected[11][1]).bit_count() > 5 and expected[11][2] < 11
    assert collect_sorted_tuples(
        find_near_duplicate_groups(make_docs_df(spark, docs), SimHash(max_distance=5))
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(make_docs_df(spark, [])).count()
        == drop_near_duplicates(make_docs_df(spark, [])).count()
        == 0
    )


def test_simhash_groups_query(spark, small_data):
    docs = [(row["doc_id"], row["text"]) for row in stored(small_data, "documents")]
    expected = [
        (doc_id, f"{value % 2**64:016x}", *group)
        for doc_id, value, *group in expected_groups(docs)
    ]
    assert collect_sorted_tuples(
        queries.simhash_groups(spark, small_data)
    ) == sort_rows(expected)
