"""Tests that compare BM25 search over the stratified index with brute-force scoring of all documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm import lexical_search, queries
from pricesift.llm.lexical_search import (
    Bm25Settings,
    build_index,
    rank_documents,
    search_index,
)
from pricesift.llm.strata import StratifiedShard, index_shard
from pricesift.operators import skew
from pricesift.session import create_small_df
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    prose,
    run_corpus_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)

MULTI_SHARD_CONFIG = Bm25Settings(
    12,
    40,
    shard_postings=400,
    stratum_documents=2,
    queries_per_task=2,
    vocabulary_bytes=0,
)
DOCS = [
    *EDGE_CASE_DOCS,
    *((100 + seed, prose(5 + seed % 40, seed)) for seed in range(80)),
    *((500 - i, "One of many copies, with two words") for i in range(45)),
]
QUERY_ITEMS = [
    (1, None),
    (2, ""),
    (3, "?! unheard-of-anywhere9"),
    (4, "TWO words, two_WORDS; one"),
    (4, "TWO words, two_WORDS; one"),
    (4, "ÄÖ äö 🚚 100 ß"),
    (None, prose(30, 1)),
    (5, prose(20_000, 9)),
]


def terms(text: str | None) -> list[str]:
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def brute_force_bm25(
    items: list[tuple], docs: list[tuple], top_k: int, config: Bm25Settings
) -> list[tuple]:
    doc_tfs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freqs[term] + 1))
        )
        for term in doc_freqs
    }

    def score_document(query_tfs: Counter, tfs: Counter) -> int:
        length_norm = (
            100
            - config.length_share
            + config.length_share * tfs.total() * len(doc_tfs) // total_terms
        )
        return sum(
            query_tfs[t]
            * idf[t]
            * (10**9 * tf // (1000 * tf + config.saturation * length_norm))
            for t, tf in tfs.items()
        )

    rows = []
    for item_id, text in items:
        query_tfs = Counter(terms(text))
        top_docs = sorted(
            (-score_document(query_tfs, tfs), doc_id) for doc_id, tfs in doc_tfs
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sort_rows(rows)


def make_items_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string"),
        "query_id",
        "doc_id",
        "term",
        "rank",
    )


def build_shard(docs: list[tuple[int, dict]], docs_per_stratum: int) -> StratifiedShard:
    rows = [
        {
            "shard": 0,
            "doc_id": -i,
            "normaliser": length_norm,
            "terms": " ".join(tfs),
            "tfs": list(tfs.values()),
        }
        for i, (length_norm, tfs) in enumerate(docs)
    ]
    return StratifiedShard(index_shard(pa.Table.from_pylist(rows), 8, docs_per_stratum))


TERM_FREQUENCIES = st.dictionaries(
    st.sampled_from("abcde"), st.integers(1, 4), min_size=1
)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(25, 29), TERM_FREQUENCIES), min_size=1),
    TERM_FREQUENCIES,
    st.integers(1, 4),
    st.integers(1, 4),
)
def test_stratified_search_matches_brute_force(
    docs, query_tfs, docs_per_stratum, top_k
):
    shard = build_shard(docs, docs_per_stratum)
    weights = np.array([query_tfs.get(term, 0) for term in shard.terms.to_pylist()])
    scores = [
        sum(
            query_tfs.get(t, 0) * (10**9 * tf // (1000 * tf + 8 * length_norm))
            for t, tf in tfs.items()
        )
        for length_norm, tfs in docs
    ]
    top_docs = sorted((-score, -i) for i, score in enumerate(scores) if score)[:top_k]
    assert shard.best(np.arange(len(weights)), weights, 1, top_k).T.tolist() == [
        [doc_id, -neg_score] for neg_score, doc_id in top_docs
    ]


def test_prunes_strata_with_low_upper_bounds():
    shard = build_shard(
        [(25 + i % 500, {"common": 1 + i % 3}) for i in range(10_000)], 128
    )
    assert shard.best(np.array([0]), np.array([1]), 1, 10).shape == (2, 10)
    assert shard.read < 100


@pytest.mark.parametrize("chosen", [Bm25Settings(), MULTI_SHARD_CONFIG])
def test_handles_edge_cases_and_many_duplicate_documents(
    spark, as_on_a_cluster, monkeypatch, chosen
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", chosen.vocabulary_bytes)
    docs_df = with_conflicting_columns(
        make_docs_df(spark, DOCS),
        "shard",
        "terms",
        "normaliser",
        "row",
        "score",
        "item_id",
    )
    assert collect_sorted_tuples(
        rank_documents(make_items_df(spark, QUERY_ITEMS), docs_df, 7, chosen)
    ) == brute_force_bm25(QUERY_ITEMS, DOCS, 7, chosen)


def test_index_is_reusable_and_splits_skewed_stratum_across_shards(spark):
    docs = [(i // 2, f"same length word{i // 2 % 50}") for i in range(2000)]
    index = build_index(make_docs_df(spark, docs), Bm25Settings(shard_postings=500))
    shard_sizes = [
        size for _, size in index.shards.groupBy("shard").agg(F.sum("df")).collect()
    ]
    assert len(shard_sizes) == 12 and max(shard_sizes) < 700
    items = [(1, "word7 length"), (2, "WORD49")]
    assert collect_sorted_tuples(
        search_index(make_items_df(spark, items), index, 3)
    ) == brute_force_bm25(items, docs, 3, Bm25Settings())


@pytest.mark.parametrize("items, docs", [([], DOCS[:6]), (QUERY_ITEMS[:4], [])])
def test_empty_tables(spark, items, docs):
    assert (
        collect_sorted_tuples(
            rank_documents(make_items_df(spark, items), make_docs_df(spark, docs))
        )
        == []
    )


def test_rejects_invalid_settings():
    with pytest.raises(InputError):
        Bm25Settings(length_share=101)


def test_query_matches_reference_sql(spark, data):
    assert collect_sorted_tuples(
        queries.benchmark_matches(spark, data)
    ) == run_corpus_sql(data, lexical_search.TOP_DOCUMENTS_SQL)
