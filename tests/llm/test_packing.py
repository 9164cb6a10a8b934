"""Tests for bucket boundaries against brute-force search, and for batch invariants."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricesift.errors import InputError
from pricesift.llm import queries
from pricesift.llm.packing import (
    Packing,
    assign_bucket_batches,
    find_optimal_boundaries,
    build_token_batches,
    with_word_token_count,
)
from pricesift.session import create_small_df
from tests.helpers import stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SMALL_PACKING_CONFIG = Packing(max_length=50, buckets=3, token_budget=200)


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(size for size in boundaries if size >= length)
        for length, count in histogram.items()
    )


def check_batches(batches_df, lengths: list[tuple], settings: Packing) -> None:
    max_length = settings.max_length
    expected_chunks = [
        (doc_id, start // max_length, start, min(max_length, n_tokens - start))
        for doc_id, n_tokens in lengths
        for start in range(0, n_tokens or 0, max_length)
    ]
    assert Counter(row[:4] for row in batches_df.collect()) == Counter(expected_chunks)

    rows = batches_df.toPandas()
    histogram = Counter(chunk[3] for chunk in expected_chunks)
    assert (rows.n_tokens <= rows.padded_length).all()
    assert rows.padded_length.sum() == padded_size(
        histogram, find_optimal_boundaries(histogram, settings.buckets)
    )
    assert sorted(set(rows.batch_id)) == list(range(rows.batch_id.max() + 1))
    last_batch_ids = set(rows.groupby("bucket").batch_id.max())
    for batch_id, batch in rows.groupby("batch_id"):
        [length] = set(batch.padded_length)
        assert sorted(batch.slot) == list(range(len(batch)))
        assert len(batch) * length <= settings.token_budget
        assert (
            batch_id in last_batch_ids
            or (len(batch) + 1) * length > settings.token_budget
        )


@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**13), min_size=1, max_size=10
    ),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidate_splits = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*splits, max_length]) for splits in candidate_splits
    )


def test_handles_edge_case_lengths_and_skewed_duplicates(spark, as_on_a_cluster):
    lengths = (
        [(doc_id, doc_id * 7 % 160) for doc_id in range(200)]
        + [(None, 9)] * 150
        + [(1, None), (2, -4), (3, 100)]
    )
    docs_df = with_conflicting_columns(
        create_small_df(spark, lengths, "doc_id bigint, n_tokens int"),
        "bucket",
        "piece",
        "row",
        "total",
    )
    batches_df = assign_bucket_batches(docs_df, SMALL_PACKING_CONFIG)
    check_batches(batches_df, lengths, SMALL_PACKING_CONFIG)
    assert collect_sorted_tuples(
        assign_bucket_batches(docs_df.repartition(5), SMALL_PACKING_CONFIG)
    ) == collect_sorted_tuples(batches_df)


def test_handles_edge_case_texts(spark):
    lengths = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    docs_df = with_word_token_count(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_DOCS), "n_tokens")
    )
    check_batches(assign_bucket_batches(docs_df), lengths, Packing())


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert (
        assign_bucket_batches(with_word_token_count(make_docs_df(spark, []))).count()
        == 0
    )
    with pytest.raises(InputError, match="token budget"):
        Packing(max_length=100, token_budget=99)


def test_length_bucket_batches_query_satisfies_invariants(spark, small_data):
    lengths = [
        (row["doc_id"], len(row["text"].encode().split()) + 1)
        for row in stored(small_data, "documents")
    ]
    check_batches(queries.length_bucket_batches(spark, small_data), lengths, Packing())


def test_token_batches_preserve_ids_and_match_batch_assignments(spark, as_on_a_cluster):
    settings = Packing(max_length=16, buckets=3, token_budget=40)
    schema = "doc_id bigint, ids array<int>"
    docs = [(size, list(range(100 * size, 101 * size))) for size in (*range(30), 500)]
    docs += [
        (40, None),
        (None, [7, 8]),
        (41, [1, 2, 3]),
        (41, [1, 2, 3]),
        (41, [4, 5, 6]),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, docs, schema), "piece", "n_tokens", "slot", "row"
    ).repartition(3)
    batches = build_token_batches(docs_df, -1, settings).collect()

    slots = [
        (batch, slot, row)
        for batch in batches
        for slot, row in enumerate(batch.sequences)
    ]
    assert all(
        row.ids[row.n_tokens :] == [-1] * (batch.padded_length - row.n_tokens)
        for batch, _, row in slots
    )
    assert sort_rows(
        (row.doc_id, row.piece, row.ids[: row.n_tokens]) for _, _, row in slots
    ) == sort_rows(
        (doc_id, start // 16, ids[start : start + 16])
        for doc_id, ids in docs
        for start in range(0, len(ids or []), 16)
    )
    assignments_df = assign_bucket_batches(
        docs_df.selectExpr("doc_id", "size(ids) AS n_tokens"), settings
    )
    actual = sort_rows(
        (batch.batch_id, slot, row.doc_id, row.piece) for batch, slot, row in slots
    )
    assert actual == collect_sorted_tuples(
        assignments_df.select("batch_id", "slot", "doc_id", "piece")
    )
    assert build_token_batches(create_small_df(spark, [], schema), -1).count() == 0
