"""Tests that compare byte-level BPE with the tiktoken library."""

import random
from hashlib import sha256
from struct import pack

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm import bpe, prefix_bpe, queries
from pricesift.llm.prefix_bpe import PrefixTable
from pricesift.session import create_small_df
from tests.helpers import get_executed_plan, stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    "12",
    "!?",
    "ü",
    "日本",
    "🚚",
    "<|endoftext|>",
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks) -> bpe.Encoder:
    return bpe.Encoder(ranks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"], max_codepoint=0x7FF))
        | st.sampled_from(TEXT_FRAGMENTS)
    )
)
def test_encoder_matches_tiktoken(encoder, expected_ids, parts):
    texts = ["".join(parts), *parts]
    assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=6, max_size=30)),
)
def test_rewrite_and_append_match_tiktoken_for_any_rank_order(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*BYTE_TOKENS, *map(str.encode, tokens)])
    }
    table = PrefixTable(ranks)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    for text in texts:
        table.rewrite(text.encode())
        assert table.ids() == encode(text)
        table.append(b"aab")
        assert table.ids() == encode(text + "aab")


def test_edge_case_documents_round_trip(spark, ranks, expected_ids, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "_REMEMBERED", 1000)
    monkeypatch.setattr(bpe, "_TEXT_BYTES_AT_ONCE", 100)
    docs = [
        *EDGE_CASE_DOCS,
        (20, "a" * 20_001),
        (21, " " * 5000 + "x"),
        (22, "".join(TEXT_FRAGMENTS)),
        (23, "\0"),
    ]
    encoded_df = with_conflicting_columns(make_docs_df(spark, docs), "ids").withColumn(
        "ids", bpe.encode("text", ranks)
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert collect_sorted_tuples(
        encoded_df.select("doc_id", "ids", bpe.decode("ids", ranks))
    ) == sort_rows(expected)
    assert (
        make_docs_df(spark, [])
        .select(bpe.decode(bpe.encode("text", ranks), ranks))
        .collect()
        == []
    )


def test_decode_returns_null_for_invalid_ids(spark, ranks):
    ids_df = create_small_df(
        spark,
        list(zip([None, [1, None], [-1], [10**6], [], [ranks[b"a"]]])),
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(bpe.decode("ids", ranks)).collect()] == [
        None
    ] * 4 + [b"", b"a"]


def test_edits_and_appends_match_full_reencoding(spark, ranks, expected_ids):
    rng = random.Random(0)
    edits = [(None, None, None, "new", "new"), ("it'", None, None, "s", "it's")]
    for _ in range(600):
        text, replacement = (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(size)))
            for size in (25, 3)
        )
        start, end = sorted(rng.randint(0, len(text)) for _ in range(2))
        edits.append(
            (
                text,
                start,
                end,
                replacement or None,
                text[:start] + replacement + text[end:],
            )
        )
    edits_df = create_small_df(
        spark,
        edits,
        "text string, start int, end int, replacement string, edited string",
    )
    ids = bpe.edit_token_ids(
        bpe.encode("text", ranks),
        F.col("start"),
        F.col("end"),
        F.col("replacement"),
        ranks,
    )
    for edited_text, actual_ids in edits_df.coalesce(1).select("edited", ids).collect():
        assert actual_ids == expected_ids(edited_text)


def test_edit_returns_null_for_invalid_ids(spark, ranks):
    ids_df = create_small_df(
        spark,
        list(zip([[1, None], [-1], [10**6], [ranks[b"\xc3"]], []])),
        "ids array<int>",
    )
    prefixed_ids = bpe.edit_token_ids(
        F.col("ids"), F.lit(0), F.lit(0), F.lit("a"), ranks
    )
    assert [row[0] for row in ids_df.select(prefixed_ids).collect()] == [None] * 4 + [
        [ranks[b"a"]]
    ]


def test_rejects_incomplete_or_missing_rank_files(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    for file_name, expected_error in (
        ("few.tiktoken", "lacks single bytes"),
        ("absent", "no rank file"),
    ):
        with pytest.raises(InputError, match=expected_error):
            bpe.read_ranks(file_name, str(tmp_path))


def test_query_round_trips_in_single_python_udf_pass(spark, small_data, expected_ids):
    expected = []
    for row in stored(small_data, "documents"):
        ids = expected_ids(row["text"])
        digests = (
            sha256(raw).hexdigest()
            for raw in (pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, small_data)
    assert collect_sorted_tuples(result_df) == sort_rows(expected)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
