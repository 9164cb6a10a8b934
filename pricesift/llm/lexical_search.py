"""Exact BM25 ranking in integer arithmetic, over an inverted index stratified by document length normaliser.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N be the number of
documents with terms, L their total length in terms, n a document's length, df a term's document frequency and tf its
frequency in the document. Each occurrence of the term in the query adds

    floor(1000 ln((2 N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + saturation * m))

to the document's score, where the length normaliser m is 100 - length_share + (length_share * n * N) div L.

Texts are read once and never shuffled. Only term counts are shuffled, into shards range-partitioned by normaliser.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm.rows import block_bounds, stage, utf8_bytes
from pricesift.llm.shard_search import search_in_two_phases
from pricesift.llm.strata import SHARD_SCHEMA, index_shard, search_shard
from pricesift.operators.skew import MOST_BROADCAST_BYTES, salted_join, join_lookup
from pricesift.session import compute_num_partitions

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte-level equivalent of TERM_PATTERN for UTF-8: lowercases term bytes and maps all other bytes to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TERM_COUNTS_SCHEMA = "doc_id bigint, n_terms bigint, terms string, tfs array<int>"

# DuckDB query for the top 10 ``documents`` per item in the ``benchmark`` table, using the default settings.
TOP_DOCUMENTS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, translate(unnest(regexp_extract_all(text, '{TERM_PATTERN}')), '{ascii_uppercase}', '{ascii_lowercase}')
          FROM documents) AS terms(doc_id, term)
    GROUP BY doc_id, term
), gains AS (
    SELECT doc_id, term, 100 - 75 + (75 * n * all_documents) // all_terms AS m,
           floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 8 * m)) AS gain
    FROM postings, (SELECT count(DISTINCT doc_id) AS all_documents, sum(tf)::BIGINT AS all_terms FROM postings)
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS written FROM benchmark)
    JOIN gains ON term = translate(written, '{ascii_uppercase}', '{ascii_lowercase}')
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""


@dataclass(frozen=True)
class Bm25Settings:
    """BM25 parameters: ``saturation`` is k1 in tenths, and ``length_share`` is b as a percentage.

    The other settings affect performance only, never results. Each task holds about ``shard_postings`` postings, and a
    stratum with more than ``stratum_documents`` documents is split into blocks with their own score upper bounds.
    """

    saturation: int = 8
    length_share: int = 75
    shard_postings: int = 2**21
    stratum_documents: int = 2**7
    queries_per_task: int = 2**10
    vocabulary_bytes: int = MOST_BROADCAST_BYTES

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_share <= 100:
            raise InputError(
                "The saturation must not be negative, and the length share must be 0 to 100."
            )
        if min(self.shard_postings, self.stratum_documents, self.queries_per_task) < 1:
            raise InputError("Shards, strata and tasks must hold something.")


class StratifiedIndex(NamedTuple):
    """Index ``shards`` in the ``strata`` module's format, and the number of ``documents`` with at least one term."""

    shards: DataFrame
    documents: int
    settings: Bm25Settings


def extract_terms(text: Column | str) -> Column:
    """Tokenise a text into an array of terms, preserving order and duplicates."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(TERM_PATTERN), 0
    )


def _count_terms(
    vocabulary: pa.Array | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's total term count and its term frequencies, the latter limited to ``vocabulary`` if given."""
    for batch in batches:
        for start, end in block_bounds(pc.binary_length(batch["text"]).to_numpy()):
            docs = batch[start:end]
            normalised = [
                text.translate(_NORMALISATION_TABLE).strip() or None
                for text in docs["text"].to_pylist()
            ]
            term_lists = pc.ascii_split_whitespace(
                pa.array(normalised, pa.binary()).view(pa.string())
            )
            terms = term_lists.flatten()
            doc_lengths = term_lists.value_lengths().fill_null(0).cast(pa.int64())
            dictionary = terms.unique() if vocabulary is None else vocabulary
            term_ids = pc.index_in(terms, dictionary).fill_null(-1).to_numpy()
            doc_term_keys = np.arange(len(docs)).repeat(doc_lengths) << 32 | term_ids
            postings, tfs = np.unique(doc_term_keys[term_ids >= 0], return_counts=True)
            offsets = postings.searchsorted(np.arange(len(docs) + 1) << 32)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_terms": doc_lengths,
                    "terms": pc.binary_join(
                        pa.ListArray.from_arrays(
                            offsets, dictionary.take(postings % 2**32)
                        ),
                        " ",
                    ),
                    "tfs": pa.ListArray.from_arrays(offsets, tfs.astype(np.int32)),
                }
            )


def _assign_shards(docs: DataFrame, shard_postings: int) -> DataFrame:
    """Add ``shard`` by range-partitioning strata on cumulative posting count, so a large stratum spans several shards."""
    # The unpartitioned window is small: the mean normaliser is at most 100, so N documents have at most sqrt(200 N)
    # distinct normalisers.
    stratum_sizes = docs.groupBy("normaliser").agg(F.sum("postings").alias("size"))
    strata = stage(
        stratum_sizes.withColumn(
            "end", F.sum("size").over(Window.orderBy("normaliser"))
        ),
        "strata",
    )
    shard = F.expr(
        f"int((end - 1 - pmod(xxhash64(row), size)) DIV {shard_postings})"
    ).alias("shard")
    return join_lookup(docs, strata, ["normaliser"]).select(
        shard, "doc_id", "normaliser", "terms", "tfs"
    )


def build_index(
    docs: DataFrame,
    settings: Bm25Settings = Bm25Settings(),
    vocabulary: pa.Array | None = None,
) -> StratifiedIndex:
    """Build a reusable index over the full ``text`` of each ``doc_id``. Other columns are ignored.

    If ``vocabulary`` is given, only its terms get posting lists, but all terms count towards document length. Null or
    empty texts have no terms and never match. Rows with a null id are dropped, and duplicate rows are indexed as
    separate documents.
    """

    def build_shard(shard_docs: pa.Table) -> pa.Table:
        return index_shard(shard_docs, settings.saturation, settings.stratum_documents)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), utf8_bytes("text").alias("text")
    ).filter("doc_id IS NOT NULL")
    term_counts = texts.mapInArrow(
        partial(_count_terms, vocabulary), _TERM_COUNTS_SCHEMA
    ).filter("n_terms > 0")
    term_counts = stage(
        term_counts.withColumns(
            {"postings": F.size("tfs"), "row": F.monotonically_increasing_id()}
        ),
        "terms",
    )
    num_docs, num_terms, num_postings = term_counts.agg(
        F.count("*"), F.sum("n_terms"), F.sum("postings")
    ).first()

    b_percent = settings.length_share
    normaliser = F.expr(
        f"{100 - b_percent} + (CAST(n_terms AS DECIMAL(12)) * {b_percent * num_docs}) DIV {num_terms or 1}"
    )
    num_shards = compute_num_partitions(
        num_postings or 0,
        (math.ceil(settings.shard_postings / 16), settings.shard_postings),
    )
    stratified = term_counts.filter("postings > 0").withColumn("normaliser", normaliser)
    sharded = _assign_shards(
        stratified, math.ceil((num_postings or 1) / num_shards)
    ).repartitionById(num_shards, "shard")
    shards = stage(
        sharded.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA), "postings"
    )
    return StratifiedIndex(shards, num_docs, settings)


def search_index(
    items: DataFrame, index: StratifiedIndex, top_k: int = 10
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top_k`` documents for each item's full ``text``.

    Only positive scores are returned, with ties broken by ascending ``doc_id``. Items whose text is null or has no
    indexed terms produce no rows. Every other row of ``items`` is ranked separately, even if its id is null or
    duplicated. Empty input on either side yields an empty result, and other columns are ignored.
    """
    if top_k < 1:
        raise InputError("A search needs at least one result.")
    query_items = stage(
        items.select(
            "item_id", "text", F.monotonically_increasing_id().alias("query_id")
        ),
        "items",
    )
    query_terms = (
        query_items.select("query_id", F.explode(extract_terms("text")).alias("term"))
        .groupBy("query_id", "term")
        .count()
    )
    distinct_terms = stage(
        query_terms.select("term", F.lit(True).alias("is_wanted")).distinct(),
        "wanted-terms",
    )
    posting_lists = (
        join_lookup(index.shards.filter("term IS NOT NULL"), distinct_terms, ["term"])
        .filter("is_wanted")
        .drop("is_wanted")
    )

    idf = F.floor(1000 * F.ln((2 * index.documents + 2) / (2 * F.sum("df") + 1)))
    term_idfs = stage(
        posting_lists.groupBy("term").agg(
            idf.alias("rarity"), F.count("*").alias("count")
        ),
        "rarities",
    )
    term_weights = join_lookup(query_terms, term_idfs.drop("count"), ["term"]).filter(
        "rarity > 0"
    )
    term_weights = term_weights.select(
        "query_id", "term", (F.col("count") * F.col("rarity")).alias("weight")
    )

    max_impacts = posting_lists.select("term", "shard", "top_impact")
    max_impacts = salted_join(
        term_weights, max_impacts, ["term"], "inner", term_idfs.drop("rarity")
    )
    upper_bound = F.sum(F.col("weight") * F.col("top_impact")).alias("bound")
    shard_bounds = stage(
        max_impacts.groupBy("query_id", "shard").agg(upper_bound), "shard-bounds"
    )
    first_shards = shard_bounds.groupBy("query_id").agg(
        F.max_by("shard", F.struct("bound", "shard")).alias("first_shard")
    )
    queries = term_weights.groupBy("query_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("own")
    )
    queries = queries.selectExpr(
        "query_id", "own.term AS terms", "own.weight AS weights"
    ).join(first_shards, "query_id")

    def select_candidate_shards(query_thresholds: DataFrame) -> DataFrame:
        return query_thresholds.join(shard_bounds, "query_id").filter("bound >= floor")

    shards = posting_lists.unionByName(index.shards.filter("term IS NULL")).drop(
        "df", "top_impact"
    )
    search_fn = partial(search_shard, top_k)
    queries_per_task = index.settings.queries_per_task
    top_hits = search_in_two_phases(
        shards,
        stage(queries, "queries"),
        select_candidate_shards,
        search_fn,
        top_k,
        queries_per_task,
    )
    return top_hits.join(query_items, "query_id").select(
        "item_id", "rank", F.col("found_id").alias("doc_id"), "score"
    )


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    top_k: int = 10,
    settings: Bm25Settings = Bm25Settings(),
) -> DataFrame:
    """Build a single-use index over ``docs`` and query it with ``search_index``.

    If the query terms fit in ``vocabulary_bytes``, they are sent to the executors so that other terms are filtered out
    before the shuffle.
    """
    terms = items.select(F.explode(extract_terms("text")).alias("term")).distinct()
    size_bytes = terms.agg(F.sum(F.octet_length("term") + 4)).first()[0] or 0
    vocabulary = (
        terms.toArrow()["term"].combine_chunks()
        if size_bytes <= settings.vocabulary_bytes
        else None
    )
    return search_index(items, build_index(docs, settings, vocabulary), top_k)
