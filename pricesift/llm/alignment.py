"""Token alignment between two tokenizers, per document and across a corpus.

Both tokenizers split the same bytes: the text with a leading space. Shared token boundaries divide the two sequences
into groups, and two tokens are linked if their byte spans overlap. The counts of linked ids map one vocabulary onto the
other, as needed for cross-tokenizer distillation or embedding transfer.

Texts are deduplicated by shuffling on their full content, so each distinct text is tokenised and aligned once and
weighted by its frequency. Only its metrics are joined back to the documents, using the text's digest as the join key.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesift.llm.rows import block_bounds, stage, utf8_bytes
from pricesift.llm.token_groups import Aligner, PairCodes, TokenizerPair, sum_segments
from pricesift.operators.skew import salted_join

# At 17 bytes per pair, this limits the broadcast to about 9 MB.
MAX_FREQUENT_PAIRS = 2**19
METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Words are deduplicated within a chunk, so larger chunks mean fewer words to tokenise.
_TEXT_BYTES_AT_ONCE = 2**24
_LINK_BYTES_PER_CHUNK = 2**21
_ALIGNED_SCHEMA = "digest binary, count bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"


class Alignment(NamedTuple):
    """Per-document metrics (``documents``) and corpus-wide counts of linked token ids (``pairs``)."""

    documents: DataFrame
    pairs: DataFrame


def parsed_groups(written: Column) -> Column:
    """Parse groups serialised as ``a1,a2|b1;a3|b2,b3`` into an array of structs with id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.substring_index(group, "|", side), ",").cast("array<int>")

    groups = F.array_remove(F.split(written, ";"), "")
    return F.transform(
        groups,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], col_name: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in block_bounds(
            pc.binary_length(batch[col_name]).to_numpy(), chunk_bytes
        ):
            yield batch[start:end]


def _align_batches(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(tokenizers)
    for batch in _split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
        yield from aligner.align(batch)


def _decode_links(
    batch: pa.RecordBatch, codes: PairCodes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's distinct pairs, each link's index into them, and the offsets of each text's links."""
    encoded = pa.array(
        np.frombuffer(b"".join(batch["links"].to_pylist()), codes.kind)
    ).dictionary_encode()
    offsets = (
        np.append(0, pc.binary_length(batch["links"]).to_numpy().cumsum())
        // codes.kind.itemsize
    )
    return (
        encoded.dictionary.to_numpy().astype(np.int64),
        encoded.indices.to_numpy(),
        offsets,
    )


def _count_pairs(
    codes: PairCodes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, "links", _LINK_BYTES_PER_CHUNK):
        pairs, links, offsets = _decode_links(batch, codes)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, links, batch["count"].to_numpy().repeat(np.diff(offsets)))
        yield pa.record_batch({"pair": pairs, "count": counts})


def _sum_frequent_links(
    codes: PairCodes, frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's totals over links found in the sorted ``frequent`` table, and the pairs of unmatched links."""
    lookup_values = {
        "n_best": np.append(frequent["is_best"], False),
        "count_sum": np.append(frequent["count"], 0),
    }
    lookup_keys = np.append(frequent["pair"], -1)
    for batch in _split_batches(batches, "links", _LINK_BYTES_PER_CHUNK):
        pairs, links, offsets = _decode_links(batch, codes)
        indices = lookup_keys[:-1].searchsorted(pairs)
        indices[lookup_keys[indices] != pairs] = -1
        totals = {
            name: sum_segments(values[indices][links], offsets)
            for name, values in lookup_values.items()
        }
        unmatched = np.flatnonzero((indices < 0)[links])
        rare_pairs = pa.ListArray.from_arrays(
            unmatched.searchsorted(offsets), pairs[links[unmatched]]
        )
        yield pa.record_batch({"digest": batch["digest"], **totals, "rare": rare_pairs})


def _compute_link_totals(
    aligned_df: DataFrame,
    pairs_df: DataFrame,
    codes: PairCodes,
    max_frequent_pairs: int,
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per text, broadcasting the most frequent pairs to avoid join skew."""
    frequent = (
        pairs_df.orderBy(F.desc("count"), "pair")
        .limit(max_frequent_pairs)
        .toArrow()
        .sort_by("pair")
    )
    schema = "digest binary, n_best bigint, count_sum bigint, rare array<bigint>"
    subtotals_df = aligned_df.select("digest", "links").mapInArrow(
        partial(_sum_frequent_links, codes, frequent), schema
    )
    subtotals_df = stage(subtotals_df, "weighed-links")
    rare_df = subtotals_df.select("digest", F.explode("rare").alias("pair")).join(
        pairs_df, "pair"
    )
    combined_df = subtotals_df.drop("rare").union(
        rare_df.select("digest", F.col("is_best").cast("bigint"), "count")
    )
    return combined_df.groupBy("digest").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    transform_groups: Callable[[Column], Column] = parsed_groups,
    max_frequent_pairs: int = MAX_FREQUENT_PAIRS,
) -> Alignment:
    """Align the two tokenisations of each full ``text``, excluding special tokens.

    ``pairs`` has ``a_id``, ``b_id``, their link ``count`` across all documents, and ``is_best``, which marks the highest
    count for each B id, including ties. ``documents`` has one row per input row: ``doc_id``, the token counts ``n_a``
    and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is best), ``count_sum`` (the sum of its links'
    pair counts) and ``groups``, the result of applying ``transform_groups`` to the serialised groups. The transform
    runs before staging, so callers that need only a summary avoid writing and shuffling the full groups.

    A text that is null or empty, or that a tokenizer does not reproduce byte for byte, gets zero metrics and no groups.
    Long texts are not truncated, but their groups must fit in a 2 GB column value. Null ids and duplicate rows are all
    counted and each produce an output row. Empty input gives empty results, and other columns are ignored.
    """
    codes = PairCodes.of(*tokenizers.load())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts_df = docs.select("doc_id", utf8_bytes("text").alias("text"))
    distinct_df = texts_df.groupBy("text").count().select(digest, "count", "text")
    aligned_df = distinct_df.mapInArrow(
        partial(_align_batches, tokenizers), _ALIGNED_SCHEMA
    )
    aligned_df = stage(
        aligned_df.withColumn("groups", transform_groups(F.col("groups"))),
        "aligned-texts",
    )

    counts_df = aligned_df.select("count", "links").mapInArrow(
        partial(_count_pairs, codes), "pair bigint, count bigint"
    )
    is_best = F.col("count") == F.max("count").over(
        Window.partitionBy(F.col("pair") % codes.base)
    )
    pairs_df = stage(
        counts_df.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .withColumn("is_best", is_best),
        "pairs",
    )

    totals_df = _compute_link_totals(aligned_df, pairs_df, codes, max_frequent_pairs)
    metrics_df = stage(
        aligned_df.join(totals_df, "digest").select(
            "digest", *METRIC_COLUMNS, "groups"
        ),
        "text-measures",
    )
    key_counts_df = aligned_df.select("digest", "count")
    documents_df = salted_join(
        metrics_df,
        texts_df.select("doc_id", digest),
        ["digest"],
        "inner",
        key_counts_df,
    )
    id_exprs = (
        f"int(pair DIV {codes.base}) AS a_id",
        f"int(pair % {codes.base}) AS b_id",
    )
    return Alignment(
        documents_df.select("doc_id", *METRIC_COLUMNS, "groups"),
        pairs_df.selectExpr(*id_exprs, "count", "is_best"),
    )
