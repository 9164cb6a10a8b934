"""Queries that run each corpus operator with production settings over its full table in a data directory."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.llm import bpe
from pricesift.llm.alignment import align_tokenizers
from pricesift.llm.block_max import (
    build_block_index,
    search_top_inner_products,
    quantize,
)
from pricesift.llm.extraction import extract_main_text
from pricesift.llm.language import fit_language_model, identify_languages
from pricesift.llm.lexical_search import rank_documents
from pricesift.llm.lm_scoring import score_documents
from pricesift.llm.packing import assign_bucket_batches, with_word_token_count
from pricesift.llm.prefix_forest import find_nearest_by_inner_product
from pricesift.llm.quality import fit_limits, evaluate_quality
from pricesift.llm.secret_scan import GENERIC_RULES, find_secrets
from pricesift.llm.simhash import find_near_duplicate_groups
from pricesift.llm.token_groups import TokenizerPair
from pricesift.llm.warc import read_archives, resolve_revisits, write_archives
from pricesift.session import spread, new_scratch_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNMENT_TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for per-document processing."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = find_near_duplicate_groups(documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sequence a bucket, batch and slot, using word count as the token count."""
    return assign_bucket_batches(with_word_token_count(documents(spark, data_dir)))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and rejection reason, with limits fitted per language."""
    docs = documents(spark, data_dir)
    evaluated_df = evaluate_quality(docs, fitted=fit_limits(docs, by=["lang"]))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio", "fitted_low"
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors)


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained with one of seven folds held out."""
    return score_documents(documents(spark, data_dir), _is_held_out(7))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(_pages(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(VOCABULARY_FILE, tokenizer_dir)
    decoder = bpe.Decoder(ranks)

    # Spark runs this UDF in the same Python worker as the encoder, so token ids avoid a round trip through the JVM.
    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            columns = {
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in token_ids
                ],
                "decoded_sha256": [
                    sha256(raw).hexdigest()
                    for raw in decoder.decode(token_ids).to_pylist()
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    return documents(spark, data_dir).select(
        "doc_id", F.inline(F.array(compute_digests(bpe.encode("text", ranks))))
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read back each record's type and the size and digest of its full payload."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(_pages(spark, data_dir), archive_dir)
    metrics = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records_df = read_archives(spark, archive_dir).withColumns(metrics)
    metrics_df = records_df.select(
        "page_id",
        *metrics,
        "record_type",
        "record_id",
        "refers_to",
        "segments",
        "problem",
    )
    return resolve_revisits(metrics_df, list(metrics)).select(
        "page_id",
        *metrics,
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "segments",
        "problem",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's generic secret counts by kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def highest_integer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours by inner product for each quantized embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("weights"))
    return search_top_inner_products(
        vectors.filter("vec_id % 20 = 0"), build_block_index(vectors)
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and include a digest of the alignment groups."""

    def compute_digest(serialized_groups: Column) -> Column:
        return F.when(serialized_groups == "", "").otherwise(
            F.sha2(serialized_groups, 256)
        )

    tokenizers = TokenizerPair.read(*ALIGNMENT_TOKENIZER_FILES, tokenizer_dir)
    alignment = align_tokenizers(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizers, compute_digest
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    return rank_documents(
        spark.read.parquet(f"{data_dir}/benchmark.parquet"), documents(spark, data_dir)
    )
