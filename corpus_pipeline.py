"""Build training batches from raw documents: language ID, quality filtering, deduplication, redaction and packing.

Every stage takes the session, the previous stage's output and the data directory. All stages but the last preserve
the input columns, regardless of their names. Every stage handles empty input and reads texts of any length without
truncation. Duplicate rows are processed identically until the near-duplicate stage keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.functions.evaluation import once
from pricesift.llm import bpe
from pricesift.llm.language import UNDETERMINED, fit_language_model, identify_languages
from pricesift.llm.packing import assign_bucket_batches
from pricesift.llm.quality import fit_limits, evaluate_quality
from pricesift.llm.queries import VOCABULARY_FILE, documents
from pricesift.llm.secret_scan import redact_secrets
from pricesift.llm.simhash import SimHash, drop_near_duplicates
from pricesift.session import build_session, new_scratch_path
from pricesift.sources.tables import write_parquet


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct, so columns added by operators cannot overwrite its fields."""
    return docs.select("text", F.struct("*").alias("doc"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts that are null, empty, ambiguous or have no letters.

    Missing labels are filled with the prediction, so the next stage applies the thresholds for the right language.
    """
    accepted_df = identify_languages(
        _nest_row_with_text(docs), fit_language_model(docs)
    ).filter("accepted")
    predicted_lang = F.nullif("lang_pred", F.lit(UNDETERMINED)).try_cast(
        docs.schema["lang"].dataType
    )
    labelled_doc = F.col("doc").withField(
        "lang", F.coalesce("doc.lang", predicted_lang)
    )
    return accepted_df.select(labelled_doc.alias("doc")).select("doc.*")


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, very short, incompressible, or repetitive for their language and length."""
    nested_df = _nest_row_with_text(docs)
    return (
        evaluate_quality(nested_df, fitted=fit_limits(nested_df, by=["doc.lang"]))
        .filter("kept")
        .select("doc.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster of exact or near duplicates.

    Null and empty texts have a fingerprint of zero, so they form a single cluster.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted texts.

    No documents are dropped, and null or empty texts are left unchanged.
    """
    redacted_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    doc = F.when(F.col("n_secrets") > 0, redacted_doc).otherwise(F.col("doc"))
    return (
        redact_secrets(_nest_row_with_text(docs))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's byte-level BPE tokens plus an EOS token to length-bucketed batches, one row per sequence.

    A null or empty text has only the EOS token. Long texts are split into multiple sequences.
    """
    token_ids = bpe.encode("text", bpe.read_ranks(VOCABULARY_FILE))
    return assign_bucket_batches(
        docs.select("doc_id", once(F.size(token_ids) + 1).alias("n_tokens"))
    )


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, persisting each result under ``output`` or a scratch path."""
    docs = documents(spark, sf_dir)
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line. Cleaned documents are stored next to the batches that reference them."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
