"""Queries for price candidate extraction, feature engineering and labelling."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.jobs import datasets
from pricesift.operators import features
from pricesift.operators.candidates import (
    HTML,
    XHRS,
    extract_candidates,
    extract_numeric_candidates,
)
from pricesift.operators.labelling import PAGE_COLUMNS, coverage_by_shop
from pricesift.operators.page_context import flatten_samples
from pricesift.operators.review import extract_candidate_elements
from pricesift.plans.inputs import load_candidate_pages, pages, table, table_path
from pricesift.session import new_scratch_path

_CANDIDATE_KEYS = ("raw_data_id", "cand_ord")


def html_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all text containing a digit from each page's HTML, with its tag, CSS classes and DOM depth."""
    candidates_df = extract_candidates(load_candidate_pages(spark, data_dir), (HTML,))
    return candidates_df.selectExpr(
        "raw_data_id", "cand_ord AS html_ord", "value_raw", "tag", "css_class", "depth"
    )


def html_candidate_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HTML candidates with their enclosing elements, each serialized once, for reviewing predictions."""
    return extract_candidate_elements(load_candidate_pages(spark, data_dir))


def xhr_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbers and price strings from each page's captured XHR responses, with their JSON paths."""
    candidates_df = extract_candidates(load_candidate_pages(spark, data_dir), (XHRS,))
    return candidates_df.selectExpr(
        "raw_data_id", "cand_ord AS xhr_ord", "json_path", "value_raw"
    )


def page_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfiltered HTML and XHR candidates with the page's timestamp, client fingerprint and user price."""
    passthrough_cols = ("created_at", "fingerprint", "price_user")
    candidates_df = extract_candidates(
        load_candidate_pages(spark, data_dir, *passthrough_cols)
    )
    return candidates_df.select(
        *_CANDIDATE_KEYS,
        "source",
        "value_raw",
        "tag",
        "css_class",
        "depth",
        "json_path",
        *passthrough_cols
    )


def inference_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled numeric candidates used for inference."""
    candidates_df = extract_numeric_candidates(load_candidate_pages(spark, data_dir))
    return candidates_df.select(
        *_CANDIDATE_KEYS,
        "source",
        "value_clean",
        "depth",
        "tag",
        "css_len",
        "has_currency"
    )


def price_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve price features from each numeric candidate's raw text."""
    features_df = features.with_price_text_features(
        extract_numeric_candidates(load_candidate_pages(spark, data_dir))
    )
    return features_df.select(*_CANDIDATE_KEYS, *features.PRICE_FEATURES)


def clamped_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four clamped features for every candidate, including non-numeric ones."""
    features_df = features.with_clamped_features(
        extract_candidates(load_candidate_pages(spark, data_dir))
    )
    return features_df.select(*_CANDIDATE_KEYS, *features.BASIC_FEATURES)


def flattened_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample per candidate with candidate features, page features and product options."""
    return flatten_samples(pages(spark, data_dir))


def candidate_coverage_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the candidates include the user price per domain, an upper bound on model accuracy."""
    return coverage_by_shop(
        pages(spark, data_dir, *PAGE_COLUMNS), table(spark, data_dir, "shops")
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled training set from the captured pages and return the written rows."""
    input_paths = table_path(data_dir, "raw_data"), table_path(data_dir, "shops")
    return datasets.build_training_set(
        spark, *input_paths, new_scratch_path(spark, "training-set")
    ).rows


def build_training_set_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled training set from all export lines and return the written rows."""
    input_paths = table_path(data_dir, "export_lines"), table_path(data_dir, "shops")
    return datasets.build_training_set_from_exports(
        spark, *input_paths, new_scratch_path(spark, "training-set")
    ).rows


def build_regression_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regression dataset from all export lines and return the written rows."""
    exports_path = table_path(data_dir, "export_lines")
    return datasets.build_regression_dataset(
        spark, exports_path, new_scratch_path(spark, "regression-dataset")
    ).rows


def refresh_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports by page into an empty training set and return the result."""
    input_paths = table_path(data_dir, "export_lines"), table_path(data_dir, "shops")
    return datasets.refresh_training_set(
        spark, *input_paths, new_scratch_path(spark, "refreshed-set")
    ).rows
