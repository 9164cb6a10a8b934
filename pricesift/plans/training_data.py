"""Queries that validate, profile, featurize, split and balance the stored training set."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.jobs import datasets
from pricesift.operators import features, profiling, sampling
from pricesift.operators.sampling import LABEL
from pricesift.plans.inputs import table, table_path
from pricesift.session import new_scratch_path


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "training_rows")


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training rows with their four clipped features and label."""
    features_df = features.with_basic_features(_load_training_rows(spark, data_dir))
    return features_df.select("row_id", "raw_data_id", *features.BASIC_FEATURES, LABEL)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extended network's twelve features, covering magnitude, number format, tag and currency symbols."""
    return features.with_extended_features(_load_training_rows(spark, data_dir)).select(
        "row_id", *features.EXTENDED_FEATURES
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve price features used by the tree and shop models."""
    return features.with_price_features(_load_training_rows(spark, data_dir)).select(
        "row_id", *features.PRICE_FEATURES
    )


def encode_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's shop domain to an index for embeddings or one-hot encoding."""
    input_paths = table_path(data_dir, "training_rows"), table_path(data_dir, "shops")
    encoded_df = datasets.encode_shops(
        spark, *input_paths, new_scratch_path(spark, "shop-encoding")
    ).rows
    return encoded_df.select("row_id", "domain", "shop_index", "shop_count")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct pages per label."""
    return profiling.class_balance(_load_training_rows(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature: invalid values, mean, dispersion and exact quartiles."""
    return profiling.profile_features(
        _load_training_rows(spark, data_dir), features.BASIC_FEATURES
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature per label in a single pass."""
    return profiling.approximate_quartiles(
        _load_training_rows(spark, data_dir), ("value_clean", "depth", "css_len")
    )


def inconsistent_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with more than one distinct user price."""
    return profiling.find_inconsistent_page_prices(_load_training_rows(spark, data_dir))


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labels produced by each of the three price match rules with the stored labels."""
    return profiling.compare_match_rules(_load_training_rows(spark, data_dir))


def row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random train/test split, holding out exactly 20% of the rows."""
    return sampling.split_rows(
        _load_training_rows(spark, data_dir).select("row_id", LABEL)
    )


def page_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random train/test split grouped by page, holding out exactly 20% of the pages."""
    return sampling.split_pages(
        _load_training_rows(spark, data_dir).select("row_id", "raw_data_id")
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to one of three folds, stratified by label."""
    return sampling.assign_folds(
        _load_training_rows(spark, data_dir).select("row_id", LABEL)
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set balanced by oversampling and return each row's copy count."""
    balanced_df = datasets.oversample(
        spark,
        table_path(data_dir, "training_rows"),
        new_scratch_path(spark, "balanced"),
    ).rows
    return balanced_df.filter("copy_no = 1").select(
        "row_id", "raw_data_id", LABEL, "copies"
    )


def balanced_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, validation and test sets, and return each row's split and copy count."""
    splits_df = datasets.prepare_splits(
        spark, table_path(data_dir, "training_rows"), new_scratch_path(spark, "splits")
    ).rows
    return splits_df.filter("copy_no = 1").select(
        "row_id", "raw_data_id", LABEL, "split", "copies"
    )
