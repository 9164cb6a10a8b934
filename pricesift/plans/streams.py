"""Queries that replay a stored table through a streaming job and return its output once the stream terminates."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.plans.inputs import table_path, train_and_save_classifier
from pricesift.session import new_scratch_path
from pricesift.streaming import logs, pages, scores
from pricesift.streaming.runner import replay


def stream_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set incrementally from micro-batches of pages."""
    source, trigger_settings = replay(spark, table_path(data_dir, "raw_data"))
    output_dir = new_scratch_path(spark, "streamed-set")
    return pages.stream_training_rows(
        spark, source, table_path(data_dir, "shops"), output_dir, trigger_settings
    ).rows


def stream_page_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each streamed page using a newly trained and reloaded model."""
    source, trigger_settings = replay(spark, table_path(data_dir, "raw_data"))
    output_dir = new_scratch_path(spark, "streamed-predictions")
    return pages.stream_predictions(
        spark,
        source,
        train_and_save_classifier(spark, data_dir),
        output_dir,
        trigger_settings,
    ).rows


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed pages whose candidates include the user price, per day and domain."""
    source, trigger_settings = replay(spark, table_path(data_dir, "raw_data"))
    return pages.stream_coverage(
        spark, source, new_scratch_path(spark, "streamed-coverage"), trigger_settings
    ).rows


def stream_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidates per model and page from a stream of out-of-order scores."""
    source, trigger_settings = replay(spark, table_path(data_dir, "candidate_scores"))
    output_dir = new_scratch_path(spark, "streamed-candidates")
    return scores.stream_top_candidates(
        spark,
        source,
        table_path(data_dir, "training_rows"),
        output_dir,
        trigger_settings,
    ).rows


def stream_tuning_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best result per hyperparameter search from a stream of out-of-order log lines."""
    source, trigger_settings = replay(spark, table_path(data_dir, "tuning_log_lines"))
    return logs.stream_tuning_best(
        spark, source, new_scratch_path(spark, "streamed-results"), trigger_settings
    ).rows
