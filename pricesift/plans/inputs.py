"""Shared query inputs: the tables in a data directory and a classifier trained on them."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.jobs.training import train_boosted_classifier
from pricesift.session import new_scratch_path
from pricesift.sources.tables import TABLE_SCHEMAS, read_pages, read_table


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and validate its columns against the declared schema."""
    return read_table(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``id`` and ``columns`` (all by default) from the captured pages, partitioned for per-page processing."""
    return read_pages(spark, table_path(data_dir, "raw_data"), *columns)


def load_candidate_pages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load pages for candidate extraction: ``raw_data_id``, ``content_html``, ``xhrs`` and any extra ``columns``."""
    return pages(spark, data_dir, "content_html", "xhrs", *columns).withColumnRenamed(
        "id", "raw_data_id"
    )


def train_and_save_classifier(spark: SparkSession, data_dir: str) -> str:
    """Train the boosted classifier on the stored training set and return the saved model's path."""
    models_dir = new_scratch_path(spark, "models")
    return train_boosted_classifier(
        spark, table_path(data_dir, "training_rows"), models_dir
    ).report["model"]
