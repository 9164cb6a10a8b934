"""Queries on users' product price trackers."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.operators.trackers import (
    flatten_history,
    markup_prices,
    summarise_prices,
)
from pricesift.plans.inputs import table


def _load_tracker_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table(spark, data_dir, name)
        for name in ("trackers", "tracker_urls", "price_history")
    ]


def tracker_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten trackers, their URLs and their price history into one table."""
    return flatten_history(*_load_tracker_tables(spark, data_dir))


def tracker_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tracker's price history and flag whether its latest price meets the target."""
    return summarise_prices(*_load_tracker_tables(spark, data_dir))


def tracker_markup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices in each tracked URL's stored HTML element with the tracker's latest price check."""
    return markup_prices(*_load_tracker_tables(spark, data_dir))
