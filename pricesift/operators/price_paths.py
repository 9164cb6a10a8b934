"""Price prediction from a page's JSON responses, using the path that holds the price on the shop's other pages.

This needs no model, and each prediction is explainable by its JSON path and that path's observed accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import to_indicator, is_finite
from pricesift.functions.prices import parse_price, price_match
from pricesift.operators.json_paths import extract_leaves_with_prices
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.shops import domain_or_empty
from pricesift.operators.skew import salted_join

_PATH_KEYS = ["domain", "json_path"]


def extract_path_prices(pages: DataFrame) -> DataFrame:
    """Extract one price (``reading``) per page ``id`` and ``json_path``.

    ``tested`` flags rows that have a user price, and ``agreeing`` flags those that match it.
    A path yields a price only if all its finite numbers and price strings are equal, which excludes lists of other
    products. Pages without a domain are skipped because they have no shop to learn from.
    """
    leaves_df = extract_leaves_with_prices(pages).filter(
        (F.col("domain") != "") & is_finite("number")
    )
    min_max_df = leaves_df.groupBy("id", "price", *_PATH_KEYS).agg(
        F.min("number").alias("reading"), F.max("number").alias("top")
    )
    return min_max_df.filter("reading = top").select(
        "id",
        *_PATH_KEYS,
        "reading",
        to_indicator(F.isnotnull("price")).alias("tested"),
        to_indicator(price_match(F.col("reading"), F.col("price"))).alias("agreeing"),
    )


def aggregate_path_stats(path_prices: DataFrame) -> DataFrame:
    """Count ``read_pages``, ``tested_pages`` and ``agreeing_pages`` per ``domain`` and ``json_path``."""
    counts = (F.sum(flag).alias(f"{flag}_pages") for flag in ("tested", "agreeing"))
    return path_prices.groupBy(_PATH_KEYS).agg(
        F.count("*").alias("read_pages"), *counts
    )


def predict_prices_by_path(
    pages: DataFrame,
    path_prices: DataFrame,
    path_stats: DataFrame,
    trust_threshold: float = 0.5,
) -> DataFrame:
    """Return every page with the ``predicted_price`` at its most trusted ``json_path`` and an ``is_hit`` flag.

    A path's ``trust`` is (agreeing + 1) / (tested + 2) over the shop's other pages. This leave-one-out score avoids
    label leakage, except between copies of a page submitted twice. Ties go to the path that sorts first.
    The prediction is null if no path exceeds ``trust_threshold``, and ``is_hit`` is null if either the prediction
    or the user price is missing.
    """
    key_counts_df = path_stats.select(*_PATH_KEYS, F.col("read_pages").alias("count"))
    joined_df = salted_join(
        path_stats.filter("agreeing_pages > 0"),
        path_prices,
        _PATH_KEYS,
        "inner",
        key_counts_df,
    )
    leave_one_out_df = joined_df.withColumns(
        {
            f"{flag}_pages": F.col(f"{flag}_pages") - F.col(flag)
            for flag in ("tested", "agreeing")
        }
    )
    scored_df = leave_one_out_df.withColumn(
        "trust", (F.col("agreeing_pages") + 1) / (F.col("tested_pages") + 2)
    )
    eligible_df = scored_df.filter(
        (F.col("agreeing_pages") > 0) & (F.col("trust") > trust_threshold)
    ).drop("domain")
    best_paths_df = top_n_per_group(
        eligible_df, ["id"], [F.desc("trust"), "json_path"], 1
    )

    all_pages_df = pages.select(
        "id", domain_or_empty(), parse_price("price_user").alias("price")
    )
    is_hit = F.when(F.col("tested") == 1, F.col("agreeing") == 1).alias("is_hit")
    explanation_cols = "json_path", "agreeing_pages", "tested_pages", "trust"
    prediction_cols = (
        F.col("reading").alias("predicted_price"),
        F.col("price").alias("price_user"),
        is_hit,
    )
    return all_pages_df.join(best_paths_df, "id", "left").select(
        "id", "domain", *explanation_cols, *prediction_cols
    )
