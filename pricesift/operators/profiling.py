"""Profiling and data quality checks to run on a training set before fitting a model."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import INFINITY, is_finite
from pricesift.functions.prices import MATCH_RULES, price_match
from pricesift.operators.quantiles import RankedValues, values_at_ranks
from pricesift.operators.sampling import LABEL

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, distinct page count and row share per label, along with the total page count."""
    per_page_df = df.groupBy("raw_data_id").agg(
        F.count("*").alias("rows"), F.sum(LABEL).alias("matches")
    )
    label_stats = (
        F.struct(
            F.lit(label).alias(LABEL),
            F.sum(count).alias("row_count"),
            F.count_if(count > 0).alias("page_count"),
        )
        for label, count in enumerate(
            [F.col("rows") - F.col("matches"), F.col("matches")]
        )
    )
    totals_df = per_page_df.agg(
        F.array(*label_stats).alias("labels"),
        F.sum("rows").alias("total_rows"),
        F.count("*").alias("total_pages"),
    )
    per_label_df = totals_df.select(
        F.inline("labels"), "total_rows", "total_pages"
    ).filter(F.col("page_count") > 0)
    return per_label_df.selectExpr(
        LABEL,
        "row_count",
        "page_count",
        "row_count / total_rows AS row_share",
        "total_pages",
    )


def _interpolate(order_stats: RankedValues, quantile: float) -> float:
    position = quantile * (order_stats.count - 1)
    low = order_stats.at[math.floor(position)]
    high = order_stats.at[math.ceil(position)]
    fraction = position % 1
    return low if low == high else low * (1 - fraction) + high * fraction


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with invalid value counts, and summary stats and exact quartiles of finite values."""
    values = [F.col(name).cast("double") for name in features]
    unpivoted_df = df.select(
        F.posexplode(F.array(*values)).alias("group", "value")
    ).filter(is_finite("value"))

    def get_quartile_ranks(feature_index: int, sizes: dict[int, int]) -> set[int]:
        return {
            round_fn(q * (sizes[feature_index] - 1))
            for q in QUARTILES.values()
            for round_fn in (math.floor, math.ceil)
        }

    order_stats = values_at_ranks(unpivoted_df, get_quartile_ranks)

    def build_profile(feature_index: int, value: Column) -> Column:
        finite_value = F.when(is_finite(value), value)
        quartiles = {
            name: (
                _interpolate(order_stats[feature_index], q)
                if feature_index in order_stats
                else None
            )
            for name, q in QUARTILES.items()
        }
        return F.struct(
            F.lit(features[feature_index]).alias("feature"),
            F.count_if(F.isnull(value)).alias("null_count"),
            F.count_if(F.isnan(value)).alias("nan_count"),
            F.count_if(F.abs(value) == INFINITY).alias("infinite_count"),
            F.count(finite_value).alias("finite_count"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_samp(finite_value).alias("std_value"),
            F.min(finite_value).alias("min_value"),
            *(
                F.lit(quartile).cast("double").alias(name)
                for name, quartile in quartiles.items()
            ),
            F.max(finite_value).alias("max_value"),
        )

    profiles = F.array(
        *(
            build_profile(feature_index, value)
            for feature_index, value in enumerate(values)
        )
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def approximate_quartiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, range and approximate quartiles of each feature's finite values per label in one pass."""
    unpivoted_df = df.unpivot(
        LABEL, [F.col(name).cast("double") for name in features], "feature", "value"
    )
    summary_df = (
        unpivoted_df.filter(is_finite("value"))
        .groupBy(LABEL, "feature")
        .agg(
            F.count("*").alias("finite_count"),
            F.min("value").alias("min_value"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), SKETCH_ACCURACY
            ).alias("quartiles"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = (
        F.get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    )
    return summary_df.select(
        LABEL, "feature", "finite_count", "min_value", *quartiles, "max_value"
    )


def find_inconsistent_page_prices(df: DataFrame) -> DataFrame:
    """Return pages with more than one distinct user price, which makes their labels inconsistent."""
    price = F.col("price")
    per_price_df = df.groupBy(
        "raw_data_id", F.nanvl("price_user", F.lit(None)).alias("price")
    ).count()
    per_page_df = per_price_df.groupBy("raw_data_id").agg(
        F.count(price).alias("price_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum("count").alias("row_count"),
    )
    return per_page_df.filter(F.col("price_count") > 1)


def compare_match_rules(df: DataFrame) -> DataFrame:
    """Count matched rows, matched pages and conflicts with the stored label, per source and match rule."""
    is_positive = F.col(LABEL) == 1
    page_aggs = [F.count("*").alias("rows")]
    rule_stats = []
    for rule in MATCH_RULES:
        is_match = price_match(F.col("value_clean"), F.col("price_user"), rule)
        page_aggs += [
            F.count_if(is_match).alias(rule),
            F.count_if(is_match != is_positive).alias(f"{rule}_conflicts"),
        ]
        rule_stats.append(
            F.struct(
                F.lit(rule).alias("match_rule"),
                F.sum("rows").alias("row_count"),
                F.sum(rule).alias("matched_rows"),
                F.count_if(F.col(rule) > 0).alias("matched_pages"),
                F.sum(f"{rule}_conflicts").alias("label_conflicts"),
            )
        )
    per_page_df = df.groupBy("source", "raw_data_id").agg(*page_aggs)
    return (
        per_page_df.groupBy("source")
        .agg(F.array(*rule_stats).alias("rules"))
        .select("source", F.inline("rules"))
    )


def approximate_page_counts(pages: DataFrame, *group_cols: Column) -> DataFrame:
    """Count pages per group, and estimate their distinct URLs and clients to within about 1%."""

    def estimate_distinct(column: str) -> Column:
        # Hash the values first because the HLL sketch skips empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 14))

    return pages.groupBy(*group_cols).agg(
        F.count("*").alias("page_count"),
        estimate_distinct("url").alias("url_count"),
        estimate_distinct("fingerprint").alias("client_count"),
    )
