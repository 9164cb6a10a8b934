"""Evaluate a classifier on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.operators.metrics import (
    classification_metrics,
    first_hit_ranks,
    alias_metrics,
)
from pricesift.operators.sampling import LABEL
from pricesift.session import materialize, run_concurrently


def assess_rows(scored: DataFrame) -> dict[str, float | None]:
    """Compute the row count, accuracy, positive-class F1 and log loss of ``scored``."""
    metrics = alias_metrics(
        classification_metrics(), "accuracy", "f1_score", "log_loss"
    )
    return scored.agg(F.count("*").alias("test_rows"), *metrics).first().asDict()


def evaluate_pages(scored: DataFrame, match_rule: str) -> dict[str, float | None]:
    """Compute the page count and the top-1 and top-3 accuracy of ``scored`` under ``match_rule``."""
    page_count = F.count("*")
    metrics = (
        F.try_divide(F.count_if(F.col(match_rule) <= k), page_count).alias(
            f"top{k}_accuracy"
        )
        for k in (1, 3)
    )
    return (
        first_hit_ranks(scored, (), 3, [match_rule])
        .agg(page_count.alias("test_pages"), *metrics)
        .first()
        .asDict()
    )


def evaluate_scores(scored: DataFrame, match_rule: str) -> dict[str, float | None]:
    """Compute row-level and page-level metrics, materializing ``scored`` so that scoring runs only once."""
    materialized_df = materialize(
        scored.select(
            "row_id", "raw_data_id", "value_clean", "price_user", LABEL, "proba"
        )
    )
    row_metrics, page_metrics = run_concurrently(
        materialized_df.sparkSession,
        lambda: assess_rows(materialized_df),
        lambda: evaluate_pages(materialized_df, match_rule),
    )
    return row_metrics | page_metrics
