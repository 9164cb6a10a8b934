"""Queries that rank candidates and evaluate models using the stored scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.functions.numbers import is_finite, round_exactly
from pricesift.operators import metrics, ranking, uncertainty
from pricesift.operators.ranking import MODEL_PAGE_KEYS
from pricesift.operators.resampling import BootstrapSettings
from pricesift.plans.inputs import table

CHAMPION = "best"


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    # Use a sort-merge join: scores compress so well that Spark would otherwise broadcast millions of rows.
    return table(spark, data_dir, "candidate_scores").hint("merge")


def _load_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.join_scores(
        table(spark, data_dir, "training_rows"), _load_scores(spark, data_dir)
    )


def ranked_candidates(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top candidates per model and page, with the details needed to review them."""
    ranked_df = ranking.rank_candidates(
        _load_scored_rows(spark, data_dir), MODEL_PAGE_KEYS, places
    )
    return ranked_df.select(
        *MODEL_PAGE_KEYS,
        "place",
        "row_id",
        "value_clean",
        "proba",
        "source",
        "tag",
        "depth"
    )


def best_candidate(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> DataFrame:
    """Return the model's top-scoring price for each training page, or null if it scored none of the page's rows."""
    scores_df = _load_scores(spark, data_dir).filter(F.col("model_name") == model_name)
    scored_df = ranking.join_scores(
        table(spark, data_dir, "training_rows"), scores_df, "left"
    )
    best_df = ranking.select_best_candidates(
        scored_df, F.col("model_name").isNotNull() & is_finite("value_clean")
    )
    predicted_price = round_exactly(F.col("value_clean"), ranking.PRICE_DECIMALS).alias(
        "predicted_price"
    )
    return best_df.select(
        "raw_data_id",
        "row_id",
        predicted_price,
        F.col("proba").alias("best_proba"),
        "candidates",
    )


def prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one prediction record per model and page, with its top three candidates and a hit flag."""
    return ranking.build_prediction_records(
        _load_scored_rows(spark, data_dir), MODEL_PAGE_KEYS
    )


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1, top-3 and top-5 accuracy against the user price, per model and match rule."""
    return metrics.top_k_accuracy(_load_scored_rows(spark, data_dir), ["model_name"])


def bootstrap_top3_accuracy(
    spark: SparkSession,
    data_dir: str,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Compute each model's top-3 accuracy with a page-level bootstrap confidence interval and standard error."""
    return uncertainty.accuracy_intervals(
        uncertainty.page_hits(_load_scored_rows(spark, data_dir)), settings
    )


def bootstrap_model_leads(
    spark: SparkSession, data_dir: str, champion: str = CHAMPION
) -> DataFrame:
    """Compute each challenger's top-3 accuracy difference from the champion and its statistical significance."""
    return uncertainty.lead_intervals(
        uncertainty.page_hits(_load_scored_rows(spark, data_dir)), champion
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, F1 and log loss per model."""
    scored_df = _load_scored_rows(spark, data_dir).filter(is_finite("proba"))
    return scored_df.groupBy("model_name").agg(
        *metrics.alias_metrics(metrics.classification_metrics())
    )


def champion_challenger(
    spark: SparkSession, data_dir: str, champion: str = CHAMPION
) -> DataFrame:
    """Check whether each challenger would replace the champion, comparing F1 on the rows both models scored."""
    return metrics.compare_to_champion(
        table(spark, data_dir, "training_rows"), _load_scores(spark, data_dir), champion
    )
