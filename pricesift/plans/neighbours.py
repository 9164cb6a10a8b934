"""Queries built on the nearest-neighbour join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.functions.numbers import round_exactly
from pricesift.jobs import training
from pricesift.models.neighbour_vote import NeighbourVote
from pricesift.operators.candidates import extract_numeric_candidates
from pricesift.operators.features import BASIC_FEATURES, drop_invalid
from pricesift.operators.neighbours import nearest_other_rows
from pricesift.operators.ranking import PAGE_KEYS, PRICE_DECIMALS, rank_candidates
from pricesift.operators.review import build_candidate_review
from pricesift.operators.sampling import LABEL
from pricesift.plans.inputs import load_candidate_pages, table, table_path
from pricesift.session import (
    SMALL_ARROW_BATCH_CONF,
    create_isolated_session,
    new_scratch_path,
)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training row's three exact nearest neighbours, excluding itself, to audit labels and k-NN votes."""
    return nearest_other_rows(drop_invalid(table(spark, data_dir, "training_rows")))


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per training row, searching only its own feature-space cell."""
    return nearest_other_rows(
        drop_invalid(table(spark, data_dir, "training_rows")), exact=False
    )


def _rank_by_knn_vote(
    spark: SparkSession, data_dir: str, places: int, *details: str
) -> DataFrame:
    candidates_df = extract_numeric_candidates(
        load_candidate_pages(
            create_isolated_session(spark, SMALL_ARROW_BATCH_CONF), data_dir
        )
    )
    model = NeighbourVote.fit(table(spark, data_dir, "training_rows"))
    scored_df = model.score(
        candidates_df.select(*PAGE_KEYS, "cand_ord", *BASIC_FEATURES, *details)
    )
    return rank_candidates(
        scored_df.dropna(subset="proba"), PAGE_KEYS, places, "cand_ord"
    )


def knn_predict_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's price with k-NN (k=3). Pages without candidates get a null price."""
    predicted_price = round_exactly(F.col("value_clean"), PRICE_DECIMALS).alias(
        "predicted_price"
    )
    best_df = _rank_by_knn_vote(spark, data_dir, 1).select(
        *PAGE_KEYS, "cand_ord", "proba", predicted_price
    )
    return (
        table(spark, data_dir, "raw_data")
        .selectExpr("id AS raw_data_id")
        .join(best_df, "raw_data_id", "left")
    )


def knn_top_candidates(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each page's top candidates by k-NN score, with their raw text and source location."""
    detail_cols = ("source", "value_raw", "tag", "css_class", "json_path")
    ranked_df = _rank_by_knn_vote(spark, data_dir, places, *detail_cols).withColumn(
        "tag", F.nullif("tag", F.lit(""))
    )
    return ranked_df.select(
        *PAGE_KEYS, "place", "cand_ord", "value_clean", "proba", *detail_cols
    )


def review_page_candidates(
    spark: SparkSession, data_dir: str, term: str = "ali", places: int = 5
) -> DataFrame:
    """Return the top k-NN candidates, with their markup and match result, for pages whose URL contains ``term``."""
    model = NeighbourVote.fit(table(spark, data_dir, "training_rows"))
    matching_df = table(spark, data_dir, "raw_data").filter(F.col("url").contains(term))
    return build_candidate_review(
        matching_df,
        lambda pages_df: model.score(extract_numeric_candidates(pages_df)),
        places,
    )


def train_knn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the k-NN classifier, and return each row's split, with predictions for holdout rows."""
    scored_df = training.train_knn(
        spark, table_path(data_dir, "training_rows"), new_scratch_path(spark, "models")
    ).rows
    return scored_df.select("row_id", LABEL, "split", "proba", "predicted")
