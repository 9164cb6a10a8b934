"""Ranking of scored candidates to produce one prediction per page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import INFINITY, is_finite, round_exactly
from pricesift.functions.prices import price_match
from pricesift.operators.ordering import top_n_per_group, with_group_row_number
from pricesift.operators.skew import salted_join

PAGE_KEYS = ("raw_data_id",)
MODEL_PAGE_KEYS = ("model_name", "raw_data_id")
PRICE_DECIMALS = 2
SCORE_DECIMALS = 3
NUM_PUBLISHED_CANDIDATES = 3


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores, partitioning by ``row_id`` alone so that a join on it needs no second shuffle."""
    return (
        scores.select("row_id", "model_name", "proba").repartition("row_id").distinct()
    )


def join_scores(df: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Join training rows to their deduplicated scores, adding ``model_name`` and ``proba``."""
    return df.join(deduplicate_scores(scores), "row_id", how)


def proba_or_zero() -> Column:
    """Return ``proba`` with null and NaN replaced by 0 for ranking."""
    return F.zeroifnull(F.nanvl("proba", F.lit(0.0)))


def rank_candidates(
    scored: DataFrame, page_keys: Sequence[str], n: int, tiebreaker: str = "row_id"
) -> DataFrame:
    """Return each page's top ``n`` finite-valued candidates with their ``place``; the lower ``tiebreaker`` wins ties."""
    valid_df = scored.filter(is_finite("value_clean")).withColumn(
        "proba", proba_or_zero()
    )
    # Spark sorts fastest when the leading key has high cardinality, so put the page before the model.
    return top_n_per_group(valid_df, page_keys[::-1], [F.desc("proba"), tiebreaker], n)


def build_shortlists(
    scored: DataFrame,
    page_keys: Sequence[str],
    n: int,
    tiebreaker: str = "row_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per page with its top candidate's ``keep`` columns and a ranked ``shortlist`` of the top ``n``."""
    ranked_df = rank_candidates(scored, page_keys, n, tiebreaker)
    is_best = F.col("place") == 1
    return ranked_df.groupBy(*page_keys).agg(
        *(
            F.first(F.when(is_best, F.col(name)), ignorenulls=True).alias(name)
            for name in keep
        ),
        F.sort_array(
            F.collect_list(F.struct("place", tiebreaker, "value_clean", "proba"))
        ).alias("shortlist"),
    )


def select_top_candidates(scored: DataFrame) -> DataFrame:
    """Return the top three scored rows per model and page."""
    return rank_candidates(scored, MODEL_PAGE_KEYS, NUM_PUBLISHED_CANDIDATES).drop(
        "place"
    )


def merge_leaders(collected: DataFrame) -> DataFrame:
    """Deduplicate the ``select_top_candidates`` results of several batches and return the overall top candidates."""
    return select_top_candidates(collected.distinct())


def current_leaders(scored: DataFrame) -> DataFrame:
    """Return one row per model and page with the top three row IDs and the best candidate's value and score."""
    return build_shortlists(
        scored, MODEL_PAGE_KEYS, NUM_PUBLISHED_CANDIDATES
    ).selectExpr(
        *MODEL_PAGE_KEYS,
        "shortlist.row_id AS top_row_ids",
        "shortlist[0].value_clean AS predicted_price",
        "shortlist[0].proba AS best_proba",
    )


def select_best_candidates(
    df: DataFrame, is_eligible: Column, tiebreaker: str = "row_id"
) -> DataFrame:
    """Return each page's eligible candidate count and its best candidate's ``tiebreaker``, value and ``proba``.

    The last three are null for a page without eligible candidates.
    """
    entry = F.when(
        is_eligible,
        F.struct((-proba_or_zero()).alias("rank"), tiebreaker, "value_clean"),
    )
    best_df = df.groupBy(*PAGE_KEYS).agg(
        F.count_if(is_eligible).alias("candidates"), F.min(entry).alias("winner")
    )
    return best_df.select(
        *PAGE_KEYS,
        "candidates",
        f"winner.{tiebreaker}",
        "winner.value_clean",
        (-F.col("winner.rank")).alias("proba"),
    )


def mark_best(scored: DataFrame, tiebreaker: str = "row_id") -> DataFrame:
    """Add ``is_best`` to every candidate. Uses an aggregation so that a page's rows need not share one partition."""
    best_df = select_best_candidates(scored, F.lit(True), tiebreaker)
    key_counts_df = best_df.select(*PAGE_KEYS, F.col("candidates").alias("count"))
    joined_df = salted_join(
        best_df.select(*PAGE_KEYS, F.col(tiebreaker).alias("_best")),
        scored,
        PAGE_KEYS,
        "inner",
        key_counts_df,
    )
    return joined_df.withColumn("is_best", F.col(tiebreaker) == F.col("_best")).drop(
        "_best"
    )


def rank_all_candidates(scored: DataFrame, tiebreaker: str = "row_id") -> DataFrame:
    """Add each candidate's rank within its page as ``place``, and the page's top-ranked value as ``predicted_price``.

    Candidates with a null ``proba`` are kept with a null ``place``. A page with no scored candidates gets a null price.
    """
    is_scored = F.col("proba").isNotNull()
    temp_cols = {
        "_rank": F.coalesce(-F.col("proba"), F.lit(INFINITY)),
        "_price": F.when(is_scored, F.col("value_clean")),
    }
    ranked_df = with_group_row_number(
        scored.withColumns(temp_cols),
        *PAGE_KEYS,
        ["_rank", tiebreaker],
        "place",
        predicted_price="_price",
    )
    return ranked_df.withColumn(
        "place", F.when(is_scored, F.col("place").cast("int"))
    ).drop(*temp_cols)


def build_prediction_records(
    scored: DataFrame,
    page_keys: Sequence[str],
    tiebreaker: str = "row_id",
    keep: Sequence[str] = (),
    n: int = NUM_PUBLISHED_CANDIDATES,
) -> DataFrame:
    """Build one record per page with a finite user price: the predicted price, top ``n`` candidates and a hit flag.

    A page is a hit if the user price matches one of its top three candidates, regardless of ``n``.
    """
    shortlists_df = build_shortlists(
        scored,
        page_keys,
        max(n, NUM_PUBLISHED_CANDIDATES),
        tiebreaker,
        [*keep, "price_user"],
    )
    best_candidate = F.get("shortlist", 0)

    def format_candidate(candidate: Column) -> Column:
        return F.struct(
            round_exactly(candidate["value_clean"], PRICE_DECIMALS).alias("value"),
            round_exactly(candidate["proba"], SCORE_DECIMALS).alias("proba"),
        )

    top_values = F.slice("shortlist.value_clean", 1, NUM_PUBLISHED_CANDIDATES)
    return shortlists_df.filter(is_finite("price_user")).select(
        *page_keys,
        *keep,
        "price_user",
        best_candidate["value_clean"].alias("predicted_price"),
        round_exactly(best_candidate["proba"], SCORE_DECIMALS).alias("score"),
        F.transform(F.slice("shortlist", 1, n), format_candidate).alias(
            "top_candidates"
        ),
        F.exists(
            top_values, lambda value: price_match(value, F.col("price_user"))
        ).alias("is_hit"),
    )
