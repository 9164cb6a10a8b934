"""Evaluation metrics for scores and predicted prices, as aggregate expressions that work with any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import clip, to_indicator, is_finite
from pricesift.functions.prices import MATCH_RULES, price_match
from pricesift.operators.ranking import PAGE_KEYS, deduplicate_scores, build_shortlists
from pricesift.operators.sampling import LABEL

DECISION_THRESHOLD = 0.5
# Clip probabilities to these bounds so that one confident misclassification cannot make log loss infinite.
PROBA_LIMITS = (0.0000001, 0.9999999)


def alias_metrics(metrics: dict[str, Column], *names: str) -> list[Column]:
    """Return the named metrics as aliased columns, or all metrics if no names are given."""
    return [metrics[name].alias(name) for name in names or metrics]


def classification_metrics(proba_col: str = "proba") -> dict[str, Column]:
    """Return confusion matrix counts, accuracy, positive-class F1 and log loss. ``proba_col`` must be finite."""
    predicted = F.col(proba_col) > DECISION_THRESHOLD
    actual = F.col(LABEL) == 1
    tp = F.count_if(predicted & actual)
    fp = F.count_if(predicted & ~actual)
    fn = F.count_if(~predicted & actual)
    tn = F.count_if(~predicted & ~actual)
    clipped_proba = clip(F.col(proba_col), *PROBA_LIMITS)
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": F.try_divide(tp + tn, F.count(proba_col)),
        "f1_score": F.zeroifnull(F.try_divide(2 * tp, 2 * tp + fp + fn)),
        "log_loss": F.avg(
            -F.ln(F.when(actual, clipped_proba).otherwise(1 - clipped_proba))
        ),
    }


def error_metrics(predicted_col: str, actual_col: str) -> dict[str, Column]:
    """Return MAE, MSE, RMSE, R squared and hit rate over rows where both prices are non-null."""
    error = F.col(predicted_col) - F.col(actual_col)
    evaluated_actual = F.when(error.isNotNull(), F.col(actual_col))
    mse = F.avg(error * error)
    return {
        "evaluated": F.count(error),
        "mae": F.avg(F.abs(error)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(evaluated_actual) < F.max(evaluated_actual),
            1 - F.try_divide(mse, F.var_pop(evaluated_actual)),
        ),
        "accuracy_at_1": F.try_divide(
            F.count_if(price_match(F.col(predicted_col), F.col(actual_col))),
            F.count(error),
        ),
    }


def first_hit_ranks(
    scored: DataFrame, group_cols: Sequence[str], max_rank: int, rules: Sequence[str]
) -> DataFrame:
    """Return the rank of the first hit per group and page, in one column per match rule (null if there is no hit)."""
    shortlists = build_shortlists(
        scored, [*group_cols, *PAGE_KEYS], max_rank, keep=["price_user"]
    )

    def first_hit_rank(rule: str) -> Column:
        hits = F.filter(
            "shortlist",
            lambda entry: price_match(entry["value_clean"], F.col("price_user"), rule),
        )
        return F.get(hits, 0)["place"].alias(rule)

    return shortlists.select(*group_cols, *PAGE_KEYS, *map(first_hit_rank, rules))


def top_k_accuracy(
    scored: DataFrame,
    group_cols: Sequence[str],
    ks: Sequence[int] = (1, 3, 5),
    rules: Sequence[str] = MATCH_RULES,
) -> DataFrame:
    """Compute the fraction of pages with the user's price in their top k candidates, per group, match rule and k."""
    hit_counts = [
        F.struct(
            F.lit(rule).alias("match_rule"),
            F.lit(k).alias("k"),
            F.count_if(F.col(rule) <= k).alias("hits"),
        )
        for rule in rules
        for k in ks
    ]
    hit_ranks = first_hit_ranks(scored, group_cols, max(ks), rules)
    aggregated = hit_ranks.groupBy(*group_cols).agg(
        F.count("*").alias("page_count"), F.array(*hit_counts).alias("outcomes")
    )
    return aggregated.select(*group_cols, "page_count", F.inline("outcomes")).select(
        *group_cols,
        "match_rule",
        "k",
        "page_count",
        "hits",
        F.try_divide("hits", "page_count").alias("accuracy")
    )


def compare_to_champion(
    labelled_rows: DataFrame, scores: DataFrame, champion: str
) -> DataFrame:
    """Compare the F1 of each challenger in ``scores`` with that of ``champion`` on the rows both models scored.

    A tie keeps the champion. Without shared rows, a challenger is promoted only if there is no champion.
    """
    is_champion = F.col("model_name") == champion
    champion_scores = (
        deduplicate_scores(scores.filter(is_champion & is_finite("proba")))
        .select("row_id", F.col("proba").alias("champion_proba"))
        .join(labelled_rows.select("row_id", LABEL), "row_id")
    )
    is_shared = is_finite("proba") & F.col("champion_proba").isNotNull()
    paired_scores = deduplicate_scores(scores.filter(~is_champion)).join(
        champion_scores, "row_id", "left"
    )
    shared_scores = paired_scores.withColumns(
        {name: F.when(is_shared, F.col(name)) for name in ("proba", "champion_proba")}
    )

    has_shared_rows = F.count("proba") > 0
    positive_votes = to_indicator(F.col("proba") > DECISION_THRESHOLD) + to_indicator(
        F.col("champion_proba") > DECISION_THRESHOLD
    )
    comparison = shared_scores.groupBy("model_name").agg(
        F.count("proba").alias("shared_rows"),
        F.when(
            has_shared_rows, classification_metrics("champion_proba")["f1_score"]
        ).alias("champion_f1"),
        F.when(has_shared_rows, classification_metrics("proba")["f1_score"]).alias(
            "challenger_f1"
        ),
        F.count_if(positive_votes == 1).alias("disagreements"),
    )
    no_champion = scores.filter(is_champion).agg(F.count("*") == 0).scalar()
    return comparison.withColumn(
        "promote",
        F.coalesce(F.col("challenger_f1") > F.col("champion_f1"), no_champion),
    )
