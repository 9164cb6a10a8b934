"""Page-level bootstrap confidence intervals for top-k accuracy and for accuracy differences between models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import to_indicator
from pricesift.operators.metrics import first_hit_ranks
from pricesift.operators.ranking import MODEL_PAGE_KEYS, PAGE_KEYS
from pricesift.operators.resampling import BootstrapSettings, bootstrap_means


def page_hits(scored: DataFrame, k: int = 3, rule: str = "exact") -> DataFrame:
    """Return one row per model and page, with ``hit`` set to 1 if the user's price is in the top ``k`` candidates."""
    hit_ranks = first_hit_ranks(scored, ["model_name"], k, [rule])
    return hit_ranks.select(
        *MODEL_PAGE_KEYS, to_indicator(F.isnotnull(rule)).alias("hit")
    )


def accuracy_intervals(
    hits: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Summarise ``page_hits`` per model: ``page_count``, ``hits``, ``accuracy``, and its confidence interval and error."""
    means = bootstrap_means(hits, ["model_name"], "hit", settings)
    return means.withColumnsRenamed(
        {"count": "page_count", "total": "hits", "mean": "accuracy"}
    )


def lead_intervals(
    hits: DataFrame, champion: str, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Compute each challenger's accuracy ``lead`` over the ``champion`` on shared pages, with a confidence interval.

    The bootstrap is paired, so pages that both models hit or both miss add no noise. ``is_clear`` is true if the
    interval excludes 0. Models that share no pages with the champion are omitted.
    """
    is_champion = F.col("model_name") == champion
    paired = hits.filter(~is_champion).join(
        hits.filter(is_champion).selectExpr(*PAGE_KEYS, "hit AS rival"), list(PAGE_KEYS)
    )
    means = bootstrap_means(
        paired.selectExpr("model_name", "hit - rival AS lead"),
        ["model_name"],
        "lead",
        settings,
    )
    renamed = means.withColumnsRenamed(
        {"count": "shared_pages", "total": "more_hits", "mean": "lead"}
    )
    return renamed.withColumn(
        "is_clear", (F.col("interval_low") > 0) | (F.col("interval_high") < 0)
    )
