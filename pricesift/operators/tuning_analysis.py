"""Analyse hyperparameter search results by top-3 accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesift.functions.numbers import plain_decimal
from pricesift.operators.ordering import top_n_per_group, top_n
from pricesift.operators.quantiles import grouped_median
from pricesift.operators.tuning_logs import LINE_KEYS, METRICS
from pricesift.session import materialize

NETWORK_MODEL_NAME = "mlp"
SCORE_METRIC = "top3_accuracy"
# Means within this tolerance differ only because of floating-point summation order.
TIE_TOLERANCE = 1e-12


def best_result(*columns: str) -> Column:
    """Aggregate the top-scoring result into a ``best`` struct of ``columns``, which break ties in the given order."""
    return F.min(
        F.struct((-F.col(SCORE_METRIC)).alias("rank"), *columns, SCORE_METRIC)
    ).alias("best")


def _gain_percent(mean: str, baseline: str) -> Column:
    """Return the percentage gain of ``mean`` over ``baseline``: null for a zero baseline, exactly 0 for a tie."""
    gain = F.when(F.abs(F.col(mean) - F.col(baseline)) < TIE_TOLERANCE, 0.0).otherwise(
        (F.try_divide(mean, baseline) - 1) * 100
    )
    return F.when(F.col(baseline) != 0, gain)


def summarise_metrics(results: DataFrame) -> DataFrame:
    """Compute the result count, mean, sample standard deviation and maximum per log and metric."""
    return (
        results.unpivot("log_id", list(METRICS), "metric", "value")
        .groupBy("log_id", "metric")
        .agg(
            F.count("*").alias("results"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.max("value").alias("max_value"),
        )
    )


def summarise_logs(results: DataFrame) -> DataFrame:
    """Return each log's top-3 accuracy statistics and the first configuration to reach its maximum."""
    detail_cols = (
        "accuracy",
        "f1_score",
        "hidden_layer_sizes",
        "solver",
        "learning_rate_init",
    )
    materialized = materialize(results.select(*LINE_KEYS, SCORE_METRIC, *detail_cols))
    per_log = materialized.groupBy("log_id").agg(
        F.count("*").alias("results"),
        F.max(SCORE_METRIC).alias("max_top3"),
        F.avg(SCORE_METRIC).alias("mean_top3"),
        F.stddev_samp(SCORE_METRIC).alias("std_top3"),
        best_result("line_no", *detail_cols),
    )
    return per_log.join(
        grouped_median(materialized, ["log_id"], SCORE_METRIC, "median_top3"), "log_id"
    ).select(
        *per_log.columns[:-1],
        "median_top3",
        F.col("best.line_no").alias("best_line_no"),
        *(f"best.{name}" for name in detail_cols),
    )


def setting_stats(results: DataFrame) -> DataFrame:
    """Compute top-3 accuracy statistics per log for each solver, learning rate and architecture."""
    settings = [
        "solver",
        plain_decimal(F.col("learning_rate_init")).alias("learning_rate_init"),
        "hidden_layer_sizes",
    ]
    return (
        results.unpivot(["log_id", SCORE_METRIC], settings, "param", "setting")
        .groupBy("log_id", "param", "setting")
        .agg(
            F.count("*").alias("results"),
            F.avg(SCORE_METRIC).alias("mean_top3"),
            F.stddev_samp(SCORE_METRIC).alias("std_top3"),
            F.max(SCORE_METRIC).alias("max_top3"),
        )
    )


def recommend_settings(stats: DataFrame) -> DataFrame:
    """Return the best setting, runner-up and percentage gain per log and parameter in ``setting_stats`` output.

    Ties for the highest mean are broken by lexicographic order of the setting.
    """
    group_keys = ("log_id", "param")
    mean = F.col("mean_top3")
    # Any setting tied with either of the top two means falls in the top three buckets of width TIE_TOLERANCE. Both
    # limits apply before their shuffles, so few rows are shuffled even for searches with many settings.
    first_two_per_mean = top_n_per_group(
        stats, [*group_keys, "mean_top3"], ["setting"], 2
    )
    bucket_rank = F.dense_rank().over(
        Window.partitionBy(*group_keys).orderBy(F.desc(F.rint(mean / TIE_TOLERANCE)))
    )
    candidates = first_two_per_mean.withColumn("band", bucket_rank).filter(
        F.col("band") <= 3
    )
    grouped = candidates.groupBy(*group_keys).agg(
        F.collect_list(F.struct("setting", mean)).alias("field")
    )

    def select_best(entries: Column) -> Column:
        max_mean = F.array_max(entries["mean_top3"])
        return F.array_min(
            F.filter(
                entries, lambda entry: max_mean - entry["mean_top3"] < TIE_TOLERANCE
            )
        )

    remaining = F.filter(
        "field", lambda entry: entry["setting"] != F.col("best.setting")
    )
    top_two = grouped.withColumn("best", select_best(F.col("field"))).withColumn(
        "second", select_best(remaining)
    )
    return top_two.select(
        *group_keys,
        F.col("best.setting").alias("best_setting"),
        F.col("best.mean_top3").alias("best_mean"),
        F.col("second.setting").alias("second_setting"),
        F.col("second.mean_top3").alias("second_mean"),
    ).withColumn("gain_percent", _gain_percent("best_mean", "second_mean"))


def compare_solvers(
    results: DataFrame, solver: str = "adam", baseline: str = "sgd"
) -> DataFrame:
    """Compute the percentage gain in mean score of ``solver`` over ``baseline`` for each log that contains both."""
    scores = {
        name: F.when(F.col("solver") == name, F.col(SCORE_METRIC))
        for name in (solver, baseline)
    }
    per_log = results.groupBy("log_id").agg(
        *(F.count(score).alias(f"{name}_results") for name, score in scores.items()),
        *(F.avg(score).alias(f"{name}_mean") for name, score in scores.items()),
    )
    return per_log.dropna().withColumn(
        "gap_percent", _gain_percent(f"{solver}_mean", f"{baseline}_mean")
    )


def score_histogram(results: DataFrame, num_bins: int = 30) -> DataFrame:
    """Build an equal-width histogram of top-3 accuracy, including empty bins. Empty input produces no rows.

    The last bin includes its upper edge. If all scores are equal, the range is extended by 0.5 on each side.
    """
    score, count = F.col(SCORE_METRIC), F.col("count")
    counts = materialize(results.groupBy(score).count())
    low, high, mean = counts.agg(
        F.min(score), F.max(score), F.sum(score * count) / F.sum(count)
    ).first()
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
        bin_no = F.lit(num_bins // 2 + 1)
    else:
        bin_no = F.least(
            F.floor((score - low) * num_bins / (high - low)) + 1, F.lit(num_bins)
        )

    empty_bins = results.sparkSession.range(
        0 if mean is None else num_bins, numPartitions=1
    )
    binned = counts.select(bin_no.alias("bin_no"), count).union(
        empty_bins.select(F.col("id") + 1, F.lit(0))
    )
    width = (high - low) / num_bins
    return (
        binned.groupBy("bin_no")
        .agg(F.sum(count).alias("results"))
        .select(
            F.col("bin_no").cast("int"),
            (low + (F.col("bin_no") - 1) * width).alias("bin_low"),
            (low + F.col("bin_no") * width).alias("bin_high"),
            "results",
            F.lit(mean).cast("double").alias("overall_mean"),
        )
    )


def top_results(results: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` results across all logs, breaking ties by lowest log ID and line number."""
    return top_n(results, SCORE_METRIC, LINE_KEYS, n)


def top_results_per_log(results: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` results per log, breaking ties by lowest line number."""
    return top_n_per_group(results, ["log_id"], [F.desc(SCORE_METRIC), "line_no"], n)


def best_per_search(tallies: DataFrame) -> DataFrame:
    """Sum ``results`` per log and model, and include the best result's ``best_line_no``, accuracy and parameters."""
    searches = tallies.groupBy("log_id", "model_name")
    totals = searches.agg(
        F.sum("results").alias("results"), best_result("best_line_no", "params")
    )
    return totals.select(
        "log_id",
        "model_name",
        "results",
        "best.best_line_no",
        f"best.{SCORE_METRIC}",
        "best.params",
    )


def build_leaderboard(blocks: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` models by best result, with that result's parameters and the model's result count."""
    per_model = blocks.groupBy("model_name").agg(
        best_result(*LINE_KEYS, "params"), F.count("*").alias("results")
    )
    entries = per_model.select(
        "model_name",
        *(f"best.{name}" for name in (SCORE_METRIC, "params", *LINE_KEYS)),
        "results",
    )
    return top_n(entries, SCORE_METRIC, ["model_name"], n)
