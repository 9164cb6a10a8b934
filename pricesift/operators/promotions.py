"""Model promotion history, reconstructed from the training log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.functions.numbers import finite
from pricesift.operators.ordering import with_preceding_max

_LOG_ORDER = ("logged_at", "entry_no")


def promotion_history(runs: DataFrame) -> DataFrame:
    """Return each logged run with the incumbent's F1, whether the run was promoted, and the best model after it."""
    f1_score = F.col("f1_score")
    # The maximum struct has the highest F1 and then the earliest log entry, because a tie keeps the incumbent.
    challenger = F.struct(
        f1_score,
        F.bitwise_not(F.unix_micros("logged_at")).alias("age"),
        F.bitwise_not("entry_no").alias("seniority"),
        "model_path",
    )
    entries_df = runs.select(
        *_LOG_ORDER, finite(f1_score).alias("f1_score"), "model_path"
    )
    challengers_df = entries_df.withColumn(
        "claim", F.when(f1_score.isNotNull(), challenger)
    ).drop("model_path")
    history_df = with_preceding_max(challengers_df, _LOG_ORDER, "claim", "incumbent")

    is_promoted = f1_score.isNotNull() & (
        F.isnull("incumbent") | (F.col("incumbent.f1_score") < f1_score)
    )
    latest_entry_no = runs.agg(F.max(F.struct(*_LOG_ORDER))["entry_no"]).scalar()
    return history_df.select(
        "entry_no",
        f1_score,
        F.col("incumbent.f1_score").alias("incumbent_f1"),
        is_promoted.alias("promoted"),
        F.greatest("incumbent", "claim")["model_path"].alias("best_model_path"),
        (F.col("entry_no") == latest_entry_no).alias("is_latest"),
    )
