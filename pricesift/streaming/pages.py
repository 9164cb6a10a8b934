"""Streaming jobs for captured pages. Each page is processed within one micro-batch, so no state store is needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.jobs.outcome import Outcome, finish_job
from pricesift.models.scoring import PageScorer
from pricesift.operators import labelling
from pricesift.operators.ranking import select_best_candidates
from pricesift.session import spread
from pricesift.sources.table_kinds import APPENDED, DAILY_COVERAGE
from pricesift.sources.tables import TABLE_SCHEMAS, read_table
from pricesift.streaming.runner import TriggerConfig, stream_to_table, read_stream


def _read_page_stream(
    spark: SparkSession, folder: str, pace: TriggerConfig, *columns: str
) -> DataFrame:
    return read_stream(spark, folder, TABLE_SCHEMAS["raw_data"], pace).select(
        "id", *columns
    )


def stream_training_rows(
    spark: SparkSession,
    pages: str,
    shops: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> Outcome:
    """Append labelled candidates from incoming pages to the training set at ``output``."""
    shops_df = read_table(spark, shops, TABLE_SCHEMAS["shops"])

    def label_batch(batch_df: DataFrame) -> DataFrame:
        return labelling.training_set(spread(batch_df, "id"), shops_df)

    result_df = stream_to_table(
        _read_page_stream(spark, pages, pace, *labelling.PAGE_COLUMNS),
        output,
        APPENDED,
        pace,
        label_batch,
    )
    return finish_job("Streamed training rows", result_df, output=output)


def stream_predictions(
    spark: SparkSession,
    pages: str,
    model: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> Outcome:
    """Predict each incoming page's price with a saved model and append it to the table at ``output``."""
    scorer = PageScorer(spark, model)

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = scorer.score(
            spread(batch_df, "id").withColumnRenamed("id", "raw_data_id")
        )
        return select_best_candidates(scored_df, F.lit(True), "cand_ord").selectExpr(
            "raw_data_id",
            "int(candidates)",
            "cand_ord",
            "value_clean AS predicted_price",
            "proba AS score",
        )

    result_df = stream_to_table(
        _read_page_stream(spark, pages, pace, "url", "content_html", "xhrs"),
        output,
        APPENDED,
        pace,
        predict_batch,
    )
    return finish_job(
        "Streamed predictions", result_df, model=scorer.folder, output=output
    )


def stream_coverage(
    spark: SparkSession, pages: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> Outcome:
    """Maintain counts, by day and domain, of incoming pages whose candidates include the user price.

    Counts are additive across micro-batches, so a late page counts towards its capture date without a watermark.
    """
    pages_df = _read_page_stream(
        spark, pages, pace, *labelling.PAGE_COLUMNS, "created_at"
    ).dropna(subset="created_at")
    result_df = stream_to_table(
        pages_df,
        output,
        DAILY_COVERAGE,
        pace,
        lambda df: labelling.daily_coverage(spread(df, "id")),
    )
    return finish_job("Streamed coverage", result_df, output=output)
