"""Streaming job for candidate scores."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.jobs.outcome import Outcome, finish_job
from pricesift.operators.ranking import join_scores, select_top_candidates
from pricesift.sources.ledger import resolve_current_version
from pricesift.sources.row_lookup import RowLookup
from pricesift.sources.table_kinds import LEADING_CANDIDATES
from pricesift.sources.tables import TABLE_SCHEMAS, read_table
from pricesift.streaming.runner import TriggerConfig, stream_to_table, read_stream


def stream_top_candidates(
    spark: SparkSession,
    scores: str,
    training_set: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> Outcome:
    """Maintain the top three candidates per page and model as scores arrive in any order.

    Any candidate in the overall top three is also in the top three of its micro-batch, so only those are stored.
    The training set is bucketed by row id once, and each micro-batch reads only the buckets and id range it needs.
    """
    training_df = read_table(
        spark, training_set, ("row_id", "raw_data_id", "value_clean")
    )
    lookup = RowLookup(
        training_df, resolve_current_version(spark, training_set), f"{output}/lookup"
    )

    def get_top_candidates(batch_df: DataFrame) -> DataFrame:
        return select_top_candidates(join_scores(lookup.covering(batch_df), batch_df))

    scores_df = read_stream(spark, scores, TABLE_SCHEMAS["candidate_scores"], pace)
    result_df = stream_to_table(
        scores_df, output, LEADING_CANDIDATES, pace, get_top_candidates
    )
    return finish_job("Streamed top candidates", result_df, output=output)
