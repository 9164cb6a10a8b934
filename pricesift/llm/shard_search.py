"""Exact top-k search over a sharded index, using score upper bounds to prune shards.

Phase one searches each query's most promising shard. The k-th best score there is a lower bound on the final scores,
so phase two searches only shards whose upper bound reaches that threshold, and prunes within them from the start.
Neither side is broadcast: each task receives one shard and a bounded batch of the queries routed to it.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.llm.rows import stage
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.skew import join_lookup

NO_SCORE_THRESHOLD = -(2**63)
_RESULT_COLUMNS = ("query_id", "found_id", "score")

# Takes one shard's rows and the queries routed to it, and returns the query id, matched id and score of each result.
ShardSearch = Callable[[pa.Table, pa.Table], np.ndarray]


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return lists.combine_chunks().flatten().to_numpy()


def _visit(
    index_df: DataFrame,
    queries_df: DataFrame,
    search: ShardSearch,
    queries_per_task: int,
) -> DataFrame:
    """Search each shard, replicating it per salt bucket (``lane``) of queries to spread hot shards across tasks."""

    index_columns = index_df.columns
    query_columns = queries_df.columns

    def search_bucket(rows: pa.Table) -> pa.Table:
        shard = rows.select(index_columns).filter(rows["query_id"].is_null())
        queries = rows.select(query_columns).filter(rows["query_id"].is_valid())
        matches = (
            search(shard, queries)
            if len(shard) and len(queries)
            else np.empty((len(_RESULT_COLUMNS), 0), np.int64)
        )
        return pa.table(dict(zip(_RESULT_COLUMNS, matches)))

    bucket_counts_df = stage(
        queries_df.groupBy("shard").agg(
            F.ceil(F.count("*") / queries_per_task).alias("lanes")
        ),
        "lanes",
    )
    salted_queries_df = join_lookup(queries_df, bucket_counts_df, ["shard"]).withColumn(
        "lane", F.pmod(F.xxhash64("query_id"), "lanes")
    )
    replicated_index_df = join_lookup(index_df, bucket_counts_df, ["shard"]).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    grouped = replicated_index_df.unionByName(
        salted_queries_df, allowMissingColumns=True
    ).groupBy("shard", "lane")
    return grouped.applyInArrow(
        search_bucket, ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    )


def search_in_two_phases(
    index_df: DataFrame,
    queries_df: DataFrame,
    find_candidate_shards: Callable[[DataFrame], DataFrame],
    search: ShardSearch,
    top_k: int,
    queries_per_task: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``found_id`` and ``score`` for each query's ``top_k`` results.

    Ties go to the smaller id. ``index_df`` needs a ``shard`` column, and ``queries_df`` a unique ``query_id`` and a
    ``first_shard``. ``find_candidate_shards`` takes the queries with their score threshold (``floor``) and returns a
    row per query and ``shard`` that might reach it. ``search`` returns each query's ``top_k`` results within one
    shard that meet the threshold.
    """
    initial_queries_df = queries_df.withColumns(
        {"shard": F.col("first_shard"), "floor": F.lit(NO_SCORE_THRESHOLD)}
    )
    first_phase_df = stage(
        _visit(index_df, initial_queries_df, search, queries_per_task), "first-results"
    )
    thresholds_df = first_phase_df.groupBy("query_id").agg(
        F.when(F.count("*") == top_k, F.min("score")).alias("floor")
    )
    with_threshold_df = queries_df.join(thresholds_df, "query_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE_THRESHOLD))
    )
    second_phase_df = _visit(
        index_df,
        find_candidate_shards(with_threshold_df).filter("shard != first_shard"),
        search,
        queries_per_task,
    )
    top_k_df = top_n_per_group(
        first_phase_df.unionByName(second_phase_df),
        ["query_id"],
        [F.desc("score"), "found_id"],
        top_k,
    )
    return top_k_df.select(
        "query_id", F.col("place").alias("rank"), "found_id", "score"
    )
