"""Global ordering operations that avoid moving all rows into a single partition."""

import json
import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricesift.operators.skew import salted_join
from pricesift.session import materialize

_RANGE_COLUMN = "_range"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by``. The result is materialized because Spark samples to pick the boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )


def _aggregate_preceding_ranges(
    partitioned_df: DataFrame, agg_expr: Column, combine: Callable
) -> Column:
    """Combine ``agg_expr`` over all range partitions before each row's own. Collects one value per partition."""
    summary_df = partitioned_df.groupBy(_RANGE_COLUMN).agg(agg_expr.alias("summary"))
    by_range = dict(summary_df.collect())

    def combine_non_null(acc, x):
        return x if acc is None else acc if x is None else combine(acc, x)

    prefix_aggs = [
        None,
        *accumulate(
            map(by_range.get, range(max(by_range, default=0))), combine_non_null
        ),
    ]
    prefix_json = json.dumps(
        [value.asDict() if isinstance(value, Row) else value for value in prefix_aggs]
    )
    return F.from_json(
        F.lit(prefix_json), ArrayType(summary_df.schema["summary"].dataType)
    )[F.col(_RANGE_COLUMN)]


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row index in ascending order of the ``order_by`` columns, which must uniquely identify a row."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    partitioned_df = materialize(
        sorted_df.withColumns(
            {_RANGE_COLUMN: F.spark_partition_id(), output_col: local_index}
        )
    )
    offset = F.coalesce(
        _aggregate_preceding_ranges(partitioned_df, F.count("*"), operator.add),
        F.lit(0),
    )
    return partitioned_df.withColumn(output_col, offset + F.col(output_col)).drop(
        _RANGE_COLUMN
    )


def with_group_row_number(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    **first_cols: str
) -> DataFrame:
    """Add a 1-based row number within each group, and optionally values from the group's first row.

    ``first_cols`` maps each new column name to the column to read from the first row. Unlike a window function,
    this lets a group span many partitions. Null keys form their own group.
    """
    join_key = "_group"
    indexed_df = with_row_index(df, [group_col, *order_by], output_col).withColumn(
        join_key, F.struct(group_col)
    )
    first_values = (
        F.min_by(column, output_col).alias(new_name)
        for new_name, column in first_cols.items()
    )
    groups_df = indexed_df.groupBy(join_key).agg(
        F.count("*").alias("count"), F.min(output_col).alias("_first"), *first_values
    )
    joined_df = salted_join(
        groups_df.drop("count"),
        indexed_df,
        [join_key],
        "inner",
        groups_df.select(join_key, "count"),
    )
    return joined_df.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop(join_key, "_first")


def with_preceding_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over all preceding rows in ascending order, or null if there is none.

    ``value_col`` must hold finite numbers, strings, or flat structs of those.
    """
    partitioned_df = _partition_by_range(df, order_by)
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest(
        _aggregate_preceding_ranges(partitioned_df, F.max(value_col), max),
        F.max(value_col).over(window),
    )
    return partitioned_df.withColumn(output_col, preceding_max).drop(_RANGE_COLUMN)


def top_n(
    df: DataFrame, score_col: str, tiebreakers: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring rows with a 1-based ``place``, breaking ties by ascending ``tiebreakers``."""
    top_df = df.orderBy(F.desc(score_col), *tiebreakers).limit(n)
    entry = F.struct(
        (-F.col(score_col)).alias("_rank"),
        *tiebreakers,
        F.struct(*df.columns).alias("_row")
    )
    entries_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    exploded_df = entries_df.select(
        F.posexplode("_entries._row").alias("_index", "_row")
    )
    return exploded_df.select((F.col("_index") + 1).alias("place"), "_row.*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, sorted by ``order_by``, with a 1-based ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group sends only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
