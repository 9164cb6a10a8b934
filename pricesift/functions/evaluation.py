"""Helpers that control how often and where Spark evaluates an expression."""

import gc
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row, even if a later filter uses it. Pass the result directly to ``withColumn``.

    Predicate pushdown inlines a projected expression into the filter, which repeats expensive work such as
    parsing. Spark cannot push a filter below the generator that produces its column.
    """
    return F.explode(F.array(value))


def arrow_batch_udf(
    return_type: pa.DataType,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Return a decorator that wraps a function of Arrow arrays as an Arrow UDF.

    The UDF is created on each call. One created at import time would stay bound to the first session that uses it.
    """

    def decorator(func: Callable[..., pa.Array]) -> Callable[..., Column]:
        return wraps(func)(
            lambda *columns: F.arrow_udf(func, from_arrow_type(return_type))(*columns)
        )

    return decorator


def release_freed_memory() -> None:
    """Release memory freed by a worker's earlier batches, which the Arrow and C allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def freeze_gc_once() -> None:
    """Exclude a worker's loaded modules from the full garbage collection that delays each subsequent task.

    The freeze happens only once per worker process, so garbage from later tasks is still collected.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def to_sql_expression(df: DataFrame, value: Column) -> str:
    """Convert ``value``, an expression of built-in functions over the columns of ``df``, to a standalone SQL string."""
    return (
        df.select(value.alias("value"))
        ._jdf.queryExecution()
        .analyzed()
        .expressions()
        .head()
        .child()
        .sql()
    )
