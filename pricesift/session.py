"""SparkSession setup and helpers for shared scratch storage, partitioning and concurrent jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricesift.errors import InputError

Item = TypeVar("Item")
Result = TypeVar("Result")

# Limit memory use: a Python worker holds several copies of each Arrow batch, by default up to 64 MB of pages.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
SESSION_CONF = {
    **SMALL_ARROW_BATCH_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parse JSON objects with duplicate keys in the JVM to avoid the slower Python fallback.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.cteRecursionRowLimit": "-1",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8
_TASKS_FOR_SMALL_INPUTS = 8
# Spark's minimum file split size, unless overridden by spark.sql.files.openCostInBytes.
_SMALLEST_SPLIT_BYTES = 4 * 2**20


def build_session(
    app_name: str = "pricesift", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Master and resources come from spark-submit or ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_CONF, **(conf or {})})
        .getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the same SparkContext and config, applying ``overrides`` to the new session only."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that all executors see: ``spark.checkpoint.dir``, which only local mode may leave unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pricesift-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def compute_num_partitions(num_rows: int, rows_per_task: tuple[int, int]) -> int:
    """Return the partition count for ``num_rows``, given the minimum and maximum rows per task.

    The count is independent of cluster size, so partition-dependent results are reproducible across clusters.
    """
    min_rows, max_rows = rows_per_task
    return max(
        1,
        min(_TASKS_FOR_SMALL_INPUTS, num_rows // min_rows),
        math.ceil(num_rows / max_rows),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics without running a job. Unknown sizes count as huge."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Only inputs too small to provide splits for half of the cores are repartitioned, so large tables avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * estimate_size_bytes(df) < parallelism * _SMALLEST_SPLIT_BYTES
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run an independent Spark action for each item in a thread pool and yield the results in input order."""
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        while futures:
            yield futures.pop(0).result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions))
