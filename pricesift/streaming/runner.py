"""Read a folder as a stream and write its micro-batches to a table with exactly-once semantics."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricesift.session import new_scratch_path
from pricesift.sources.batch_table import BatchTable
from pricesift.sources.ledger import resolve_current_version
from pricesift.sources.table_kinds import TableKind
from pricesift.sources.tables import to_ddl


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. Without ``every_seconds``, the query processes the available files and stops."""

    files_per_batch: int = 1000
    every_seconds: int | None = None


def read_stream(
    spark: SparkSession, folder: str, columns: Mapping[str, str], config: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using ``columns`` as the schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", config.files_per_batch
    )
    # By default Spark ignores files more than a week older than the newest, but late data must never be dropped.
    return reader.option("maxFileAge", "36500d").parquet(
        resolve_current_version(spark, folder)
    )


def stream_to_table(
    stream_df: DataFrame,
    output: str,
    kind: TableKind,
    config: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform each micro-batch and write it to the table at ``output``. Return the table when the query ends.

    The checkpoint is stored inside the table's folder. On restart, Spark replays the unfinished batch with the same
    id, and the table skips it if it was already committed.
    """
    spark = stream_df.sparkSession
    # Plan an empty batch to derive the output schema and catch missing columns before the query starts.
    schema = transform(spark.createDataFrame([], stream_df.schema)).schema
    table = BatchTable(spark, output, kind, schema)
    trigger = (
        {"processingTime": f"{config.every_seconds} seconds"}
        if config.every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: table.apply_micro_batch(transform(df), batch_id)
        )
        .outputMode("update")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def replay(
    spark: SparkSession, table_path: str, num_batches: int = 3
) -> tuple[str, TriggerConfig]:
    """Return a folder and trigger config that stream a table in about ``num_batches`` batches, e.g. for a backfill.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a scratch folder.
    """
    df = spark.read.parquet(table_path)
    num_files = len(df.inputFiles())
    if num_files >= num_batches:
        return table_path, TriggerConfig(math.ceil(num_files / num_batches))
    files_per_batch = max(1, df.rdd.getNumPartitions())
    folder = new_scratch_path(spark, "replay")
    df.repartition(num_batches * files_per_batch).write.parquet(folder)
    return folder, TriggerConfig(files_per_batch)
