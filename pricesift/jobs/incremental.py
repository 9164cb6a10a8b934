"""Shared logic for jobs that incrementally update a table from new exports or prediction runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.sources.batch_table import BatchTable
from pricesift.sources.table_kinds import APPENDED, TableKind
from pricesift.sources.text_lines import StampedLines

_REJECTED_LINES_KEY = "<rejected lines>"


def apply_new_batches(
    spark: SparkSession,
    source: StampedLines,
    output: str,
    kind: TableKind,
    transform: Callable[[DataFrame], DataFrame],
    quarantine_columns: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Apply pending batches from ``source`` to the table at ``output``. Return the table and the new batch ids.

    ``transform`` converts lines to table rows. It must preserve the batch column and not combine batches, as all
    pending batches are read and transformed in one pass. If ``quarantine_columns`` is given, rows with a non-null
    ``line`` are written with those columns to a separate table in the ``quarantine`` subdirectory.
    """
    batch_ids = source.ids()
    if batch_ids == [""] and not source.is_table:
        raise InputError(
            "Files need a YYYYMMDD-HHMMSS stamp in their path, so that new ones can be told from old."
        )
    existing_table = BatchTable.open(spark, output)
    pending_ids = sorted(
        set(batch_ids) - set(existing_table.applied if existing_table else [])
    )
    df = transform(source.read(pending_ids))
    batch_col = F.col(source.batch_column)
    table = BatchTable(spark, output, kind, df.drop("status", "line").schema)
    if quarantine_columns:
        parts = table.write_parts(
            df,
            F.when(F.isnull("line"), batch_col).otherwise(_REJECTED_LINES_KEY),
            [*pending_ids, _REJECTED_LINES_KEY],
        )
        rejected_df = spark.read.schema(df.select(*quarantine_columns).schema).parquet(
            f"{output}/{parts.pop(_REJECTED_LINES_KEY)}"
        )
        BatchTable(spark, f"{output}/quarantine", APPENDED, rejected_df.schema).apply(
            rejected_df, batch_col, pending_ids
        )
        table.commit_parts(parts)
    else:
        table.apply(df, batch_col, pending_ids)
    return table.read(), pending_ids
