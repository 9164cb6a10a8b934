"""Input table schemas and helpers for reading and writing Parquet and CSV."""

from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricesift.errors import InputError
from pricesift.session import spread
from pricesift.sources.batch_table import BatchTable
from pricesift.sources.files import Folder
from pricesift.sources.ledger import resolve_current_version, has_ledger

TABLE_SCHEMAS = {
    "raw_data": {
        "id": "bigint",
        "url": "string",
        "content_html": "string",
        "snapshot_dom": "string",
        "xhrs": "string",
        "price_user": "string",
        "created_at": "timestamp",
        "fingerprint": "string",
        "user_language": "string",
        "user_agent": "string",
        "page_title": "string",
        "product_options": "array<struct<name: string, value: string>>",
        "price_element": "struct<text: string>",
    },
    "shops": {"id": "bigint", "domain": "string"},
    "training_rows": {
        "row_id": "bigint",
        "raw_data_id": "bigint",
        "shop_id": "bigint",
        "source": "string",
        "value_clean": "double",
        "match_with_user": "int",
        "depth": "int",
        "tag": "string",
        "css_len": "int",
        "has_currency": "int",
        "price_user": "double",
    },
    "candidate_scores": {"row_id": "bigint", "model_name": "string", "proba": "double"},
    "export_lines": {"export_id": "string", "line_no": "bigint", "line": "string"},
    "prediction_lines": {"run_id": "string", "line_no": "bigint", "line": "string"},
    "tuning_log_lines": {"log_id": "bigint", "line_no": "bigint", "line": "string"},
    "training_runs": {
        "entry_no": "bigint",
        "logged_at": "timestamp",
        "model_type": "string",
        "params": "string",
        "accuracy": "double",
        "f1_score": "double",
        "top1_acc": "double",
        "top3_acc": "double",
        "raw_data_count": "bigint",
        "model_path": "string",
    },
    "trackers": {"id": "bigint", "name": "string", "target_price": "double"},
    "tracker_urls": {
        "tracker_id": "bigint",
        "url": "string",
        "selector": "string",
        "outer_html": "string",
    },
    "price_history": {
        "tracker_id": "bigint",
        "price": "double",
        "checked_at": "timestamp",
    },
}

_ACCEPTED = "accepted=true"
_REJECTED = "accepted=false"

# RFC 4180 CSV with no trimming or rounding. Empty strings are quoted to distinguish them from nulls.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Select ``columns`` from ``df`` in order, or raise ``InputError`` listing every missing column."""
    columns, available = list(columns), set(df.columns)
    if missing := [name for name in columns if name not in available]:
        raise InputError(f"{description} lacks {', '.join(missing)}.")
    return df.selectExpr(*columns)


def read_table(
    spark: SparkSession, location: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read a Parquet file or folder, or any job's output table. Validate and select ``columns`` if given."""
    if not has_ledger(spark, location):
        df = spark.read.parquet(location)
    elif batch_table := BatchTable.open(spark, location):
        df = batch_table.read()
    else:
        # Outputs that also include a CSV copy, quarantined rows or a report store the table in a subfolder.
        folder = resolve_current_version(spark, location)
        subfolder = next(
            filter(Folder(spark, folder).exists, ("parquet", _ACCEPTED)), ""
        )
        df = spark.read.parquet(f"{folder}/{subfolder}")
    return (
        df
        if columns is None
        else require_columns(df, columns, f"The table at {location}")
    )


def read_pages(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Read ``id`` and ``columns`` (all by default) from a page table, partitioned for per-page processing."""
    return spread(
        read_table(
            spark, location, ("id", *columns) if columns else TABLE_SCHEMAS["raw_data"]
        ),
        "id",
    )


def write_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and return a DataFrame over the written files."""
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_with_quarantine(
    df: DataFrame,
    is_accepted: Column,
    folder: str,
    quarantine_columns: Sequence[str],
    *partition_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines in one pass. Return the accepted rows and the ``quarantine_columns`` of the rejected rows."""

    def read_partition(subfolder: str) -> DataFrame:
        Folder(df.sparkSession, f"{folder}/{subfolder}").create()
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{subfolder}")

    df.withColumn("accepted", is_accepted).write.parquet(
        folder, partitionBy=["accepted", *partition_by]
    )
    return read_partition(_ACCEPTED), write_parquet(
        read_partition(_REJECTED).select(*quarantine_columns), f"{folder}/quarantine"
    )


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write ``df`` to a new folder as CSV files, each with a header."""
    df.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, schema: StructType | str, *folders: str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Spark reads both empty fields and values equal to nullValue as null, so use a sentinel that appears in no file.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", nullValue=uuid4().hex)
        .csv(list(folders))
    )
