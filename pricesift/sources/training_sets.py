"""Read stored training sets into the schema that training jobs expect, regardless of which job or tool wrote them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.operators.features import (
    PRICE_FEATURES,
    drop_invalid,
    with_price_features,
)
from pricesift.operators.ordering import with_row_index
from pricesift.operators.page_versions import EXPORT_VERSION_COLUMNS
from pricesift.session import materialize
from pricesift.sources.tables import TABLE_SCHEMAS, read_table, require_columns

_CANDIDATE_KEY = ["raw_data_id", "cand_ord"]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` if missing, ordered by page and candidate if available, otherwise by read order."""
    if "row_id" in df.columns:
        return df
    if "cand_ord" not in df.columns:
        return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
    return with_row_index(
        df,
        [
            name
            for name in (*_CANDIDATE_KEY, *EXPORT_VERSION_COLUMNS)
            if name in df.columns
        ],
        "row_id",
    )


def _cast_to_training_schema(df: DataFrame, location: str) -> DataFrame:
    expected_types = TABLE_SCHEMAS["training_rows"] | (
        {"cand_ord": "int"} if "cand_ord" in df.columns else {}
    )
    df = require_columns(
        with_row_ids(df), expected_types, f"The training set at {location}"
    )
    columns_to_cast = [
        name for name, data_type in df.dtypes if data_type != expected_types[name]
    ]
    return df.withColumns(
        {name: F.col(name).try_cast(expected_types[name]) for name in columns_to_cast}
    )


def read_training_set(spark: SparkSession, location: str) -> DataFrame:
    """Read the training set at ``location``, cast to the training schema. Values that fail to cast become null."""
    return _cast_to_training_schema(read_table(spark, location), location)


def read_regression_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid rows of a regression dataset with ``row_id``. For a training set, the target is the user price."""
    df = read_table(spark, location)
    if "target" not in df.columns:
        df = with_price_features(
            _cast_to_training_schema(df, location)
        ).withColumnRenamed("price_user", "target")
    numeric_columns = [*PRICE_FEATURES, "target"]
    return drop_invalid(
        require_columns(
            with_row_ids(df), ["row_id", *numeric_columns], f"The dataset at {location}"
        ),
        numeric_columns,
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short content fingerprint that is independent of row order and storage layout. Assumes unique rows."""
    count, checksum = df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*df.columns)))
    ).first()
    return f"{count}-{checksum}"
