"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricesift.sources.tables import TABLE_SCHEMAS, to_ddl


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def stored(data_dir, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(
    data_dir, table_name: str, rows: list[dict], file_name: str | None = None
) -> str:
    """Write an input table and return its path. Columns missing from a row are written as null."""
    path = Path(data_dir, file_name or f"{table_name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name])))
        ),
        path,
    )
    return str(path)


def make_line_rows(batch_column: str, batches: dict) -> list[dict]:
    """Flatten batches into one row per line, numbered from 1 within each batch."""
    return [
        {batch_column: batch_id, "line_no": line_no, "line": line}
        for batch_id, lines in batches.items()
        for line_no, line in enumerate(lines, 1)
    ]


def run_sql(data_dir, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory and return the rows."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return repr(
            [
                _sort_key(value[name])
                for name in sorted(
                    value, key=lambda name: isinstance(value[name], float)
                )
            ]
        )
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return f"{value + 0.0:.8g}" if isinstance(value, float) else str(value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, dict) and isinstance(actual, dict):
        return list(actual) == list(expected) and _values_match(
            [*actual.values()], [*expected.values()], tolerance
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 0.0,
) -> None:
    """Assert that both inputs have the same rows, ignoring row order. Column names and order must match."""
    row_lists = (
        collect_dicts(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual, expected = (sorted(rows, key=_sort_key) for rows in row_lists)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n found {actual_row}\nwanted {expected_row}"


def roc_auc(rows: list[dict]) -> float:
    """Compute ROC AUC: the probability that a match has a higher ``proba`` than a non-match. Ties count as half."""
    negatives, positives = (
        np.sort([row["proba"] for row in rows if row["match_with_user"] == label])
        for label in (0, 1)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
