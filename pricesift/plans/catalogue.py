"""Query registry and entry points for running built-in queries or ad hoc SQL."""

import inspect

from pyspark.sql import SparkSession

from pricesift.errors import InputError
from pricesift.jobs.outcome import Outcome, observe_row_count, finish_job
from pricesift.operators.sql_functions import register_functions
from pricesift.plans import (
    candidates,
    learning,
    neighbours,
    pages,
    predictions,
    scores,
    streams,
    trackers,
    training_data,
    tuning,
)
from pricesift.plans.inputs import table
from pricesift.sources.files import Folder
from pricesift.sources.ledger import publishing
from pricesift.sources.tables import TABLE_SCHEMAS, write_parquet

_MODULES = (
    candidates,
    learning,
    neighbours,
    pages,
    predictions,
    scores,
    streams,
    trackers,
    training_data,
    tuning,
)
QUERIES = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> Outcome:
    """Run a built-in query against ``data_dir`` and write the result as Parquet."""
    if name not in QUERIES:
        raise InputError(
            f"There is no query {name!r}. Choose one of {', '.join(sorted(QUERIES))}."
        )
    result_df, get_row_count = observe_row_count(QUERIES[name](spark, data_dir))
    with publishing(spark, output) as output_dir:
        written_df = write_parquet(result_df, output_dir)
    return finish_job(
        f"Ran {name}", written_df, rows_written=get_row_count(), folder=output_dir
    )


def run_sql(spark: SparkSession, sql: str, data_dir: str, output: str) -> Outcome:
    """Run Spark SQL against the tables in ``data_dir`` and write the result as Parquet.

    The SQL can call parse_price, price_match, url_domain and the table function price_candidates(content_html, xhrs).
    """
    register_functions(spark)
    for name in TABLE_SCHEMAS:
        if Folder(spark, data_dir).exists(f"{name}.parquet"):
            table(spark, data_dir, name).createOrReplaceTempView(name)
    result_df, get_row_count = observe_row_count(spark.sql(sql))
    with publishing(spark, output) as output_dir:
        written_df = write_parquet(result_df, output_dir)
    return finish_job(
        "Ran the statement", written_df, rows_written=get_row_count(), folder=output_dir
    )
