"""Deduplication of page versions across successive exports and prediction runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.operators.candidates import with_candidate_lists
from pricesift.operators.ordering import top_n_per_group

EXPORT_VERSION_COLUMNS = ("export_id", "line_no")
RUN_VERSION_COLUMNS = ("run_id", "line_no")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per key by ``version_cols``. ``aggregates`` replace the columns of the same name.

    Partial aggregation runs before the shuffle, so a key with many versions does not cause skew.
    """
    payload_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload_cols), F.struct(*version_cols)).alias("_newest"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    return latest_df.selectExpr(
        *(f"_newest.{name}" if name in payload_cols else name for name in df.columns)
    )


def deduplicate_pages_per_export(parsed_lines: DataFrame) -> DataFrame:
    """Keep the last line per page and export, and all lines with a null ``id``. Initializes ``first_export_id``."""
    keyed_df = parsed_lines.withColumn(
        "_lone_line", F.when(F.isnull("id"), F.col("line_no"))
    )
    latest_df = get_latest_records(
        keyed_df, ["id", "export_id", "_lone_line"], ["line_no"]
    ).drop("_lone_line")
    return latest_df.withColumn("first_export_id", F.col("export_id"))


def newest_pages(versions: DataFrame) -> DataFrame:
    """Return the latest exported version of each page, keeping its earliest ``first_export_id``."""
    return get_latest_records(
        versions,
        ["id"],
        EXPORT_VERSION_COLUMNS,
        first_export_id=F.min("first_export_id"),
    )


def newest_training_lists(versions: DataFrame) -> DataFrame:
    """Return each page's list of training rows from the latest export containing that page."""
    return get_latest_records(versions, ["raw_data_id"], ["export_id"])


def deduplicate_predictions_per_run(records: DataFrame) -> DataFrame:
    """Keep the last record per page and run, and set ``runs_seen`` to 1."""
    return get_latest_records(
        records, ["raw_data_id", "run_id"], ["line_no"]
    ).withColumn("runs_seen", F.lit(1).cast("bigint"))


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each page, with ``runs_seen`` summed across runs."""
    return get_latest_records(
        predictions, ["raw_data_id"], RUN_VERSION_COLUMNS, runs_seen=F.sum("runs_seen")
    )


def find_first_pages_by_url(pages: DataFrame, term: str) -> DataFrame:
    """Return the first page in each export whose URL contains ``term``, with its candidate values."""
    matching_df = pages.filter(F.col("url").contains(term)).select(
        *EXPORT_VERSION_COLUMNS, "id", "url", "content_html", "xhrs"
    )
    first_df = with_candidate_lists(
        top_n_per_group(matching_df, ["export_id"], ["line_no"], 1)
    )
    return first_df.select(
        *EXPORT_VERSION_COLUMNS,
        "id",
        "url",
        F.col("candidates.value_clean").alias("candidate_values"),
    )
