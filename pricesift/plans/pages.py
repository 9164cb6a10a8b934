"""Queries on captured pages and their exports."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.functions.prices import parse_price
from pricesift.jobs import pages as jobs
from pricesift.operators import page_context
from pricesift.operators.page_versions import (
    EXPORT_VERSION_COLUMNS,
    find_first_pages_by_url,
)
from pricesift.operators.profiling import approximate_page_counts
from pricesift.operators.shops import domain_or_empty, with_shop
from pricesift.plans.inputs import pages, table, table_path
from pricesift.session import new_scratch_path
from pricesift.sources.page_exports import accepted_pages

_SIZE_EXPRS = (
    "length(content_html) AS html_len",
    "array_size(product_options) AS option_count",
)


def parse_user_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw user price and its parsed numeric value."""
    return table(spark, data_dir, "raw_data").select(
        "id", "price_user", parse_price("price_user").alias("price_clean")
    )


def page_shop_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's domain and shop ID."""
    joined_df = with_shop(
        table(spark, data_dir, "raw_data"), table(spark, data_dir, "shops")
    )
    return joined_df.select("id", "domain", "shop_id")


def approx_shop_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count and approximate distinct URL and client counts per domain."""
    return approximate_page_counts(
        table(spark, data_dir, "raw_data"), domain_or_empty()
    )


def page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-level features: size, currency and price patterns, JSON price keys, language and device."""
    return page_context.with_page_features(pages(spark, data_dir)).select(
        "id", *page_context.PAGE_FEATURES
    )


def product_option_columns(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = ("color", "farbe", "size", "material"),
) -> DataFrame:
    """Pivot each page's product options into one column per entry in ``names``."""
    return page_context.pivot_options(table(spark, data_dir, "raw_data"), names)


def export_discovered_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export product options with column names inferred from the pages, then read them back and unpivot them."""
    wide_df = jobs.export_options(
        spark, table_path(data_dir, "raw_data"), new_scratch_path(spark, "options")
    ).rows
    return page_context.unpivot_options(wide_df)


def xhr_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's JSON paths and value types, counting the pages where each path matches the user price."""
    return jobs.profile_responses(
        spark,
        table_path(data_dir, "raw_data"),
        new_scratch_path(spark, "response-paths"),
    ).rows


def prices_by_json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's price using the JSON path that was most reliable on the shop's other pages."""
    return jobs.read_prices_by_path(
        spark, table_path(data_dir, "raw_data"), new_scratch_path(spark, "path-prices")
    ).rows


def export_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pages with a user price as JSON Lines and read them back."""
    exported_df = jobs.export_pages(
        spark, table_path(data_dir, "raw_data"), new_scratch_path(spark, "export")
    ).rows
    return exported_df.selectExpr(
        "id", "url", "price_user", "price_user_clean", "created_at", *_SIZE_EXPRS
    )


def load_page_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports and return each line's status, with page fields for accepted lines."""
    lines_df = jobs.load_exports(
        spark, table_path(data_dir, "export_lines"), new_scratch_path(spark, "pages")
    ).rows
    return lines_df.selectExpr(
        *EXPORT_VERSION_COLUMNS,
        "status",
        "id",
        "url",
        "price_user_clean",
        "created_at",
        *_SIZE_EXPRS,
        "xhrs_form"
    )


def merge_page_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports into an empty page table and return the current version of each page."""
    merged_df = jobs.merge_exports(
        spark,
        table_path(data_dir, "export_lines"),
        new_scratch_path(spark, "merged-pages"),
    ).rows
    return merged_df.select(
        "id",
        *EXPORT_VERSION_COLUMNS,
        "url",
        "price_user_clean",
        "created_at",
        "first_export_id"
    )


def find_page_by_url(
    spark: SparkSession, data_dir: str, term: str = "ali"
) -> DataFrame:
    """Return the first page in each export whose URL contains ``term``, with its numeric candidate values."""
    return find_first_pages_by_url(
        accepted_pages(table(spark, data_dir, "export_lines")), term
    )
