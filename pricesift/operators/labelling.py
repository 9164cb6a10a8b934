"""Label each page's candidates against the user-confirmed price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.evaluation import once
from pricesift.functions.numbers import to_indicator
from pricesift.functions.prices import parse_price, price_match
from pricesift.functions.text import url_domain
from pricesift.functions.times import utc_date
from pricesift.operators.candidates import (
    HTML,
    model_inputs,
    extract_numeric_candidates,
    candidate_source,
    with_candidate_lists,
)
from pricesift.operators.features import PRICE_FEATURES, with_price_text_features
from pricesift.operators.shops import domain_or_empty, with_shop, with_shop_id

# Input columns (in addition to the page id) and output columns for labelling.
PAGE_COLUMNS = ("url", "content_html", "xhrs", "price_user")
TRAINING_SET_COLUMNS = (
    "raw_data_id",
    "cand_ord",
    "shop_id",
    "source",
    "value_clean",
    "match_with_user",
    "depth",
    "tag",
    "css_len",
    "has_currency",
    "price_user",
)
_DATE_DOMAIN_KEYS = ("capture_date", "domain")
_PAGE_COUNT_COLUMNS = ("page_count", "priced_pages", "covered_pages")


def with_user_price(pages: DataFrame) -> DataFrame:
    """Parse ``price_user`` into ``price_user_clean``, unless that column already exists, as in exported pages."""
    if "price_user_clean" in pages.columns:
        return pages
    return pages.withColumn("price_user_clean", once(parse_price("price_user")))


def priced_pages(pages: DataFrame) -> DataFrame:
    """Filter to pages with a numeric user price, parsed into ``price_user_clean``."""
    return with_user_price(pages).filter(F.col("price_user_clean").isNotNull())


def _clear_unpriced_content(pages: DataFrame) -> DataFrame:
    """Null out the content of pages without a user price, so they skip parsing and produce no candidates."""
    is_priced = F.col("price_user_clean").isNotNull()
    content_cols = {
        name: F.when(is_priced, F.col(name)) for name in ("content_html", "xhrs")
    }
    return with_user_price(pages).withColumns(content_cols)


def _select_labelling_inputs(
    pages: DataFrame, shops: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    return with_shop(pages, shops).selectExpr(
        *passthrough_cols,
        "id AS raw_data_id",
        "shop_id",
        "price_user_clean AS price_user",
        "content_html",
        "xhrs",
    )


def _label_column(value: Column) -> Column:
    return to_indicator(price_match(value, F.col("price_user"))).alias(
        "match_with_user"
    )


def training_set(
    pages: DataFrame, shops: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one labelled row per numeric candidate of each priced page, with ``passthrough_cols`` first.

    ``match_with_user`` is 1 if the candidate is within a cent of the user's price.
    """
    candidates = extract_numeric_candidates(
        _select_labelling_inputs(priced_pages(pages), shops, passthrough_cols)
    )
    return candidates.select("*", _label_column(F.col("value_clean"))).select(
        *passthrough_cols, *TRAINING_SET_COLUMNS
    )


def training_lists(
    pages: DataFrame, shops: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a nested ``training_set``: one row per page, priced or not, with its candidates in the ``rows`` array."""

    def label_candidate(candidate: Column) -> Column:
        return F.struct(
            candidate["cand_ord"].alias("cand_ord"),
            candidate_source(candidate).alias("source"),
            candidate["value_clean"].alias("value_clean"),
            _label_column(candidate["value_clean"]),
            *(
                value.alias(name)
                for name, value in model_inputs(candidate.getField).items()
            ),
        )

    page_candidates = with_candidate_lists(
        _select_labelling_inputs(
            _clear_unpriced_content(pages), shops, passthrough_cols
        )
    )
    return page_candidates.withColumn(
        "rows", F.transform("candidates", label_candidate)
    ).drop("candidates")


def unpack_training_lists(lists: DataFrame) -> DataFrame:
    """Explode the output of ``training_lists`` into a flat training set, with passthrough columns last."""
    passthrough_cols = [
        name for name in lists.columns if name not in (*TRAINING_SET_COLUMNS, "rows")
    ]
    return lists.select("*", F.inline("rows")).select(
        *TRAINING_SET_COLUMNS, *passthrough_cols
    )


def regression_dataset(pages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Build one row per numeric candidate of each priced page, with text features and the user price as ``target``."""
    inputs = priced_pages(pages).select(
        *passthrough_cols,
        F.col("price_user_clean").alias("target"),
        "content_html",
        "xhrs",
    )
    return with_price_text_features(extract_numeric_candidates(inputs)).select(
        *passthrough_cols, "cand_ord", *PRICE_FEATURES, "target"
    )


def build_text_training_set(pages: DataFrame) -> DataFrame:
    """Build the ``training_set`` rows with the page's ``domain`` and features derived from the candidate text."""
    pages_with_domain = priced_pages(pages).withColumn("domain", url_domain("url"))
    inputs = pages_with_domain.selectExpr(
        "id AS raw_data_id",
        "domain",
        "price_user_clean AS price_user",
        "content_html",
        "xhrs",
    )
    features = with_price_text_features(extract_numeric_candidates(inputs))
    return features.select(
        "raw_data_id",
        "cand_ord",
        _label_column(F.col("value_clean")),
        "domain",
        *PRICE_FEATURES,
    )


def coverage(pages: DataFrame, *group_cols: Column) -> DataFrame:
    """Count pages per group whose candidates include the user's price, an upper bound on any model's hits."""
    price = F.col("price_user_clean")
    page_candidates = with_candidate_lists(_clear_unpriced_content(pages))
    matches = F.filter(
        "candidates", lambda candidate: price_match(candidate["value_clean"], price)
    )
    is_covered = F.size("matches") > 0
    has_html_match = F.exists(
        "matches", lambda candidate: candidate_source(candidate) == HTML
    )
    return (
        page_candidates.withColumn("matches", matches)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("page_count"),
            F.count(price).alias("priced_pages"),
            F.sum(F.size("candidates")).alias("candidates"),
            F.count_if(is_covered).alias("covered_pages"),
            F.count_if(is_covered & ~has_html_match).alias("xhr_only_pages"),
        )
    )


def daily_coverage(pages: DataFrame) -> DataFrame:
    """Compute ``coverage`` page counts per UTC capture date and domain."""
    counts = coverage(
        pages, utc_date("created_at").alias("capture_date"), domain_or_empty()
    )
    return counts.select(*_DATE_DOMAIN_KEYS, *_PAGE_COUNT_COLUMNS)


def total_daily_coverage(counts: DataFrame) -> DataFrame:
    """Sum partial ``daily_coverage`` counts per capture date and domain."""
    return counts.groupBy(*_DATE_DOMAIN_KEYS).agg(
        *(F.sum(name).alias(name) for name in _PAGE_COUNT_COLUMNS)
    )


def coverage_by_shop(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute ``coverage`` per domain, adding ``shop_id`` and the fraction of priced pages that are covered."""
    counts = with_shop_id(coverage(pages, domain_or_empty()), shops)
    return counts.withColumn("coverage", F.try_divide("covered_pages", "priced_pages"))
