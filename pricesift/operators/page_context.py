"""Page-level features, and samples that combine them with candidate-level features."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.evaluation import arrow_batch_udf, once
from pricesift.functions.json_decoding import make_decoder
from pricesift.functions.numbers import to_indicator
from pricesift.functions.text import null_to_empty, text_length
from pricesift.operators.candidates import (
    model_inputs,
    iter_strings,
    with_candidate_lists,
)
from pricesift.operators.features import PRICE_FEATURES, with_price_text_features
from pricesift.operators.responses import count_price_mentions

PAGE_FEATURES = (
    "html_len",
    "num_currency_tokens",
    "num_price_patterns",
    "dom_len",
    "dom_price_patterns",
    "xhrs_price_keys",
    "lang_de",
    "ua_mobile",
)
OPTION_PREFIX = "option_"
MAX_OPTION_COLUMNS = 10_000

# Length features are capped at this value. Count features always cover the full text.
LENGTH_LIMIT = 1_000_000
PRICE_PATTERN = r"\p{Nd}{1,3}(?:[.,]\p{Nd}{3})*(?:[.,]\p{Nd}{2})?"
# Translation table that maps ASCII letters to "a" and all other bytes to a space.
_LETTER_MASK = bytes(
    ord("a" if bytes([byte]).isalpha() else " ") for byte in range(256)
)


# A page has hundreds of matches. Arrow kernels count them 8x faster than Spark's ``regexp_count``,
# which allocates a string per match.
@arrow_batch_udf(pa.int32())
def _count_price_patterns(texts: pa.Array) -> pa.Array:
    return pc.count_substring_regex(texts.fill_null(""), PRICE_PATTERN).cast(pa.int32())


@arrow_batch_udf(pa.int32())
def _count_currency_tokens(texts: pa.Array) -> pa.Array:
    """Count non-overlapping occurrences of a euro sign, a dollar sign or three consecutive ASCII letters."""
    filled = texts.fill_null("")
    code_counts = [
        text.translate(_LETTER_MASK).count(b"aaa")
        for text in filled.cast(pa.large_binary()).to_pylist()
    ]
    return pc.add(
        pc.count_substring_regex(filled, "[€$]"), pa.array(code_counts, pa.int32())
    ).cast(pa.int32())


@arrow_batch_udf(pa.int32())
def _count_price_mentions(xhrs: pa.Array) -> pa.Array:
    decoder = make_decoder()
    return pa.array(
        [count_price_mentions(responses, decoder) for responses in iter_strings(xhrs)],
        pa.int32(),
    )


def _pattern_counts() -> dict[str, Column]:
    return {
        "num_currency_tokens": _count_currency_tokens("content_html"),
        "num_price_patterns": _count_price_patterns("content_html"),
        "dom_price_patterns": _count_price_patterns("snapshot_dom"),
        "xhrs_price_keys": _count_price_mentions("xhrs"),
    }


def _with_non_pattern_features(pages: DataFrame) -> DataFrame:
    features = {
        "html_len": F.least(text_length("content_html"), F.lit(LENGTH_LIMIT)),
        "dom_len": F.least(text_length("snapshot_dom"), F.lit(LENGTH_LIMIT)),
        "lang_de": to_indicator(F.col("user_language").startswith("de")),
        "ua_mobile": to_indicator(F.col("user_agent").rlike("(?i)mobile")),
    }
    return pages.withColumns(features)


def with_page_features(pages: DataFrame) -> DataFrame:
    """Add the ``PAGE_FEATURES``: lengths, currency and price counts, 'price' mentions in JSON, language and device."""
    return _with_non_pattern_features(pages).withColumns(_pattern_counts())


def _build_options_map() -> Column:
    """Map a page's lowercased product option names to their values, keeping the last value for duplicate names."""
    reversed_options = F.reverse(
        F.array_compact(F.coalesce("product_options", F.array()))
    )
    names = F.transform(
        reversed_options["name"], lambda name: F.lower(null_to_empty(name))
    )

    def build_entry(name: Column) -> Column:
        return F.struct(
            name,
            null_to_empty(
                F.element_at(
                    reversed_options["value"], F.array_position(names, name).cast("int")
                )
            ),
        )

    return F.map_from_entries(F.transform(F.array_distinct(names), build_entry))


def pivot_options(pages: DataFrame, option_names: Sequence[str]) -> DataFrame:
    """Return each page's ``id``, an ``option_<name>`` column per declared name, and its sorted ``other_names``."""
    declared_names = [name.lower() for name in option_names]
    options = F.col("options")
    undeclared_names = F.array_except(
        F.map_keys(options), F.array(*map(F.lit, declared_names))
    )
    return pages.select("id", _build_options_map().alias("options")).select(
        "id",
        *(options[name].alias(OPTION_PREFIX + name) for name in declared_names),
        F.sort_array(undeclared_names).alias("other_names"),
    )


def pivot_discovered_options(
    pages: DataFrame, max_columns: int = MAX_OPTION_COLUMNS
) -> DataFrame:
    """Return each page's ``id`` and an ``option_<name>`` column per distinct name in the data, in code point order.

    The names define the schema, so cardinality must be low. Raises ``InputError`` rather than dropping names
    if there are more than ``max_columns``.
    """
    options_df = pages.select("id", once(_build_options_map()).alias("options"))
    name_rows = (
        options_df.select(F.explode(F.map_keys("options")))
        .distinct()
        .take(max_columns + 1)
    )
    if len(name_rows) > max_columns:
        raise InputError(
            f"The pages have over {max_columns} option names. Allow more columns, or declare some."
        )
    return options_df.select(
        "id",
        *(
            F.col("options")[name].alias(OPTION_PREFIX + name)
            for (name,) in sorted(name_rows)
        ),
    )


def unpivot_options(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per ``id`` and non-null option. A page without options gets one row with ``column_no`` 0."""
    option_cols = wide_df.columns[1:]
    # Rename by position so that special characters in column names need no escaping.
    renamed_df = wide_df.toDF(
        "id", *(f"cell_{index}" for index in range(len(option_cols)))
    )
    cells = F.arrays_zip(
        F.lit(list(range(1, len(option_cols) + 1)))
        .cast("array<int>")
        .alias("column_no"),
        F.lit(option_cols).cast("array<string>").alias("column_name"),
        F.array(*renamed_df.columns[1:]).cast("array<string>").alias("option_value"),
    )
    non_null_cells = F.filter(cells, lambda cell: cell["option_value"].isNotNull())
    return renamed_df.select("id", F.inline_outer(non_null_cells)).fillna(
        {"column_no": 0}
    )


def flatten_samples(pages: DataFrame) -> DataFrame:
    """Return one sample per numeric candidate, with candidate features, page features and product options.

    A page without candidates yields one sample with ``cand_ord`` 0 and null candidate features.
    """
    metadata_cols = {
        "page_title_length": text_length("page_title"),
        "url_length": text_length("url"),
        "price_text_len": text_length("price_element.text"),
        "lang": F.coalesce("user_language", F.lit("unknown")),
        "price_contains_eur": null_to_empty("price_element.text").contains("€"),
        "option_values": F.transform_keys(
            _build_options_map(), lambda name, _: F.concat(F.lit(OPTION_PREFIX), name)
        ),
    }
    enriched_df = with_candidate_lists(
        _with_non_pattern_features(pages), **_pattern_counts()
    ).withColumns(metadata_cols)
    exploded_df = enriched_df.select(
        "id", *PAGE_FEATURES, *metadata_cols, F.inline_outer("candidates")
    )
    is_candidate = F.col("cand_ord").isNotNull()
    return with_price_text_features(exploded_df.withColumns(model_inputs())).select(
        F.col("id").alias("raw_data_id"),
        F.zeroifnull("cand_ord").alias("cand_ord"),
        *PAGE_FEATURES,
        *(F.when(is_candidate, F.col(name)).alias(name) for name in PRICE_FEATURES),
        *metadata_cols,
    )
