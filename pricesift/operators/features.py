"""Model feature sets for price candidates."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions import signals
from pricesift.functions.evaluation import once
from pricesift.functions.numbers import clip, to_indicator, is_finite
from pricesift.functions.prices import parse_price
from pricesift.functions.text import text_length

BASIC_FEATURES = ("value_clean", "depth", "css_len", "has_currency")
EXTENDED_FEATURES = (
    *BASIC_FEATURES,
    "currency_code_len3",
    "digits_count",
    "has_symbol_left",
    "has_symbol_right",
    "has_decimal_separator",
    "is_integer",
    "tag_span_price",
    "outlier_flag",
)
FLAGGED_TAGS = ("span", "div", "ins", "del")
PRICE_FEATURES = (
    *BASIC_FEATURES,
    "contains_comma",
    "contains_dot",
    "discount_word",
    "strike_word",
    *(f"tag_is_{tag}" for tag in FLAGGED_TAGS),
)

# Upper bounds for clipped features (the lower bound is 0), and the range outside which a value is an outlier.
BASIC_LIMITS = {"value_clean": 2_147_483_647, "depth": 50, "css_len": 200}
CLAMPED_LIMITS = {"value_clean": 1_000_000_000, "depth": 100, "css_len": 1000}
PLAUSIBLE_VALUE_RANGE = (0.1, 2_000_000_000)


def drop_invalid(
    rows: DataFrame, features: Sequence[str] = BASIC_FEATURES
) -> DataFrame:
    """Drop rows where any of ``features`` is null, NaN or infinite."""
    return rows.filter(
        reduce(and_, (is_finite(F.col(name).cast("double")) for name in features))
    )


def _clip_features(limits: dict[str, int]) -> dict[str, Column]:
    return {name: clip(F.col(name), 0, limit) for name, limit in limits.items()}


def with_basic_features(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and clip ``BASIC_FEATURES`` so that outliers cannot dominate a neural network."""
    return drop_invalid(rows).withColumns(_clip_features(BASIC_LIMITS))


def with_extended_features(rows: DataFrame) -> DataFrame:
    """Extend ``with_basic_features`` with features derived from the unclipped value and the tag."""
    value, tag = F.col("value_clean"), F.col("tag")
    derived_features = {
        "currency_code_len3": to_indicator(signals.has_three_letter_code(tag)),
        "digits_count": signals.whole_digits(value),
        "has_symbol_left": to_indicator(signals.has_symbol_before_digit(tag)),
        "has_symbol_right": to_indicator(signals.has_symbol_after_digit(tag)),
        "has_decimal_separator": to_indicator(~signals.prints_without_point(value)),
        "is_integer": to_indicator(value == F.rint(value)),
        "tag_span_price": to_indicator(F.lower(tag).isin("span", "price")),
        "outlier_flag": to_indicator(~value.between(*PLAUSIBLE_VALUE_RANGE)),
    }
    return drop_invalid(rows).withColumns(
        derived_features | _clip_features(BASIC_LIMITS)
    )


def _price_indicators(text: Column, tag: Column | str = "tag") -> dict[str, Column]:
    tag = F.lower(tag)
    return {
        "contains_comma": to_indicator(text.contains(",")),
        "contains_dot": to_indicator(text.contains(".")),
        "discount_word": to_indicator(
            signals.contains_any_word(text, signals.DISCOUNT_WORDS)
        ),
        "strike_word": to_indicator(
            signals.contains_any_word(text, signals.STRIKETHROUGH_WORDS)
        ),
        **{f"tag_is_{name}": to_indicator(tag == name) for name in FLAGGED_TAGS},
    }


def stored_price_features(
    get_field: Callable[[str], Column] = F.col,
) -> dict[str, Column]:
    """Return a stored row's ``PRICE_FEATURES`` except ``value_clean``, resolving columns with ``get_field``."""
    base_features = {
        "depth": F.zeroifnull(get_field("depth")),
        "css_len": F.zeroifnull(get_field("css_len")),
        "has_currency": F.lit(0),
    }
    return base_features | _price_indicators(get_field("source"), get_field("tag"))


def with_price_features(rows: DataFrame) -> DataFrame:
    """Add ``PRICE_FEATURES`` to stored training rows, dropping rows without a finite value.

    Stored rows have no candidate text, so text indicators are derived from ``source``, and ``has_currency`` is always
    0 because a parsed number has no currency symbol. Inference also uses this function to avoid training-serving skew.
    """
    return drop_invalid(rows, ["value_clean"]).withColumns(stored_price_features())


def with_price_text_features(candidates: DataFrame) -> DataFrame:
    """Add ``PRICE_FEATURES`` to parsed candidates, using their raw text so the text indicators are informative."""
    text = F.col("value_raw")
    return candidates.withColumns(
        {"has_currency": to_indicator(signals.has_currency_sign(text))}
        | _price_indicators(text)
    )


def with_clamped_features(candidates: DataFrame) -> DataFrame:
    """Add null-filled, clipped ``BASIC_FEATURES`` to all extracted candidates, including unparsable ones."""
    parsed = candidates.withColumn("value_clean", once(parse_price("value_raw")))
    filled_features = {
        "value_clean": F.zeroifnull("value_clean"),
        "depth": F.zeroifnull("depth"),
        "css_len": text_length("css_class"),
        "has_currency": to_indicator(signals.has_currency_sign(F.col("value_raw"))),
    }
    return parsed.withColumns(filled_features).withColumns(
        _clip_features(CLAMPED_LIMITS)
    )
