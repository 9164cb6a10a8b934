"""Features of a candidate's text, tag and numeric value that help predict whether it is the page's price."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricesift.functions.text import WHITESPACE_PATTERN

# Saved models were trained with this vocabulary. Changing it changes the meaning of their features.
DISCOUNT_WORDS = ("sale", "angebot", "rabatt", "deal", "reduziert")
STRIKETHROUGH_WORDS = ("old", "strike", "durchgestrichen", "uvp")
TEXT_CURRENCY_SYMBOLS = "€$₫₩¥₹₽₴₺₦₱₲₵₸₡₪₭៛₮₣₧₨₤₥₯₰₳₼₾₿"
TEXT_CURRENCY_LETTERS = "złkra"
TAG_CURRENCY_SYMBOLS = "€$£¥₫₡₹₽₴₺₦₱₲₵₭₮₩₪₸"


def has_euro_or_dollar(text: Column) -> Column:
    """Check whether ``text`` contains € or $."""
    return text.contains("€") | text.contains("$")


def has_currency_sign(text: Column) -> Column:
    """Check whether ``text`` contains a currency symbol, any letter from zł, kr or A$, or a possible 3-letter code."""
    letters = TEXT_CURRENCY_LETTERS + TEXT_CURRENCY_LETTERS.upper()
    return text.rlike(f"[{TEXT_CURRENCY_SYMBOLS}{letters}]|[A-Za-z]{{3}}")


def contains_any_word(text: Column, words: tuple[str, ...]) -> Column:
    """Check whether ``text`` contains any of ``words`` as a substring, ignoring ASCII case."""
    return text.rlike(f"(?i){'|'.join(words)}")


def has_three_letter_code(text: Column) -> Column:
    """Check whether ``text`` contains a word of exactly three letters, such as a currency code."""
    return F.upper(text).rlike(r"(?<![\p{L}\p{N}_])[A-Z]{3}(?![\p{L}\p{N}_])")


def has_symbol_before_digit(text: Column) -> Column:
    """Check whether a currency symbol precedes a number, as in ``$ 5``."""
    return text.rlike(rf"[{TAG_CURRENCY_SYMBOLS}]{WHITESPACE_PATTERN}*\p{{Nd}}")


def has_symbol_after_digit(text: Column) -> Column:
    """Check whether a currency symbol follows a number, as in ``5 €``."""
    return text.rlike(rf"\p{{Nd}}{WHITESPACE_PATTERN}*[{TAG_CURRENCY_SYMBOLS}]")


def whole_digits(value: Column) -> Column:
    """Count the digits in the integer part of a finite value, capped at 20."""
    magnitude = F.abs(value)
    digit_count = F.length(magnitude.cast("bigint").cast("string"))
    return (
        F.when(magnitude >= 1e19, 20).when(magnitude >= 1e18, 19).otherwise(digit_count)
    )


def prints_without_point(value: Column) -> Column:
    """Check whether a finite value's shortest representation has no decimal point, as in ``5e-05`` and ``1e+16``."""
    magnitude = F.abs(value)
    has_exponent = ((magnitude > 0) & (magnitude < 0.0001)) | (magnitude >= 1e16)
    return has_exponent & (
        F.format_string("%.0e", magnitude).cast("double") == magnitude
    )
