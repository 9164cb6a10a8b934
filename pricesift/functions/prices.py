"""Locale-independent price parsing and price comparison."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricesift.functions.numbers import finite, is_finite
from pricesift.functions.text import first_match

MATCH_RULES = ("exact", "strict", "close")
CENT = 0.01
RELATIVE_TOLERANCE = 0.00001

# Non-ASCII decimal digits, all of which are in the first two Unicode planes, and their ASCII equivalents.
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_ASCII_DIGITS = "".join(str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS)


def parse_price(text: Column | str) -> Column:
    """Parse a price string to a double, or return null if it does not contain exactly one number.

    Only digits, comma, dot and minus are considered. The last separator is the decimal separator and the other kind is
    for grouping: ``2.149,50 €`` and ``$2,149.50`` give 2149.5, ``2,149`` gives 2.149 and ``2.480.000`` gives null.
    """
    cleaned = F.regexp_replace(text, r"[^\p{Nd},.-]+", "")
    # Replace the last separator with "D" if that character occurs only once. Otherwise the whole string becomes "D".
    marked = F.regexp_replace(
        cleaned, r"^(?:(?:([^,]*+),|([^.]*+)\.)([^,.]*+)\z|[^,.]*+.+)", "$1$2D$3"
    )
    normalized = F.translate(marked, _NON_ASCII_DIGITS + "D,.", _ASCII_DIGITS + ".")
    number = first_match(normalized, r"^-?(?:\d++\.?\d*+|\.\d++)\z")
    return finite(number.cast("double"))


def price_match(value: Column, price: Column, rule: str = "strict") -> Column:
    """Check whether ``value`` matches the confirmed ``price``. Returns false if either is null or not finite.

    ``exact`` allows no difference, ``strict`` less than a cent, and ``close`` a cent plus 0.001% of the price.
    """
    difference = F.abs(value - price)
    if rule == "exact":
        matches = difference == 0
    elif rule == "strict":
        matches = difference < CENT
    elif rule == "close":
        matches = is_finite(price) & (
            difference <= CENT + RELATIVE_TOLERANCE * F.abs(price)
        )
    else:
        raise ValueError(
            f"Unknown match rule {rule!r}; choose one of {', '.join(MATCH_RULES)}."
        )
    return F.coalesce(matches, F.lit(False))
