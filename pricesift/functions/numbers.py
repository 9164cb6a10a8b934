"""Column expressions for cleaning, rounding and formatting doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < INFINITY


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # The remainder is the value itself if finite and NaN otherwise, so an expensive argument is evaluated only once.
    return F.nanvl(value % INFINITY, F.lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def log_scale_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the log-scale bin index of a finite value. The index is monotonically non-decreasing in ``value``."""
    min_exponent = -1075
    shifted_log2 = F.log2(F.abs(value.cast("double"))) - min_exponent
    return F.coalesce(
        F.floor(F.signum(value) * shifted_log2 * bins_per_doubling), F.lit(0)
    )


def _round_product(value: Column, scale: int) -> Column:
    """Round the exact product of ``value`` and a small ``scale`` to the nearest integer, with ties to even."""
    product = value * scale
    # The high and low parts of the value each multiply exactly, which recovers the product's rounding error.
    high_part = value.cast("float").cast("double")
    rounding_error = (high_part * scale - product) + (value - high_part) * scale
    is_apparent_tie = F.abs(product - F.rint(product)) == 0.5
    return F.rint(
        F.when(is_apparent_tie, product + F.signum(rounding_error) / 2).otherwise(
            product
        )
    )


def round_exactly(value: Column, decimals: int) -> Column:
    """Round half to even, using the double's exact binary value.

    2.675 is stored as slightly less than 2.675 and rounds to 2.67, whereas Spark's ``round`` and ``bround`` give 2.68.
    """
    scale = 10**decimals
    return F.when(
        F.abs(value) < 2.0**53 / scale, _round_product(value, scale) / scale
    ).otherwise(value)


def _format_whole_number(value: Column) -> Column:
    """Format a non-negative, integer-valued double. Digits are exact below 1e36 and zero-padded beyond that."""
    radix = 2**60
    high_part = F.floor(value / radix).cast("decimal(18,0)") * F.lit(radix).cast(
        "decimal(19,0)"
    )
    exact_digits = (high_part + (value % radix).cast("bigint")).cast("string")
    return F.when(value < 1e36, exact_digits).otherwise(F.format_string("%.0f", value))


def format_fixed_decimals(value: Column, decimals: int) -> Column:
    """Format a finite ``value`` with ``decimals`` decimal places, rounding as ``round_exactly`` does."""
    scale = 10**decimals
    fraction = F.abs(value) % 1
    scaled_fraction = _round_product(fraction, scale).cast("bigint")
    integer_part = F.abs(value) - fraction + F.floor(scaled_fraction / scale)
    return F.concat(
        F.when(value < 0, "-").otherwise(""),
        _format_whole_number(integer_part),
        F.lit("."),
        F.lpad((scaled_fraction % scale).cast("string"), decimals, "0"),
    )


def plain_decimal(value: Column) -> Column:
    """Format ``value`` without scientific notation or trailing zeros, such as ``0.0002`` or ``0``."""
    max_double_decimals = 340
    without_negative_zero = value + 0.0
    return F.call_function(
        "format_number", without_negative_zero, F.lit("0." + "#" * max_double_decimals)
    )
