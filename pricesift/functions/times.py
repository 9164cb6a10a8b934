"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricesift.functions.text import first_match

_ISO_DATE_AND_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Inclusive bounds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return to_utc_timestamp_ntz(instant).cast("date")


def iso_text(instant: Column | str) -> Column:
    """Format ``instant`` as an ISO 8601 string in UTC, with microsecond precision and no offset."""
    return F.replace(
        to_utc_timestamp_ntz(instant).cast("string"), F.lit(" "), F.lit("T")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date and time, assuming UTC if it has no offset. Returns null for any other text."""
    with_seconds = F.regexp_replace(text, r"T\d\d:\d\d(?![:.\d])", "$0:00")
    with_offset = F.regexp_replace(with_seconds, rf"^{_ISO_DATE_AND_TIME}\z", "$0Z")
    return first_match(with_offset, rf"^{_ISO_DATE_AND_TIME}{_ISO_OFFSET}\z").try_cast(
        "timestamp"
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Returns null outside the years 1 to 9999."""
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), F.timestamp_millis(millis))
