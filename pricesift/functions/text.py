"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one Unicode whitespace character, including no-break spaces and the ASCII separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_length(text: Column | str) -> Column:
    """Return the length in code points, or 0 for null."""
    return F.length(null_to_empty(text))


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first regex match, or return null if there is no match.

    Validating text this way before a cast is far cheaper than ``try_cast``, which throws internally for each bad value.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def url_domain(url: Column | str) -> Column:
    """Extract a URL's lowercase host, stripping user info, port and one leading ``www.``. Returns null if empty."""
    host = F.regexp_extract(url, r"^[A-Za-z]+://(?:[^/?#]*@)?([^/?#:]*)", 1)
    return first_match(F.lower(host), r"(?s)^(?:www\.)?+(.+)", 1)


def escape_html(text: Column) -> Column:
    """Escape HTML special characters in ``text``."""
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
