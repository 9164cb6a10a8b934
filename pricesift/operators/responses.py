"""Per-page candidate extraction: finds numbers and price strings in a page's captured JSON responses."""

import json
import re

from pricesift.functions.json_decoding import decode_or_null

# A string counts as a price only if the whole string is a number with two decimal places.
_PRICE_STRING_PATTERN = re.compile(r"\d{1,4}([.,]\d{3})*[.,]\d{2}")
_PRICE_MENTION_PATTERN = re.compile('price[^"]*', re.ASCII | re.IGNORECASE)


def extract_price_leaves(
    responses: str, decoder: json.JSONDecoder
) -> list[tuple[str, str]]:
    """Return (text, path) for each number, boolean and price string in document order; empty for invalid JSON."""
    root = decode_or_null(responses, decoder)
    leaves = []
    # One stack entry per open container: the path prefix and suffix around a key, and an iterator of unvisited members.
    stack = [("", "", iter([("", root)]))]
    path_segments = [""]
    while stack:
        prefix, suffix, members = stack[-1]
        for key, value in members:
            value_type = type(value)
            if value_type is dict or value_type is list:
                stack.append(
                    (".", "", iter(value.items()))
                    if value_type is dict
                    else ("[", "]", enumerate(value))
                )
                path_segments.append(f"{prefix}{key}{suffix}")
                break
            if value is not None and (
                value_type is not str or _PRICE_STRING_PATTERN.fullmatch(value)
            ):
                path = f"{''.join(path_segments)}{prefix}{key}{suffix}".removeprefix(
                    "."
                )
                leaves.append(("0" if value == "-0" else str(value), path))
        else:
            del stack[-1], path_segments[-1]
    # A Unicode escape in a key may decode to a lone surrogate, which a UTF-8 column cannot store.
    return (
        [(text, path.encode(errors="replace").decode()) for text, path in leaves]
        if "\\u" in responses
        else leaves
    )


def count_price_mentions(responses: str, decoder: json.JSONDecoder) -> int:
    """Count the segments of JSON keys and strings that contain 'price', ignoring case.

    Keys and strings are split into segments on double quotes. Returns 0 for invalid JSON.
    """
    texts = []
    queue = [decode_or_null(responses, decoder)]
    for value in queue:
        value_type = type(value)
        if value_type is dict:
            texts += value
            queue += value.values()
        elif value_type is list:
            queue += value
        elif value_type is str:
            texts.append(value)
    return len(_PRICE_MENTION_PATTERN.findall('"'.join(texts)))
