"""JSON decoding for Python workers, with no limit on nesting depth or on string and number length."""

import json
import re
from typing import Any

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CONTAINER_TYPES = {"{": dict, "[": list}
_CLOSING_BRACKETS = {dict: "}", list: "]"}


class RawInteger(str):
    """A JSON integer, stored as a string because it can have arbitrarily many digits."""

    __slots__ = ()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def make_decoder(allow_non_finite: bool = False) -> json.JSONDecoder:
    """Create a decoder that optionally accepts NaN and Infinity. Reuse it: creation costs as much as parsing a page."""
    return json.JSONDecoder(
        parse_int=RawInteger,
        parse_constant=float if allow_non_finite else _reject_constant,
    )


def decode_iteratively(
    text: str, decoder: json.JSONDecoder
) -> tuple[Any, dict[str, slice]]:
    """Decode ``text`` without recursion. Return the value and the spans of its direct child objects and arrays."""

    def consume(expected: str, position: int) -> int:
        if not text.startswith(expected, position):
            raise ValueError(f"Expected {expected} at {position}")
        return _WHITESPACE.match(text, position + len(expected)).end()

    def decode_scalar(position: int) -> tuple[Any, int]:
        value, end = decoder.raw_decode(text, position)
        return value, consume("", end)

    spans, offset = {}, consume("", 0)
    # Open containers as (container, key, start offset). The first entry is a sentinel that holds the result.
    stack = [([], None, 0)]
    while True:
        parent, key = stack[-1][0], None
        if isinstance(parent, dict):
            consume('"', offset)
            key, offset = decode_scalar(offset)
            offset = consume(":", offset)
        if container_type := _CONTAINER_TYPES.get(text[offset : offset + 1]):
            stack.append((value := container_type(), key, offset))
            offset = consume("", offset + 1)
        else:
            value, offset = decode_scalar(offset)
        if key is None:
            parent.append(value)
        else:
            parent[key] = value
        if container_type and not text.startswith(
            _CLOSING_BRACKETS[container_type], offset
        ):
            continue

        while len(stack) > 1 and text.startswith(
            _CLOSING_BRACKETS[type(stack[-1][0])], offset
        ):
            _, key, start = stack.pop()
            if len(stack) == 2:
                spans[key] = slice(start, offset + 1)
            offset = consume("", offset + 1)
        if len(stack) > 1:
            offset = consume(",", offset)
        elif offset < len(text):
            raise ValueError(f"More than one value at {offset}")
        else:
            return stack[0][0][0], spans


def decode_or_null(text: str, decoder: json.JSONDecoder) -> Any:
    """Decode ``text``, or return None if it is not exactly one valid JSON value."""
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            return decode_iteratively(text, decoder)[0]
    except ValueError:
        return None
