"""Per-page HTML parsing for candidate extraction: find text containing digits and its enclosing elements.

Scraped markup is parsed as is, with no implicit opening or closing of elements. An end tag closes all elements up to
the nearest matching open one, and is ignored if unmatched. Doctypes, CDATA and a truncated final tag are skipped.
"""

import re
from collections.abc import Iterable, Iterator
from html import escape, unescape
from itertools import accumulate

DOCUMENT = "[document]"
# HTML void elements (current and obsolete), and raw text elements whose content is not parsed as markup.
VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split()
)
CODE_ELEMENTS = ("script", "style")
CHARACTERS_PER_ROOT = 8_000_000

_ASSIGNMENT_PATTERN = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)"""
_ATTRIBUTE_LIST_PATTERN = rf"(?:[^>=/]+|/(?!>)|{_ASSIGNMENT_PATTERN})*+"
_CODE_ELEMENT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>(?:[^<]+|<(?!/{name}[\s/>]))*+[^>]*"
    for name in CODE_ELEMENTS
)
# Matches one token: a tag, an entire script or style element, or a comment. The last token may be truncated.
_TOKEN_PATTERN = re.compile(
    rf"""(<(?: /[^>]*
             | (?=[sS])(?i:{_CODE_ELEMENT_PATTERN})
             | [a-zA-Z][^>=]*(?:{_ASSIGNMENT_PATTERN}[^>=]*)*
             | !--.*?(?:--(?=>)|\Z)
             | !\[CDATA\[.*?(?:\]\](?=>)|\Z)
             | [!?][^>]*
           )>?)""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_TAG_PATTERN = re.compile(
    rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(/?)>", re.ASCII
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""", re.ASCII
)
_CODE_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.ASCII | re.IGNORECASE)
    for name in CODE_ELEMENTS
}
_DIGIT_PATTERN = re.compile(r"\d")
_DIGIT_OR_ENTITY_PATTERN = re.compile(r"[\d&]")


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
        return unescape(re.sub(r"&#[0-9]{1000,};?", "\ufffd", text))


def _parse_css_classes(attributes: str) -> str:
    values = [
        value
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        if name.lower() == "class"
    ]
    is_quoted = values and values[-1].startswith(("'", '"'))
    return (
        " ".join(
            _decode_entities(values[-1][1:-1] if is_quoted else values[-1]).split()
        )
        if values
        else ""
    )


class _TokenCache(dict):
    """Cache of parsed tokens: the end tag name, the start tag's (name, classes) and the inner text, each optional."""

    def __missing__(
        self, token: str
    ) -> tuple[str | None, tuple[str, str] | None, str | None]:
        end_tag = start_tag = text = None
        if token.startswith("<!--"):
            text = token[4:].removesuffix("-->")
        elif tag := _TAG_PATTERN.match(token):
            is_end_tag, name, attributes, is_self_closing = tag.groups()
            name = name.lower()
            if is_end_tag:
                end_tag = name
            elif not is_self_closing and name not in VOID_ELEMENTS:
                start_tag = name, _parse_css_classes(attributes)
                if name in CODE_ELEMENTS:
                    text = _CODE_END_PATTERNS[name].split(token[tag.end() :], 1)[0]
        self[token] = parsed = end_tag, start_tag, text
        return parsed


class Place(dict):
    """A node representing a path of open elements. Maps a token to the next node and any embedded (text, node).

    Pages from the same shop repeat the same transitions, so sharing a root lets each be computed once and cached.
    """

    __slots__ = ("_meanings", "css_class", "depth", "parent", "tag")

    def __init__(
        self, parent: "Place | None" = None, tag: str = DOCUMENT, css_class: str = ""
    ):
        self.parent = parent
        self.tag = tag
        self.css_class = css_class
        self.depth = 1 if parent is None else parent.depth + 1
        self._meanings = _TokenCache() if parent is None else parent._meanings

    def __missing__(self, token: str) -> tuple["Place", tuple[str, "Place"] | None]:
        end_tag, start_tag, text = self._meanings[token]
        next_node = self._after_end_tag(token, end_tag) if end_tag else self
        if start_tag:
            # Elements with the same tag and classes share a node, even if other attributes such as href differ.
            next_node = (
                self[start_tag]
                if start_tag in self
                else self.setdefault(start_tag, Place(self, *start_tag))
            )
        if text is None:
            transition = next_node, None
        else:
            transition = self, (
                (text.strip(), next_node) if _DIGIT_PATTERN.search(text) else None
            )
        self[token] = transition
        return transition

    def _after_end_tag(self, token: str, name: str) -> "Place":
        node = self
        # Reuse an ancestor's cached transition, which keeps unmatched end tags cheap in deeply nested markup.
        while node.parent is not None and node.tag != name and token not in node:
            node = node.parent
        if node.tag == name:
            return node.parent
        cached_node, _ = node.get(token, (node, None))
        return self if cached_node is node else cached_node

    def forget(self) -> None:
        """Clear this subtree's cached transitions. They form reference cycles that only a rare full GC would free."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack += (child for child in node.values() if isinstance(child, Place))
            node.clear()
        self._meanings.clear()


def iter_with_shared_root(pages: Iterable[str]) -> Iterator[tuple[str, Place]]:
    """Yield each page's markup with a shared root, clearing its cache every few megabytes and after the last page."""
    root, char_count = Place(), 0
    for markup in pages:
        if char_count > CHARACTERS_PER_ROOT:
            root.forget()
            char_count = 0
        char_count += len(markup)
        yield markup, root
    root.forget()


def _steps(markup: str) -> Iterator[tuple[str, str]]:
    """Tokenize markup into (text, following token) pairs."""
    parts = iter([*_TOKEN_PATTERN.split(markup), ""])
    return zip(parts, parts)


def find_digit_texts(markup: str, root: Place) -> list[tuple[str, Place]]:
    """Return (trimmed text, enclosing node) for each text node, comment and script containing a digit, in order."""
    matches, node = [], root
    for text, token in _steps(markup):
        if (
            text
            and _DIGIT_OR_ENTITY_PATTERN.search(text)
            and (
                "&" not in text or _DIGIT_PATTERN.search(text := _decode_entities(text))
            )
        ):
            matches.append((text.strip(), node))
        node, embedded = node[token]
        if embedded:
            matches.append(embedded)
    return matches


def close_elements(
    markup: str, root: Place
) -> tuple[bytes, list[tuple[str, str, int, int]]]:
    """Return the page as UTF-8 with balanced tags, and each text containing a digit with its parent's tag and byte span.

    Parent elements overlap, so copying their markup could take many times the page size. Byte offsets avoid this.
    """
    fragments, matches, node = [], [], root
    # Start and end fragment indices of each open element. The end is set when the element closes.
    spans = [[0, -1]]

    def close_up_to(ancestor: Place) -> None:
        current = node
        while current is not ancestor:
            fragments.append(f"</{current.tag}>")
            spans.pop()[1] = len(fragments)
            current = current.parent

    for text, token in _steps(markup):
        if text:
            fragments.append(
                escape(text := _decode_entities(text), quote=False)
                if "&" in text or "<" in text
                else text
            )
            if _DIGIT_PATTERN.search(text):
                matches.append((text.strip(), node.tag, spans[-1]))
        next_node, embedded = node[token]
        if embedded:
            parent_span = (
                spans[-1]
                if embedded[1] is node
                else [len(fragments), len(fragments) + 1]
            )
            matches.append((embedded[0], embedded[1].tag, parent_span))
        if token.startswith("</"):
            close_up_to(next_node)
        else:
            if next_node is not node:
                spans.append([len(fragments), -1])
            fragments.append(token)
        node = next_node
    close_up_to(root)

    encoded = list(map(str.encode, fragments))
    offsets = [0, *accumulate(map(len, encoded))]
    return b"".join(encoded), [
        (text, tag, offsets[start], offsets[end]) for text, tag, (start, end) in matches
    ]
