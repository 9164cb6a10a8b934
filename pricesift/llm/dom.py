"""Parse an HTML page into an outline (a tree of block elements) and the text blocks attached to its nodes."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr caption figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu search".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "div section article main header hgroup form fieldset td th address center details summary".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas button select textarea".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    HEADING_TAGS, tuple(HEADING_TAGS)
)
# ARIA roles and class/id keywords that identify boilerplate, headers and article content.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary dialog alertdialog alert search menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright discussion foot footer gdpr menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_HEADER_WORDS = frozenset("head header masthead".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Prefixes of class names that describe the page's state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")
# Matches words in a class name or id, excluding letters between the digits of an auto-generated name.
_NAME_WORD_PATTERN = re.compile(
    r"(?:(?<![A-Za-z\d])[a-z]++|(?<![A-Z\d])[A-Z](?:[a-z]++|[A-Z]*+))(?!\d++[a-z])"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+$|\d{4,}")
# Captions that identify a container as boilerplate when they are its first text.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+ |reader )?(comments|responses|replies|advertisement|sponsored|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
# Outline label suffix for headings that match a boilerplate caption.
CAPTION = "<caption>"
_RELEVANT_ATTRIBUTES = frozenset("class id role hidden style".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Outline node marks. These are only hints: variation across the site's pages takes precedence.
PLAIN, SUSPECT, IN_HEADER = range(3)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    label: str
    words: frozenset[str] = frozenset()
    is_landmark: bool = False
    is_named: bool = False
    parent: "_Element | None" = None
    children: list["_Element"] = field(default_factory=list)
    tags_within: set[str] = field(default_factory=set)
    chars: int = 0
    node: int | None = None


class _OpenTag(NamedTuple):
    """An open tag, the block element that owns its text, and the label of any boilerplate-named inline element in it."""

    tag: str
    element: _Element
    in_link: bool
    unread: bool
    named_inline: str = ""


def _classify_start_tag(tag: str, attrs: list[tuple[str, str | None]]) -> tuple:
    """Return a start tag's kind, label and words, and whether it is boilerplate-named, a landmark, skipped or a link."""
    values = {name: value or "" for name, value in attrs}
    is_link = tag == "a" and "href" in values
    if _RELEVANT_ATTRIBUTES.isdisjoint(values):
        return (
            tag,
            tag,
            frozenset(),
            tag == "form",
            tag in _BOILERPLATE_TAGS,
            tag in _SKIPPED_TAGS,
            is_link,
        )
    # Ignore heading and paragraph ids, which are anchors generated from their text.
    names = f"{values.get('class', '')} {'' if tag in PARAGRAPH_TAGS else values.get('id', '')}".split()
    semantic_names = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
    words = frozenset(
        word.lower()
        for name in semantic_names
        for word in _NAME_WORD_PATTERN.findall(name)
    )
    kind = "main" if values.get("role") == "main" else tag
    label = (
        f"{kind}.{_SERIAL_NUMBER_PATTERN.sub('', semantic_names[0])}"
        if semantic_names
        else kind
    )
    has_boilerplate_name = tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
    is_landmark = tag in _BOILERPLATE_TAGS or values.get("role") in _BOILERPLATE_ROLES
    is_skipped = (
        tag in _SKIPPED_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    return kind, label, words, has_boilerplate_name, is_landmark, is_skipped, is_link


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = _Element("body", "body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._stack = [_OpenTag("", self.root, False, False)]
        self._open_at = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._named_inlines = set()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].element
            container = element.parent if element.tag in PARAGRAPH_TAGS else element
            if (
                not element.chars
                and element.tag != "h1"
                and _BOILERPLATE_CAPTION_PATTERN.fullmatch(text)
            ):
                container.is_landmark |= not container.chars and container.tag in (
                    "div",
                    "section",
                )
                if element.tag in HEADING_TAGS:
                    element.label = f"{element.tag}.{CAPTION}"
            element.chars += len(text)
            # Boilerplate-named inline text stays in its sentence. A block of only such text gets its own suspect node.
            if all(self._named_inlines) and element.tag not in ("h1", "td", "th"):
                element = _Element(
                    "p", min(self._named_inlines), is_named=True, parent=element
                )
                element.parent.children.append(element)
            self.blocks.append((element, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars, self._named_inlines = [], 0, set()

    def _close_from(self, position: int) -> None:
        while len(self._stack) > position:
            tag, element, _, in_skipped, _ = self._stack[-1]
            if tag in _BLOCK_TAGS and not in_skipped:
                self._end_block()
            self._stack.pop()
            self._open_at[tag].pop()
            if (parent := self._stack[-1].element) is not element:
                parent.chars += element.chars
                parent.tags_within |= element.tags_within

    def _begin_block(self, tag: str) -> None:
        self._end_block()
        for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._stack[-1].element.tag == tag_to_close:
                self._close_from(self._open_at[tag_to_close][-1])

    def handle_starttag(self, tag, attrs):
        if not self._stack[-1].unread:
            if tag in _BLOCK_TAGS:
                self._begin_block(tag)
            elif tag in ("br", "hr"):
                self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, element, in_link, in_skipped, inline_label = self._stack[-1]
        kind, label, words, has_boilerplate_name, is_landmark, is_skipped, is_link = (
            _classify_start_tag(tag, attrs)
        )
        in_skipped = in_skipped or is_skipped
        if tag not in _BLOCK_TAGS:
            inline_label = (
                label
                if has_boilerplate_name and not self._open_at["pre"]
                else inline_label
            )
        elif not in_skipped:
            element = _Element(
                tag,
                label,
                words,
                is_landmark,
                has_boilerplate_name or bool(inline_label),
                element,
            )
            inline_label = ""
            element.parent.children.append(element)
            element.tags_within.add(kind)
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(tag, element, in_link or is_link, in_skipped, inline_label)
        )

    def handle_endtag(self, tag):
        if positions := self._open_at[tag]:
            opened = self._stack[positions[-1]]
            enclosing = self._stack[positions[-1] - 1]
            # A misnested formatting tag must not close the blocks that were opened inside it.
            if (
                tag in _BLOCK_TAGS
                or opened[1:] != enclosing[1:]
                or opened.element is self._stack[-1].element
            ):
                self._close_from(positions[-1])

    def handle_data(self, data):
        _, _, in_link, in_skipped, inline_label = self._stack[-1]
        if not in_skipped:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if in_link else 0
            if not data.isspace():
                self._named_inlines.add(inline_label)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        self._close_from(1)
        self._end_block()


def _is_boilerplate_landmark(element: _Element, root: _Element) -> bool:
    """Return whether an element is boilerplate by its tag, role or caption, and does not wrap the main content."""
    wraps_article = {
        "h1",
        "article",
    } <= element.tags_within and 2 * element.chars > root.chars
    return element.is_landmark and not ("main" in element.tags_within or wraps_article)


def _build_outline(root: _Element) -> list[tuple[int, str, int]]:
    """Return each node's depth, label and mark in document order, and set ``node`` on elements whose text is kept.

    Prose elements such as paragraphs and lists share one node per label, so outlines do not grow with article length.
    A landmark is a leaf: it anchors the alignment, but its text is never content, even if it differs on every page.
    """
    nodes, stack = [], [([root], 0, False, False)]
    while stack:
        elements, depth, in_article, in_header = stack.pop()
        first, groups = elements[0], defaultdict(list)
        is_header = first.tag == "header" or not first.words.isdisjoint(_HEADER_WORDS)
        in_header = (in_header or is_header) and first.tag not in ("article", "main")
        if first.is_named or (is_header and not in_article):
            mark = SUSPECT
        else:
            mark = IN_HEADER if in_header and first.tag not in HEADING_TAGS else PLAIN
        for element in elements:
            if not _is_boilerplate_landmark(element, root):
                element.node = len(nodes)
                for child in element.children:
                    groups[
                        (
                            (child.label, child.is_named)
                            if child.tag in PROSE_TAGS
                            else child
                        )
                    ].append(child)
        nodes.append((depth, first.label, mark))
        in_article = (
            in_article
            or first.tag in _ARTICLE_WORDS
            or not first.words.isdisjoint(_ARTICLE_WORDS)
        )
        stack += [
            (group, depth + 1, in_article, in_header)
            for group in reversed(groups.values())
        ]
    return nodes


def read_page(html: bytes) -> tuple[str, list[tuple[int, str, int]]]:
    """Return a page's outline as JSON and its blocks in document order as (node, text, link character count)."""
    parser = _PageParser()
    parser.feed(html.decode("utf-8-sig", errors="replace"))
    parser.close()
    outline = json.dumps(_build_outline(parser.root), separators=(",", ":"))
    return outline, [
        (element.node, *block)
        for element, *block in parser.blocks
        if element.node is not None
    ]
