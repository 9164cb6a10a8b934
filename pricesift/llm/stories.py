"""Identify pages with the same story, so that duplicate content is not mistaken for a site's template."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate

from xxhash import xxh64_intdigest

from pricesift.llm.dom import HEADING_TAGS, read_page
from pricesift.llm.regions import MAX_BYLINE_LENGTH, find_boilerplate_nodes
from pricesift.llm.templates import Node

# Maximum share of a page's text that the story hash may ignore as dates, counters and other short lines.
_MINOR_SHARE = 0.2


def _hash_texts(texts: Iterable[str]) -> int:
    return xxh64_intdigest("\n".join(sorted(texts)).encode()) >> 1


def _drop_minor_lines(texts: set[str]) -> list[str]:
    sorted_texts = sorted(texts, key=lambda text: (len(text), text))
    max_dropped_chars = _MINOR_SHARE * sum(map(len, texts))
    running_totals = accumulate(map(len, sorted_texts))
    return [
        text
        for text, total in zip(sorted_texts, running_totals)
        if total > max_dropped_chars or len(text) > MAX_BYLINE_LENGTH
    ]


def read_story(html: bytes) -> tuple[str, int, list[tuple[int, str, int, bool, int]]]:
    """Return a page's outline, story hash and blocks. The hash ignores boilerplate, headings, links and minor lines.

    Each block from ``read_page`` is extended with a heading flag and a hash of all texts in its node.
    """
    outline, blocks = read_page(html)
    nodes = list(Node.parse(outline).walk())
    is_heading = [node.tag in HEADING_TAGS for node in nodes]
    texts_by_node = defaultdict(set)
    char_counts = dict.fromkeys(nodes, 0)
    for node, text, link_chars in blocks:
        texts_by_node[node].add(text)
        char_counts[nodes[node]] += (
            len(text) if is_heading[node] else len(text) - link_chars
        )
    node_hashes = {node: _hash_texts(texts) for node, texts in texts_by_node.items()}
    boilerplate = find_boilerplate_nodes(nodes, char_counts)
    prose_blocks = [
        block
        for block in blocks
        if not is_heading[block[0]] and nodes[block[0]] not in boilerplate
    ]
    body_texts = {
        text for _, text, link_chars in prose_blocks if 2 * link_chars <= len(text)
    }
    story_hash = _hash_texts(
        _drop_minor_lines(body_texts) or set().union(*texts_by_node.values())
    )
    return (
        outline,
        story_hash,
        [
            (node, *block, is_heading[node], node_hashes[node])
            for node, *block in blocks
        ],
    )
