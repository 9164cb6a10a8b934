"""Classify the nodes of a page outline as content or boilerplate, based on how their text varies across a site.

Nodes are passed in document order. Subtree aggregates are computed in a single reverse pass without recursion, so
the running time is linear in the size of the outline regardless of its depth.
"""

from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from itertools import accumulate, compress
from typing import Any

from pricesift.llm.dom import (
    CAPTION,
    HEADING_TAGS,
    IN_HEADER,
    PARAGRAPH_TAGS,
    PROSE_TAGS,
    SUSPECT,
)
from pricesift.llm.templates import Node

# Minimum share of the surrounding varying text for a headline's container, or an unmarked one, to count as the story.
_ARTICLE_SHARE = 0.2
_DOMINANT_SHARE = 0.6
# Maximum lengths in characters of a credit (date or author name), a post's byline, and a story's lead.
_MAX_CREDIT_LENGTH = 48
MAX_BYLINE_LENGTH = 80
_MAX_LEAD_LENGTH = 400
# Sentinel that sorts after every heading tag.
_NO_HEADING = "none"


def _aggregate_subtrees(
    nodes: list[Node],
    get_value: Callable[[Node], Any],
    combine: Callable[[list], Any] = sum,
) -> dict[Node, Any]:
    """Aggregate bottom-up, applying ``combine`` to each node's own value followed by its children's results."""
    results = {}
    for node in reversed(nodes):
        results[node] = combine([get_value(node), *map(results.get, node.children)])
    return results


def _collect_subtree_nodes(nodes: list[Node], roots: Container[Node]) -> set[Node]:
    """Return the nodes in ``roots`` and all their descendants."""
    subtree_nodes = set()
    for node in nodes:
        if node in subtree_nodes or node in roots:
            subtree_nodes.update([node, *node.children])
    return subtree_nodes


class _Zone:
    """Content statistics for the page or a suspected boilerplate container, excluding nested suspect containers."""

    def __init__(
        self, top: Node, outer: "_Zone | None", in_story: bool, is_record: bool
    ):
        self.top = top
        self.outer = outer
        self.in_story = in_story
        self.is_record = is_record
        self.prose = 0.0
        self.heading = _NO_HEADING
        self.tags = set()
        self.has_headline = False


def _build_zones(
    nodes: list[Node],
    varying: Mapping[Node, float],
    repeated: Container[Node],
    differing: Container[Node],
) -> list[_Zone]:
    zones = [_Zone(nodes[0], None, False, False)]
    context_by_node = {nodes[0]: (zones[0], False, False)}
    for node in nodes:
        zone, in_story, is_record = context_by_node[node]
        tag = node.tag
        is_record = is_record or node in repeated
        if node.mark == SUSPECT:
            zones.append(zone := _Zone(node, zone, in_story, is_record))
        zone.tags.add(tag)
        if tag not in HEADING_TAGS:
            zone.prose += varying[node]
            zone.is_record |= is_record and varying[node] > 0
        elif varying[node]:
            zone.heading = min(zone.heading, tag)
            zone.has_headline |= tag == "h1" and node in differing
        context_by_node.update(
            dict.fromkeys(
                node.children, (zone, in_story or tag in ("article", "main"), is_record)
            )
        )
    return zones


def find_boilerplate_nodes(
    nodes: list[Node],
    varying: Mapping[Node, float],
    repeated: Container[Node] = (),
    differing: Container[Node] = (),
) -> set[Node]:
    """Return the nodes in containers named like boilerplate, unless their varying text shows they hold the story.

    A container is allowlisted if it holds the ``main`` element, the highest-level heading, or most of the prose when
    there is no body elsewhere. Its ancestors are allowlisted too, as are all containers sharing any of their labels.
    """
    page, *zones = _build_zones(nodes, varying, repeated, differing)
    allowed_labels, trusted = set(), {page}

    def allow_zone(zone: _Zone) -> None:
        while zone not in trusted:
            allowed_labels.add(zone.top.label)
            zone = zone.outer
        trusted.update(
            zone
            for zone in zones
            if zone.top.label in allowed_labels and zone.outer in trusted
        )

    def count_trusted_chars() -> float:
        return sum(zone.prose for zone in (page, *zones) if zone in trusted)

    if main_zone := next((zone for zone in zones if "main" in zone.tags), None):
        allow_zone(main_zone)
    heading_zone = min(
        zones, key=lambda zone: (zone.heading, -zone.prose), default=page
    )
    has_top_heading = all(heading_zone.heading < zone.heading for zone in trusted)
    if has_top_heading and (
        heading_zone.has_headline
        or heading_zone.prose > _ARTICLE_SHARE * count_trusted_chars()
    ):
        allow_zone(heading_zone)

    has_semantic_tag = any(zone.tags & {"article", "main"} for zone in trusted)
    eligible = (
        zone
        for zone in zones
        if zone.in_story or "article" in zone.tags or not has_semantic_tag
    )
    candidates = (zone for zone in eligible if zone not in trusted)
    if (
        largest := max(candidates, key=lambda zone: zone.prose, default=None)
    ) and largest.prose > MAX_BYLINE_LENGTH:
        lacks_body = count_trusted_chars() <= min(
            largest.prose / 2,
            _MAX_CREDIT_LENGTH if largest.is_record else _MAX_LEAD_LENGTH,
        )
        is_article = (
            "article" in largest.tags
            and not has_semantic_tag
            and largest.heading != _NO_HEADING
        )
        if lacks_body or (
            is_article
            and largest.prose > count_trusted_chars()
            and all(largest.heading <= z.heading for z in trusted)
        ):
            allow_zone(largest)
    return _collect_subtree_nodes(
        nodes, {zone.top for zone in zones if zone not in trusted}
    )


class _ContentRegionFinder:
    """Locates the story in an outline from each node's number of varying characters per page."""

    def __init__(self, nodes: list[Node], varying: Mapping[Node, float]):
        self._varying = varying
        self._weight = _aggregate_subtrees(nodes, varying.get)
        self._prose = _aggregate_subtrees(
            nodes, lambda node: 0 if node.tag in HEADING_TAGS else varying[node]
        )
        own_tags = {node: {node.tag} if self._weight[node] else set() for node in nodes}
        self._tags = _aggregate_subtrees(
            nodes, own_tags.get, lambda tag_sets: set().union(*tag_sets)
        )

    def _holding(self, nodes: list[Node], *tags: str) -> list[Node]:
        return [node for node in nodes if not self._tags[node].isdisjoint(tags)]

    def _dominant(self, siblings: list[Node]) -> Node | None:
        """Return the container that holds most of the text, unless it is one of several similar siblings."""
        largest = max(siblings, key=self._weight.get)
        has_duplicate_label = (
            largest.label not in ("div", "td")
            and sum(node.label == largest.label for node in siblings) > 1
        )
        is_dominant = self._weight[largest] >= _DOMINANT_SHARE * sum(
            map(self._weight.get, siblings)
        )
        return (
            largest
            if is_dominant
            and not has_duplicate_label
            and (largest.children or largest.label != "div")
            else None
        )

    def _top_heading(self, node: Node) -> str:
        return min(self._tags[node] & HEADING_TAGS, default=_NO_HEADING)

    def _is_teaser(self, article: Node, siblings: list[Node]) -> bool:
        """Return whether ``article`` has a sibling with more text and a higher-level heading."""
        article_heading = self._top_heading(article)
        sibling_headings = (
            self._top_heading(node)
            for node in siblings
            if self._weight[node] > self._weight[article]
        )
        return (
            article_heading != _NO_HEADING
            and "main" not in self._tags[article]
            and any(tag < article_heading for tag in sibling_headings)
        )

    def _narrowed(self, region: Node) -> list[Node]:
        """Return any introductory children, then the child to descend into. Empty if all of ``region`` is the story."""
        children = [child for child in region.children if self._weight[child]]
        if not children or region.tag == "article":
            return []
        has_prose = self._varying[region] or any(
            child.tag in PARAGRAPH_TAGS - HEADING_TAGS for child in children
        )
        with_heading = self._holding(children, "h1")
        article = max(
            self._holding(with_heading or children, "article", "main"),
            key=self._weight.get,
            default=None,
        )
        if article and not self._is_teaser(article, children):
            return [article]

        with_heading = with_heading or (
            [] if has_prose else self._holding(children, "h2")
        )
        is_subsection = (
            with_heading
            and with_heading[0].tag == "section"
            and [child.label for child in children].count(with_heading[0].label) > 1
        )
        has_body = (
            with_heading
            and self._prose[with_heading[0]] >= _ARTICLE_SHARE * self._weight[region]
        )
        if len(with_heading) == 1 and has_body and not is_subsection:
            return with_heading
        body = None if has_prose else self._dominant(children)
        if body is None or body.tag in PARAGRAPH_TAGS:
            return []
        # Nodes between the headline and the body, such as a lead, are part of the story.
        intro = (
            children[children.index(with_heading[0]) : children.index(body)]
            if with_heading and body not in with_heading
            else []
        )
        return [*intro, body]

    def story(self, region: Node) -> Iterator[Node]:
        """Yield the story's root nodes, preferring a tagged article, then a headline with a body, then most text."""
        while narrowed := self._narrowed(region):
            *intro, region = narrowed
            yield from intro
        yield region


class _BoilerplateBoxFinder:
    """Finds containers whose text varies like a story but whose surrounding constant text indicates boilerplate."""

    def __init__(
        self,
        nodes: list[Node],
        varying: Mapping[Node, float],
        constant: set[Node],
        repeated: set[Node],
    ):
        self._nodes = nodes
        self._varying = varying
        self._constant = constant
        self._filled = _aggregate_subtrees(nodes, lambda node: bool(varying[node]))
        has_heading = _aggregate_subtrees(
            nodes, lambda node: node.tag in HEADING_TAGS and varying[node], any
        )
        first_varying = _aggregate_subtrees(
            nodes,
            lambda node: varying[node] and node,
            lambda values: next(filter(None, values), None),
        )
        text_nodes = {node: node for node in nodes if varying[node] or node in constant}
        last_text_node = _aggregate_subtrees(
            nodes,
            text_nodes.get,
            lambda values: next(filter(None, reversed(values)), None),
        )
        # Maps each node made up of posts (a short byline plus text) to whether all its posts end in constant text.
        self._posts: dict[Node, bool] = {}
        for root in reversed(nodes):
            if self._filled[root] < 2 or has_heading[root]:
                continue
            child_flags = [
                self._posts.get(child) for child in root.children if self._filled[child]
            ]
            if (
                root in repeated
                and first_varying[root].tag in ("div", "li")
                and varying[first_varying[root]] <= MAX_BYLINE_LENGTH
            ):
                self._posts[root] = last_text_node[root] in constant
            elif None not in child_flags and not varying[root]:
                self._posts[root] = all(child_flags)

    def _is_inset(self, box: Node) -> bool:
        first_node = box.children[0] if box.children else box
        has_prose = self._varying[box] or any(
            child.tag in PROSE_TAGS and self._filled[child] for child in box.children
        )
        return (
            box.tag == "div"
            and first_node.tag in HEADING_TAGS
            and first_node in self._constant
            and not has_prose
        )

    def insets(self) -> Iterator[Node]:
        """Yield boxes among paragraphs outside ``article`` that start with a constant heading and lack direct prose."""
        article_nodes = _collect_subtree_nodes(
            self._nodes, {node for node in self._nodes if node.tag == "article"}
        )
        for node in self._nodes:
            if node not in article_nodes and any(
                child.tag == "p" and self._varying[child] for child in node.children
            ):
                yield from filter(self._is_inset, node.children)

    def threads(self) -> Iterator[Node]:
        """Yield comment threads that follow prose and have a constant heading, a caption, or constant post footers."""
        prose_lengths = (
            self._varying[node] if node.tag == "p" else 0 for node in self._nodes
        )
        cumulative_prose = dict(zip(self._nodes, accumulate(prose_lengths)))
        for node in self._nodes:
            heading = None
            for child in node.children:
                is_thread = (
                    child in self._posts and cumulative_prose[child] > MAX_BYLINE_LENGTH
                )
                if is_thread and heading:
                    yield from (heading, child)
                elif is_thread and self._posts[child]:
                    yield child
                elif child.tag in HEADING_TAGS and (
                    child in self._constant or child.name == CAPTION
                ):
                    heading = child
                elif self._filled[child]:
                    heading = None


def content_nodes(
    outline: str,
    slots: Sequence[Mapping],
    is_repeated: Sequence[bool],
    carriers: Container[int],
) -> list[bool]:
    """Flag the content nodes: the story region excluding boilerplate, menus, credits, insets and comments.

    ``slots`` has an entry for each ``node`` with text on any page. It gives the varying characters per page without
    and with filler (``varying``, ``with_filler``) and the flags ``is_menu``, ``rotates`` and ``differs`` (any
    difference between pages). Text in the ``carriers`` nodes is never treated as filler.
    """
    nodes = list(Node.parse(outline).walk())
    varying = dict.fromkeys(nodes, 0.0)
    template = set()
    constant = set()
    differing = set()
    for slot in slots:
        node, is_carrier = nodes[slot["node"]], slot["node"] in carriers
        varying[node] = slot["with_filler" if is_carrier else "varying"]
        if slot["is_menu"] or (
            node.mark == IN_HEADER and varying[node] <= _MAX_CREDIT_LENGTH
        ):
            template.add(node)
        if slot["is_menu"] or not varying[node] or (slot["rotates"] and not is_carrier):
            constant.add(node)
        if slot["differs"]:
            differing.add(node)

    repeated = set(compress(nodes, is_repeated))
    boilerplate = find_boilerplate_nodes(
        nodes, varying | dict.fromkeys(constant, 0.0), repeated, differing
    )
    template |= boilerplate
    box_finder = _BoilerplateBoxFinder(
        nodes,
        varying | dict.fromkeys(constant | template, 0.0),
        constant - boilerplate,
        repeated,
    )
    template |= _collect_subtree_nodes(
        nodes, {*box_finder.insets(), *box_finder.threads()}
    )
    content = (
        _collect_subtree_nodes(
            nodes,
            set(
                _ContentRegionFinder(
                    nodes, varying | dict.fromkeys(template, 0.0)
                ).story(nodes[0])
            ),
        )
        - template
    )
    return [node in content for node in nodes]


def story_carriers(
    outline: str, slots: Sequence[Mapping], is_repeated: Sequence[bool]
) -> list[int]:
    """Return the headline and body nodes: the story's heading and non-heading with the most ``distinct_chars``.

    Short lines such as counters are chosen as the body only if nothing is longer, regardless of their cardinality.
    """

    def sort_key(slot: Mapping) -> tuple:
        return (
            slot["with_filler"] > MAX_BYLINE_LENGTH,
            slot["distinct_chars"],
            -slot["node"],
        )

    is_content = content_nodes(outline, slots, is_repeated, range(len(is_repeated)))
    content_slots = [
        slot for slot in slots if is_content[slot["node"]] and slot["distinct_chars"]
    ]
    groups = (
        [slot for slot in content_slots if slot["is_heading"] == is_heading]
        for is_heading in (True, False)
    )
    return [max(group, key=sort_key)["node"] for group in groups if group]


def table_nodes(
    outline: str, slots: Sequence[Mapping], is_content: Sequence[bool]
) -> list[bool]:
    """Flag the nodes in story tables that differ between pages. Their cells are kept regardless of frequency."""
    nodes = list(Node.parse(outline).walk())
    node_differs = {
        nodes[slot["node"]]: slot["differs"] and not slot["is_menu"] for slot in slots
    }
    subtree_differs = _aggregate_subtrees(nodes, node_differs.get, any)
    is_layout = _aggregate_subtrees(nodes, lambda node: node.tag in HEADING_TAGS, any)
    tables = {node for node in compress(nodes, is_content) if node.tag == "table"}
    cells = _collect_subtree_nodes(
        nodes,
        {table for table in tables if subtree_differs[table] and not is_layout[table]},
    )
    return [node in cells for node in nodes]
