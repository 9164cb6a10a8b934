"""Align page outlines with simple tree matching (Yang, 1991). Avoids recursion to support trees of any depth."""

import json
from collections import Counter
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce


@dataclass(eq=False, repr=False)
class Node:
    """An element of an outline or template. Matching requires the same ``label`` and ignores ``mark``."""

    label: str
    children: list["Node"]
    mark: int = 0

    @classmethod
    def parse(cls, text: str) -> "Node":
        """Parse a tree from a JSON list of (depth, label, mark) entries in document order."""
        path = []
        for depth, label, mark in json.loads(text):
            path[depth:] = [cls(label, [], mark)]
            if depth:
                path[-2].children.append(path[-1])
        return path[0]

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(".")[0]

    @property
    def name(self) -> str:
        """The element's class name or id, or an empty string if it has neither."""
        return self.label.partition(".")[2]

    def as_json(self) -> str:
        """Serialize the tree to the JSON format accepted by ``parse``."""
        depths = {self: 0}
        for node in self.walk():
            depths.update(dict.fromkeys(node.children, depths[node] + 1))
        return json.dumps(
            [(depths[node], node.label, node.mark) for node in self.walk()],
            separators=(",", ":"),
        )

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order (pre-order)."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def _assign_subtree_ids(*trees: Node) -> dict[Node, int]:
    """Map each node to an id shared by all nodes with an identical subtree."""
    subtree_ids, signature_ids = {}, {}
    for node in reversed([node for tree in trees for node in tree.walk()]):
        subtree_ids[node] = signature_ids.setdefault(
            (node.label, *map(subtree_ids.get, node.children)), len(signature_ids)
        )
    return subtree_ids


def _match_children(
    left: Node, right: Node, subtree_ids: dict[Node, int]
) -> Generator[tuple, int, tuple]:
    """Return the size of a maximum matching of two nodes and a linked list of the matched child indices.

    This coroutine yields each pair of children it needs solved. The caller sends back that pair's matching size.
    """
    shared = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    lefts, rights = (
        [(i, c) for i, c in enumerate(node.children) if c.label in shared]
        for node in (left, right)
    )
    # A common prefix of identical subtrees is part of some maximum matching, so it can skip the DP table.
    size, path, prefix_len = 1, None, 0
    for (row, left_child), (column, right_child) in zip(lefts, rights):
        if subtree_ids[left_child] != subtree_ids[right_child]:
            break
        size, path, prefix_len = (
            size + (yield left_child, right_child),
            (row, column, path),
            prefix_len + 1,
        )

    prev_row = [(size, path)] * (len(rights) - prefix_len + 1)
    for row, left_child in lefts[prefix_len:]:
        curr_row = prev_row[:1]
        for (column, right_child), (size, path), above in zip(
            rights[prefix_len:], prev_row, prev_row[1:]
        ):
            best = curr_row[-1] if curr_row[-1][0] > above[0] else above
            size += (
                (yield left_child, right_child)
                if left_child.label == right_child.label
                else 0
            )
            curr_row.append((size, (row, column, path)) if size > best[0] else best)
        prev_row = curr_row
    return prev_row[-1]


def match(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return a maximum node matching that preserves labels, parents and sibling order. Earlier nodes win ties.

    Results are memoized per pair of subtree ids, so repeated records in a list are solved only once.
    """
    if left.label != right.label:
        return []
    subtree_ids = _assign_subtree_ids(left, right)
    memo = {}
    size = None
    stack = [
        (
            (subtree_ids[left], subtree_ids[right]),
            _match_children(left, right, subtree_ids),
        )
    ]
    while stack:
        try:
            left_node, right_node = stack[-1][1].send(size)
            key = subtree_ids[left_node], subtree_ids[right_node]
            if key not in memo:
                stack.append((key, _match_children(left_node, right_node, subtree_ids)))
        except StopIteration as stop:
            memo[key := stack.pop()[0]] = stop.value
        size = memo[key][0] if key in memo else None

    pairs = [(left, right)]
    for left_node, right_node in pairs:
        _, path = memo[subtree_ids[left_node], subtree_ids[right_node]]
        while path:
            row, column, path = path
            pairs.append((left_node.children[row], right_node.children[column]))
    return pairs


def _merge_into_template(template: Node, outline: Node) -> Node:
    """Insert the unmatched nodes of ``outline`` into ``template`` in place, each after its previous sibling."""
    matches = dict(match(outline, template))
    for node, template_node in matches.items():
        position = 0
        for child in node.children:
            if child in matches:
                position = template_node.children.index(matches[child], position)
            else:
                template_node.children.insert(position, child)
            position += 1
    return template


def named_labels(outline: str) -> list[str]:
    """Return the sorted distinct labels in ``outline`` that include a class name or id."""
    return sorted({node.label for node in Node.parse(outline).walk() if node.name})


def without_names(outline: str, labels: Sequence[str] | None) -> str:
    """Return ``outline`` with the class name or id in each of ``labels`` replaced by the placeholder ``*``."""
    tree = Node.parse(outline)
    labels_to_mask = set(labels or ())
    for node in tree.walk():
        if node.label in labels_to_mask:
            node.label = f"{node.tag}.*"
    return tree.as_json()


def induce_template(outlines: Sequence[str]) -> str:
    """Merge ``outlines`` into one template that contains them all. The inputs may themselves be templates."""
    return reduce(_merge_into_template, map(Node.parse, outlines)).as_json()


def repeated_slots(template: str) -> list[int]:
    """Return the indices of record nodes: non-leaf nodes that are list items or share a signature with a sibling."""

    def get_signature(node: Node) -> tuple[str, ...]:
        return node.label, *(child.label for child in node.children)

    nodes = list(Node.parse(template).walk())
    repeated = set()
    for node in nodes:
        counts = Counter(map(get_signature, node.children))
        repeated.update(
            child
            for child in node.children
            if child.tag == "li" or counts[get_signature(child)] > 1
        )
    return [
        slot for slot, node in enumerate(nodes) if node in repeated and node.children
    ]


def align(outline: str, template: str) -> list[int]:
    """Return each outline node's slot, the index of its matching template node. ``template`` must contain ``outline``."""
    outline_tree = Node.parse(outline)
    template_tree = Node.parse(template)
    slots = {node: slot for slot, node in enumerate(template_tree.walk())}
    matches = dict(match(outline_tree, template_tree))
    return [slots[matches[node]] for node in outline_tree.walk()]


def merge(outlines: Sequence[str]) -> tuple[str, list[list[int]]]:
    """Induce a template from a small set of outlines and return it with each outline's slots."""
    template = induce_template(outlines)
    return template, [align(outline, template) for outline in outlines]
