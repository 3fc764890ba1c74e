"""Wrapper induction: infer the tree of layout slots shared by a site's pages.

Pages are aligned to the wrapper one at a time by simple tree matching (Yang, 1991), and unmatched
nodes become new slots (partial tree alignment: Zhai and Liu, WWW 2005). Text that appears in a slot
on most of its pages is classified as template; the rest is content.
"""

from collections import Counter
from collections.abc import Sequence

from tallyworks.llm.dom import CONTAINER_TAGS, Node

TEMPLATE_SHARE = 0.75

# Above this count, siblings are treated as list items that share slots, to bound matching cost.
_MAX_SIBLINGS = 48


class Slot:
    """A position in a site's layout, with the DOM nodes that fill it, keyed by page index."""

    def __init__(self, nodes: list[Node], page_idx: int):
        """Build one page's slot tree. Repeated siblings, such as paragraphs, share a slot."""
        self.label = nodes[0].label
        self.nodes = {page_idx: nodes}
        children = [child for node in nodes for child in node.children]
        self.children = [
            Slot(group, page_idx) for group in _group_repeated_siblings(children)
        ]
        # Page count for each template text, and average character counts per page.
        self.template: dict[str, int] = {}
        self.constant_chars = self.varying_chars = 0.0

    def absorb(self, other: "Slot", matches: list) -> None:
        """Merge another page's slot tree into this one, using the matches from ``match_trees``."""
        self.nodes.update(other.nodes)
        merged, self_next, other_next = [], 0, 0
        for self_idx, other_idx, child_matches in matches:
            self.children[self_idx].absorb(other.children[other_idx], child_matches)
            merged += (
                other.children[other_next:other_idx]
                + self.children[self_next : self_idx + 1]
            )
            self_next = self_idx + 1
            other_next = other_idx + 1
        self.children = merged + self.children[self_next:] + other.children[other_next:]

    def classify(self) -> tuple[int, int]:
        """Classify this subtree's text as template or content and return both character totals."""
        slot_nodes = [node for nodes in self.nodes.values() for node in nodes]
        texts = [{node.text for node in nodes} for nodes in self.nodes.values()]
        min_pages = max(2, TEMPLATE_SHARE * len(texts))
        counts = Counter(text for page_texts in texts for text in page_texts if text)
        self.template = {
            text: count for text, count in counts.items() if count >= min_pages
        }
        constant = sum(
            node.n_plain
            for node in slot_nodes
            if node.is_fixed or node.text in self.template
        )
        varying = sum(node.n_plain for node in slot_nodes) - constant
        for child in self.children:
            child_constant, child_varying = child.classify()
            constant = constant + child_constant
            varying = varying + child_varying
        for node in slot_nodes:
            node.slot = self
        self.constant_chars, self.varying_chars = constant / len(texts), varying / len(
            texts
        )
        return constant, varying


def induce_wrapper(pages: Sequence[Node]) -> Slot:
    """Build a wrapper by aligning one or more page trees, and set ``slot`` on every node."""
    wrapper = Slot([pages[0]], 0)
    for page_idx, page in enumerate(pages[1:], 1):
        slots = Slot([page], page_idx)
        wrapper.absorb(slots, match_trees(wrapper, slots)[1])
    wrapper.classify()
    return wrapper


def match_trees(left: Slot, right: Slot) -> tuple[int, list]:
    """Find a maximum top-down, order-preserving matching of two trees with equal roots.

    Returns its size and a list of ``(left child index, right child index, child matches)``.
    """
    # Dynamic programming by row: best[j] is the best matching of the left children seen so far to
    # the first j right children.
    best = [(1, [])] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        row = [best[0]]
        for j, right_child in enumerate(right.children):
            choice = best[j + 1] if best[j + 1][0] >= row[j][0] else row[j]
            if left_child.label == right_child.label:
                size, child_matches = match_trees(left_child, right_child)
                if best[j][0] + size > choice[0]:
                    choice = best[j][0] + size, [*best[j][1], (i, j, child_matches)]
            row.append(choice)
        best = row
    return best[-1]


def _group_repeated_siblings(siblings: list[Node]) -> list[list[Node]]:
    """Group consecutive siblings by label, except unnamed containers, which may be layout."""
    groups: list[list[Node]] = []
    for node in siblings:
        is_layout = node.tag in CONTAINER_TAGS and len(node.label) == 1
        if groups and groups[-1][0].label == node.label and not is_layout:
            groups[-1].append(node)
        else:
            groups.append([node])
    for attribute in ("label", "tag"):
        if len(groups) > _MAX_SIBLINGS:
            nodes_by_key: dict[object, list[Node]] = {}
            for node in siblings:
                nodes_by_key.setdefault(getattr(node, attribute), []).append(node)
            groups = list(nodes_by_key.values())
    return groups
