"""Trees of the blocks of a web page, and how two such trees match."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

_MARKUP = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)/?>|(/?)([A-Za-z][^\s/>]*)([^>]*)>)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Their content is no text of the page.
RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp object svg math canvas audio video select".split())
#: Tags that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr picture source map area base link meta html head body".split()
)
VOID = frozenset("hr input embed param track col br".split())
#: An open element of these that a new one of them ends, unless an element of the second kind lies between.
_SIBLINGS = {tag: (set(group.split()), set(around.split())) for group, around in (
    ("li", "ul ol menu"), ("dt dd", "dl"), ("td th", "tr table"), ("tr", "table tbody thead tfoot"), ("tbody thead tfoot", "table"), ("option", "datalist"),
) for tag in group.split()}
#: Elements nested deeper than this open no node of their own; their text stays in place.
DEPTH = 100


@dataclass(eq=False)
class Node:
    """An element with blocks in it, or a block of text (tag ``#``)."""

    tag: str
    kind: str = ""
    attributes: str = ""
    children: list[Node] = field(default_factory=list)
    text: str = ""
    #: Characters of the text that are links.
    linked: int = 0

    @cached_property
    def hints(self) -> frozenset[str]:
        """Words of the element's class, id and role, and ``hidden`` if it isn't shown."""
        found = {}
        for name, *values in _ATTRIBUTE.findall(self.attributes):
            found.setdefault(name.lower(), "".join(values))
        names = " ".join(found.get(name, "") for name in ("class", "id", "role", "itemprop"))
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
        if "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")):
            words.add("hidden")
        return frozenset(words)

    def blocks(self) -> Iterator[Node]:
        """The blocks of text, in page order."""
        if self.tag == "#":
            yield self
        for child in self.children:
            yield from child.blocks()


def page_tree(page: str) -> Node:
    """The tree of a page, however badly its elements are closed.

    Character references are decoded, and white space within a block is one space.
    """
    root = Node("")
    path = [root]
    held: list[str] = []
    at = linked = 0
    in_link = False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            held.append(text)
            linked += len(text) if in_link else 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split()) if held else ""
        if text:
            path[-1].children.append(Node("#", "#", text=text, linked=min(linked, len(text))))
        held.clear()
        linked = 0

    def close(tags: set[str], around: set[str]) -> None:
        for i in range(len(path) - 1, 0, -1):
            if path[i].tag in tags:
                del path[i:]
                return
            if path[i].tag in around:
                return

    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        ends, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not ends and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "br":
            add(" ")
        elif tag in INLINE:
            in_link = not ends if tag == "a" else in_link
        else:
            end_block()
            in_link = False
            if ends:
                close({tag}, {"article", "table"} - {tag})
            else:
                if path[-1].tag == "p":
                    path.pop()
                if tag in _SIBLINGS:
                    close(*_SIBLINGS[tag])
                if tag not in VOID and len(path) < DEPTH:
                    node = Node(tag, f"{tag} {attributes.strip()}" if "class" in attributes else tag, attributes)
                    path[-1].children.append(node)
                    path.append(node)
    add(page[at:])
    end_block()
    return root


class Matching:
    """Simple tree matching: the largest set of node pairs that keeps parents and order.

    The weight of two subtrees depends on their shapes alone, so each pair of
    shapes is worked out once.  Of equally good matches, one with equal texts is taken.
    """

    def __init__(self) -> None:
        self._shapes: dict[tuple, int] = {}
        self._of: dict[Node, int] = {}
        self._size: list[int] = []
        self._parts: list[tuple] = []
        self._weights: dict[tuple[int, int], int] = {}

    def _shape(self, node: Node) -> int:
        """A number for the subtree's kinds of nodes."""
        found = self._of.get(node)
        if found is None:
            key = (node.kind, *map(self._shape, node.children))
            found = self._shapes.setdefault(key, len(self._shapes))
            if found == len(self._parts):
                self._parts.append(key)
                self._size.append(1 + sum(self._size[c] for c in key[1:]))
            self._of[node] = found
        return found

    def _weight(self, a: int, b: int) -> int:
        """How many nodes of two subtrees match."""
        if a == b:
            return self._size[a]
        (kind, *left), (other, *right) = self._parts[a], self._parts[b]
        if kind != other:
            return 0
        key = (a, b) if a < b else (b, a)
        if key not in self._weights:
            # Equal shapes at either end match each other in some best match.
            same = 0
            while left and right and left[-1] == right[-1]:
                same += self._size[left.pop()]
                right.pop()
            left.reverse(), right.reverse()
            while left and right and left[-1] == right[-1]:
                same += self._size[left.pop()]
                right.pop()
            self._weights[key] = 1 + same + int(self._table(left, right)[-1, -1])
        return self._weights[key]

    def _table(self, left: list[int], right: list[int], bonus: np.ndarray | None = None) -> np.ndarray:
        """Best weights of the first i shapes on the left with the first j on the right."""
        best = np.zeros((len(left) + 1, len(right) + 1))
        distinct, place = np.unique(np.array(right, int), return_inverse=True)
        rows: dict[int, np.ndarray] = {}
        for i, a in enumerate(left if len(right) else ()):
            if a not in rows:
                rows[a] = np.array([self._weight(a, b) for b in distinct.tolist()], float)[place]
            gain = rows[a] if bonus is None else rows[a] + bonus[i] * (rows[a] > 0)
            np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + gain), out=best[i + 1, 1:])
        return best

    def pairs(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Matched blocks of text of two trees."""
        if left.tag == "#":
            yield left, right
            return
        a, b = left.children, right.children
        if len(a) == len(b) == 1:
            if a[0].kind == b[0].kind:
                yield from self.pairs(a[0], b[0])
            return
        # A tie of weights is settled by equal text, which can't add up to a whole node.
        texts = [np.array([hash(n.text or tuple(x.text for x in n.blocks())) for n in side], np.int64) for side in (a, b)]
        bonus = (texts[0][:, None] == texts[1]) / (1.0 + min(len(a), len(b)))
        best = self._table([self._shape(n) for n in a], [self._shape(n) for n in b], bonus)
        i, j, matched = len(a), len(b), []
        while i and j:
            if best[i, j] == best[i - 1, j]:
                i -= 1
            elif best[i, j] == best[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matched.append((a[i], b[j]))
        for x, y in reversed(matched):
            yield from self.pairs(x, y)
