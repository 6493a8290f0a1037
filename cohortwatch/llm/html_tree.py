"""Parse web pages into trees of block elements and align them using simple tree matching."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import numpy as np

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the largest code point, and Python rejects very long integer strings.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML elements, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q ruby"
    " s samp small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TITLE_TAGS = ("h1", "main")
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Tags, and keywords in the class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_MASTHEAD_WORDS = frozenset("banner header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer menu nav navbar navigation newsletter notice popup"
    " promo related share sidebar sponsor sponsored subscribe".split()
)

# Class names such as has-sidebar describe an element's surroundings, not the element itself.
_STATE_CLASSES = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")

# As in browsers, content retained from deeper elements is flattened into the enclosing block.
_MAX_DEPTH = 100
_MAX_TABLE = 10_000


@dataclass(eq=False, slots=True)
class Node:
    """A block element or text run. Only leaves have ``text``; ``weight`` excludes link text."""

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    weight: int = 0

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack += reversed(nodes[-1].children)
        return nodes


def parse(html: str | None) -> Node:
    """Parse possibly malformed HTML into a block tree, dropping scripts and marked boilerplate."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html or "")
    builder.text(parts[0].lstrip("﻿"))
    for i in range(1, len(parts), 5):
        _, closing, tag, attributes, text = parts[i : i + 5]
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.finish()


class _Element(NamedTuple):
    """A parsed start tag. A ``suspect`` element is boilerplate unless it contains the article."""

    label: str
    hidden: bool
    masthead: bool
    suspect: bool


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _STATE_CLASSES.sub("", names))
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    check_keywords = tag != "main" and tag not in HEADING_TAGS
    return _Element(
        label=" ".join([tag, *sorted(words)]),
        hidden=is_hidden or tag in _BOILERPLATE_TAGS,
        masthead=tag == "header"
        or check_keywords
        and not words.isdisjoint(_MASTHEAD_WORDS),
        suspect=tag == "form"
        or check_keywords
        and not words.isdisjoint(_BOILERPLATE_WORDS),
    )


class _OpenElement(NamedTuple):
    """An open element. ``container`` is its own tag, or the enclosing block's tag if inline."""

    tag: str
    element: _Element
    is_block: bool
    container: str | None


class _TreeBuilder:
    """Builds a tree from tag and text events in linear time, closing any unclosed elements."""

    def __init__(self) -> None:
        self._blocks = [Node("body", "body")]
        self._open: list[_OpenElement] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        # For each open block beyond the depth limit: the leaf and title counts when it was opened.
        self._flattened: list[tuple[int, int]] = []
        self._titled: set[Node] = set()
        self._linked = self._hidden = self._titles = 0

    def text(self, text: str) -> None:
        if not self._hidden:
            decoded = (
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pieces.append(decoded)
            if self._places["a"]:
                self._linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.text(" ")
        if (
            tag in ("br", "hr")
            or tag in _IGNORED_TAGS
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        element = _parse_element(tag, attributes)
        inline = tag in _INLINE_TAGS
        if (
            inline
            and element.suspect
            and not (self._places["pre"] or self._places["code"])
        ):
            element = element._replace(hidden=True)
        if tag == "a":
            self.end("a")
        elif inline and tag != "code" and not (element.hidden or self._places[tag]):
            return
        if not inline and tag not in ("button", "select", "svg"):
            while (
                current := self._innermost()
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(current, ()):
                self.end(current)
            if not self._hidden:
                self._flush()
        is_block = not (inline or element.hidden or self._hidden)
        if is_block and len(self._blocks) < _MAX_DEPTH:
            self._blocks.append(Node(tag, element.label))
        elif is_block:
            self._flattened.append((len(self._blocks[-1].children), self._titles))
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, element, is_block, self._innermost() if inline else tag)
        )
        self._hidden += element.hidden

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS and not self._hidden:
            self._flush()
        if not self._places[tag]:
            return
        stack_index = self._places[tag][-1]
        if tag in _INLINE_TAGS and not self._open[stack_index].element.hidden:
            # Closing an inline element does not close blocks opened inside it.
            self._places[tag].pop()
            return
        while len(self._open) > stack_index:
            self._close()

    def finish(self) -> Node:
        while self._open:
            self._close()
        self._flush()
        return self._blocks[0]

    def _innermost(self) -> str | None:
        return self._open[-1].container if self._open else None

    def _is_title(self, node: Node) -> bool:
        """Return whether the block, or an element flattened into it, is in ``_TITLE_TAGS``."""
        return node.tag in _TITLE_TAGS or node in self._titled

    def _flush(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                weight = max(len(text) - self._linked, 0)
                self._blocks[-1].children.append(Node("", "", [], text, weight))
            self._pieces, self._linked = [], 0

    def _close(self) -> None:
        tag, element, is_block, _ = self._open.pop()
        # If an inline element has already ended, its stack index has already been removed.
        if self._places[tag][-1:] == [len(self._open)]:
            self._places[tag].pop()
        self._hidden -= element.hidden
        if not is_block:
            return
        self._flush()
        is_masthead = element.masthead and not (
            self._places["article"] or self._places["main"]
        )
        if self._flattened:
            leaves, (start, prev_titles) = (
                self._blocks[-1].children,
                self._flattened.pop(),
            )
            self._titles += tag in _TITLE_TAGS and len(leaves) > start
            if is_masthead or element.suspect and self._titles == prev_titles:
                del leaves[start:]
                self._titles = prev_titles
            return
        node = self._blocks.pop()
        if self._titles:
            self._titled.add(node)
            self._titles = 0
        if is_masthead or element.suspect and not any(map(self._is_title, node.walk())):
            return
        if len(node.children) == 1 and not node.children[0].tag:
            child = node.children.pop()
            node.text, node.weight = child.text, child.weight
        if node.children or node.text:
            self._blocks[-1].children.append(node)


def align_trees(first: Node, second: Node) -> list[tuple[Node, Node]]:
    """Return a maximum matching of same-label nodes that preserves ancestry and order (Yang, 1991).

    Pairs are returned in document order. Long child lists are split at an optimal point
    (Hirschberg, 1975) to avoid building the full dynamic programming table.
    """
    if first.label != second.label:
        return []
    if not (first.children and second.children):
        return [(first, second)]
    # Greedily pairing a common prefix of matching leaves is always optimal.
    prefix = list(
        takewhile(_is_matching_leaf_pair, zip(first.children, second.children))
    )
    rest = _align_lists(first.children[len(prefix) :], second.children[len(prefix) :])
    return [(first, second), *prefix, *rest]


def _is_matching_leaf_pair(pair: tuple[Node, Node]) -> bool:
    first, second = pair
    return first.label == second.label and not (first.children or second.children)


def _align_lists(left: list[Node], right: list[Node]) -> list[tuple[Node, Node]]:
    if not (left and right):
        return []
    if len(left) * len(right) > _MAX_TABLE and min(len(left), len(right)) > 32:
        a, b = _find_best_split(
            [*map(_tree_signature, left)], [*map(_tree_signature, right)]
        )
        return _align_lists(left[:a], right[:b]) + _align_lists(left[a:], right[b:])

    # best[i][j] is the maximum number of matched pairs between left[i:] and right[j:].
    matches = [[align_trees(a, b) for b in right] for a in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        row, next_row = best[i], best[i + 1]
        for j in reversed(range(len(right))):
            row[j] = max(next_row[j], row[j + 1], next_row[j + 1] + len(matches[i][j]))

    pairs, i, j = [], 0, 0
    while best[i][j]:
        if matches[i][j] and best[i][j] == best[i + 1][j + 1] + len(matches[i][j]):
            pairs += matches[i][j]
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs


def _tree_signature(node: Node) -> tuple:
    """Return the signature used for matching: the node's label, then its children's signatures."""
    return node.label, *map(_tree_signature, node.children)


def _find_best_split(left: list[tuple], right: list[tuple]) -> tuple[int, int]:
    """Return the midpoint of ``left`` and the corresponding optimal split index in ``right``."""
    middle = len(left) // 2
    prefix_counts = _max_match_counts(left[:middle], right)
    total = prefix_counts + _max_match_counts(left[middle:][::-1], right[::-1])[::-1]
    ties = np.flatnonzero(total == total.max())
    return middle, int(ties[prefix_counts[ties].argmax()])


def _max_match_counts(left: Sequence[tuple], right: Sequence[tuple]) -> np.ndarray:
    """Return the maximum match count between signatures ``left`` and ``right[:j]`` for each j."""
    signature_ids, by_label = {}, defaultdict(list)
    columns = np.array(
        [signature_ids.setdefault(sig, len(signature_ids)) for sig in right]
    )
    for sig, sig_id in signature_ids.items():
        by_label[sig[0]].append((sig_id, sig[1:]))

    @lru_cache(maxsize=64)
    def score_matches(sig: tuple) -> np.ndarray:
        scores = np.zeros(len(signature_ids), np.int32)
        children = sig[1:]
        for sig_id, other in by_label[sig[0]]:
            scores[sig_id] = 1 + (
                _max_match_counts(children, other)[-1] if children and other else 0
            )
        return scores[columns]

    best = np.zeros(len(right) + 1, np.int32)
    for sig in left:
        if sig[0] in by_label:
            best[1:] = np.maximum.accumulate(
                np.maximum(best[1:], best[:-1] + score_matches(sig))
            )
    return best
