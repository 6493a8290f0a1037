"""Wrapper induction: learn a site's boilerplate nodes and content slot from its pages.

A page's *shape* is its nested block structure, excluding text and article-level elements.
A *skeleton* is a page tree in which text that recurs across the site is part of its node's label,
and consecutive same-label leaves with other text collapse into one slot. Skeletons that together
cover every recurring text are merged into a layout's *template*. Aligning a page with the template
shows which nodes the page contains and how much text each holds.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from xxhash import xxh3_64_hexdigest

from cohortwatch.llm.html_tree import HEADING_TAGS, Node, align_trees

# A text is boilerplate if it appears in at least this fraction of the pages with its container.
CONSTANT_SHARE = 0.8

# Elements that belong to an article's body rather than to the page layout.
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_BYLINE_CHARS = 40
_MARK = "="
_DIGEST_CHARS = 16


@dataclass(frozen=True)
class Wrapper:
    """A template with its constant nodes and content slot, given as document-order node indices."""

    template: Node
    constant: Collection[int] = ()
    slot: int | None = None

    @staticmethod
    def outline(pages: Iterable[Node], recurring: Collection[str]) -> "Wrapper":
        """Merge the skeletons of digested pages into a wrapper with no constant nodes yet."""
        template, *others = (_build_skeleton(page, recurring) for page in pages)
        for other in others:
            _merge(template, other)
        return Wrapper(template)

    def tally(self, page: Node) -> Iterator[tuple[int, int]]:
        """Yield the index and text weight of each template node matched in a digested page.

        A node's weight excludes text that belongs to other matched nodes.
        """
        _, indices = self._aligned(page)
        for node, idx in indices.items():
            unmatched = (
                n
                for child in node.children
                if child not in indices
                for n in child.walk()
            )
            yield idx, node.weight + sum(descendant.weight for descendant in unmatched)

    def induced(
        self, page_counts: Mapping[int, int], weights: Mapping[int, int]
    ) -> "Wrapper":
        """Induce the wrapper from :meth:`tally` results aggregated over all pages of the layout."""
        indices, constant = self._numbers, []

        def visit(node: Node, container_count: int) -> None:
            page_count = page_counts.get(indices[node], 0)
            if _MARK in node.label and page_count >= max(
                2, CONSTANT_SHARE * container_count
            ):
                constant.append(indices[node])
            for child in node.children:
                visit(child, container_count if node.tag in _FLOW_TAGS else page_count)

        visit(self.template, 0)
        variable_weights = {**weights, **dict.fromkeys(constant, 0)}
        slot = _content(
            self.template,
            {n: variable_weights.get(idx, 0) for n, idx in indices.items()},
        )
        return replace(self, constant=constant, slot=indices[slot])

    def extract(self, page: Node) -> str:
        """Extract the content slot's variable text, redetecting the slot if the layout differs."""
        skeleton, indices = self._aligned(_remove_comment_threads(page))
        nodes = skeleton.walk()
        constant = {node for node, idx in indices.items() if idx in self.constant}
        slot = next((node for node, idx in indices.items() if idx == self.slot), None)
        if slot in (None, skeleton) or 2 * len(indices) < len(nodes):
            slot = _content(
                skeleton, {n: n.weight * (n not in constant) for n in nodes}
            )

        leaves = [
            node for part in _article_parts(slot) for node in part.walk() if node.text
        ]
        variable_leaves = [node for node in leaves if node not in constant]
        # If almost none of an article varies, the site's pages are duplicates of that article.
        is_duplicate = slot.tag == "article" and 4 * _length(variable_leaves) < _length(
            leaves
        )
        all_constant = self.slot == 0 and not variable_leaves
        return " ".join(
            node.text
            for node in (leaves if is_duplicate or all_constant else variable_leaves)
        )

    def to_json(self) -> str:
        """Serialise the wrapper to JSON for :func:`load_wrapper`."""

        def encode_node(node: Node) -> list:
            return [node.tag, node.label, *map(encode_node, node.children)]

        return json.dumps(
            [encode_node(self.template), sorted(self.constant), self.slot]
        )

    @cached_property
    def _numbers(self) -> dict[Node, int]:
        return {node: idx for idx, node in enumerate(self.template.walk())}

    @cached_property
    def _recurring(self) -> set[str]:
        return {node.label for node in self._numbers if _MARK in node.label}

    def _aligned(self, page: Node) -> tuple[Node, dict[Node, int]]:
        skeleton = _build_skeleton(page, self._recurring)
        pairs = align_trees(skeleton, self.template)
        return skeleton, {
            page_node: self._numbers[template_node]
            for page_node, template_node in pairs
        }


@lru_cache(maxsize=256)
def load_wrapper(text: str | None) -> Wrapper:
    """Load a wrapper from JSON. Null input gives the empty wrapper used for unknown sites."""

    def decode_node(encoded: list) -> Node:
        return Node(encoded[0], encoded[1], [*map(decode_node, encoded[2:])])

    if text is None:
        return Wrapper(Node("body", "body"))
    template, constant, slot = json.loads(text)
    return Wrapper(decode_node(template), frozenset(constant), slot)


def digest_page(page: Node) -> Node:
    """Prepare a page for induction: remove comment threads and replace texts with digests."""

    def visit(node: Node) -> Node:
        children = [*map(visit, node.children)]
        return Node(
            node.tag, node.label, children, _digest_text(node.text), node.weight
        )

    return visit(_remove_comment_threads(page))


def hash_shape(page: Node) -> str:
    """Hash a digested page's shape. Pages with the same shape have the same containers."""

    def collect_blocks(node: Node) -> list:
        child_blocks = [
            block for child in node.children for block in collect_blocks(child)
        ]
        return (
            child_blocks
            if node.tag in _FLOW_TAGS or not node.tag
            else [[node.label, *child_blocks]]
        )

    return xxh3_64_hexdigest(
        json.dumps(collect_blocks(_build_skeleton(page, ()))).encode()
    )


def extract_marks(page: Node) -> set[tuple[str, str | None, bool]]:
    """Return each path hash in a digested page, both alone and with each of its text keys.

    The third value flags possible boilerplate: text outside any ``article`` or ``main`` element.
    """
    marks = set()

    def visit(node: Node, parent_path: str, outside_article: bool) -> None:
        path = xxh3_64_hexdigest(f"{parent_path}/{node.label}".encode())
        outside_article &= node.tag not in ("article", "main")
        marks.add((path, None, False))
        if node.text:
            marks.add((path, _leaf_key(node), outside_article))
        for child in node.children:
            visit(child, path, outside_article)

    visit(page, "", True)
    return marks


def _digest_text(text: str) -> str:
    """Hash only long texts, so a leaf has the same key before and after digesting."""
    return text if len(text) <= _DIGEST_CHARS else xxh3_64_hexdigest(text.encode())


def _leaf_key(leaf: Node) -> str:
    return leaf.label + _MARK + _digest_text(leaf.text)


def _length(leaves: Iterable[Node]) -> int:
    return sum(len(leaf.text) for leaf in leaves)


def _remove_comment_threads(page: Node) -> Node:
    """Return ``page`` without the comment threads that follow its first heading and paragraph."""
    seen_heading = seen_paragraph = False

    def visit(node: Node) -> Node:
        nonlocal seen_heading, seen_paragraph
        seen_paragraph |= seen_heading and node.tag == "p"
        seen_heading |= node.tag in HEADING_TAGS
        if not node.children:
            return node
        children = [
            visit(child)
            for child in node.children
            if not (seen_paragraph and _is_comment_thread(child))
        ]
        return Node(node.tag, node.label, children)

    return visit(page)


def _is_comment_thread(node: Node) -> bool:
    if not node.children or node.tag in _FLOW_TAGS or node.tag in _TABLE_TAGS:
        return False
    posts = [child for child in node.children if child.tag not in HEADING_TAGS - {"h1"}]
    if len(posts) == 1 and posts[0].tag in ("ol", "ul") and len(posts[0].children) > 1:
        posts = posts[0].children
    is_list = len(node.children) > 1 or len(posts) > 1
    return (
        is_list
        and len({post.label for post in posts}) == 1
        and all(map(_is_post, posts))
    )


def _is_post(node: Node) -> bool:
    """Return whether a block is a short, distinctly labelled byline followed by body text."""
    if len(node.children) < 2 or node.tag in _TABLE_TAGS:
        return False
    byline, *body = node.children
    has_byline = (
        0 < len(byline.text) <= _BYLINE_CHARS and byline.label != body[-1].label
    )
    return has_byline and not any(
        descendant.tag in HEADING_TAGS for descendant in node.walk()
    )


def _article_parts(slot: Node) -> list[Node]:
    """Return the slot's children, trimmed to start at its title and end before trailing links."""
    parts = slot.children or [slot]
    if slot.tag == "article":
        return parts
    flow_indices = [
        idx for idx, part in enumerate(parts) if part.tag in _FLOW_TAGS or not part.tag
    ]
    if not flow_indices:
        return parts
    start = (
        flow_indices[0]
        if parts[flow_indices[0]].tag == "h1" and len(flow_indices) > 1
        else 0
    )
    if parts[flow_indices[-1]].tag not in HEADING_TAGS:
        for idx in range(flow_indices[-1] + 1, len(parts)):
            leaves = (
                node
                for node in parts[idx].walk()
                if node.text and node.tag not in _TABLE_TAGS
            )
            if parts[idx].tag != "section" and any(not leaf.weight for leaf in leaves):
                return parts[start:idx]
    return parts[start:]


def _build_skeleton(node: Node, recurring: Collection[str]) -> Node:
    runs: list[tuple[str, list[Node]]] = []
    current_slot_label = None
    for child in node.children:
        is_slot = child.text and not (recurring and _leaf_key(child) in recurring)
        if not is_slot or child.label != current_slot_label:
            runs.append(
                (_leaf_key(child) if child.text and not is_slot else child.label, [])
            )
        runs[-1][1].append(child)
        current_slot_label = child.label if is_slot else None

    def collapse_run(label: str, run: list[Node]) -> Node:
        if not run[0].text:
            return _build_skeleton(run[0], recurring)
        text = " ".join(leaf.text for leaf in run)
        return Node(run[0].tag, label, [], text, sum(leaf.weight for leaf in run))

    return Node(node.tag, node.label, [collapse_run(*run) for run in runs])


def _merge(template: Node, other: Node) -> None:
    """Insert unmatched nodes of ``other`` into ``template``, each after its matched sibling."""
    matches = {source: target for target, source in align_trees(template, other)}
    for source, target in matches.items():
        insertions, anchor = {}, None
        for child in source.children:
            if child in matches:
                anchor = matches[child]
            else:
                insertions.setdefault(anchor, []).append(child)
        merged = [
            node
            for child in target.children
            for node in (child, *insertions.get(child, ()))
        ]
        target.children = [*insertions.get(None, ()), *merged]


def _content(root: Node, variable_weights: Mapping[Node, int]) -> Node:
    """Find the deepest container with most of the variable text, without splitting the article."""
    totals = {}
    for node in reversed(root.walk()):
        totals[node] = variable_weights[node] + sum(
            totals[child] for child in node.children
        )

    def is_same_article(sibling: Node, candidate: Node) -> bool:
        same_label = sibling.label == candidate.label and candidate.label not in (
            "div",
            "td",
            "tr",
        )
        if same_label or candidate.tag in ("article", "main"):
            return same_label
        has_title = any(node.tag == "h1" and totals[node] for node in sibling.walk())
        return has_title or sibling.tag in _FLOW_TAGS

    node = root
    while node.tag != "article" and node.children:
        semantic_nodes = [
            child for child in node.children if child.tag in ("article", "main")
        ]
        candidate = max(semantic_nodes or node.children, key=totals.get)
        is_dominant = (
            candidate.children
            and candidate.tag not in _FLOW_TAGS
            and 2 * totals[candidate] > totals[node]
        )
        siblings = (
            child for child in node.children if child is not candidate and totals[child]
        )
        if not (semantic_nodes or is_dominant) or any(
            is_same_article(sibling, candidate) for sibling in siblings
        ):
            break
        node = candidate
    return node
