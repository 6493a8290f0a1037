"""Extract the main text of web pages using wrapper induction per host and layout.

Raw pages are not shuffled; induction runs on their trees, with each text replaced by a digest.
Texts are counted across all pages, and each potentially constant text adds an example page to its
layout's template. Every page is then aligned with its template and only aggregates are shuffled, so
recurring nodes, constant texts and the content slot are determined from all of a host's pages.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    inline,
    lower,
    max_by,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortwatch.llm.html_tree import Node, parse
from cohortwatch.llm.wrappers import (
    CONSTANT_SHARE,
    Wrapper,
    digest_page,
    load_wrapper,
    extract_marks,
    hash_shape,
)
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.runtime import ship_package, materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DIGEST_SCHEMA = (
    "host string, salt long, shape string, tree string,"
    " marks array<struct<path string, key string, framing boolean>>"
)
_MARKS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "key": pa.string(), "framing": pa.bool_()})
)
_NODE_STATS_SCHEMA = "host string, layout string, node long, pages long, weight long"
_SHAPE = ["host", "shape"]
_LAYOUT = ["host", "layout"]

# Shapes with fewer distinct pages may be versions of one article, so group them with related shapes.
_MIN_LAYOUT_PAGES = 5


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame | None = None, id_col: str = "page_id"
) -> DataFrame:
    """Return the id, ``url`` and main ``text`` for each page, given its ``url`` and ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Null html yields empty text. Pages with no host, or whose host has no wrapper,
    fall back to single-page extraction. Duplicate rows and null ids are preserved. Pass
    ``wrappers`` to reuse a result of :func:`induce_wrappers`.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("shape string, tree string")
    def parse_pages(html: pa.Array) -> pa.Array:
        shapes, trees = [], []
        for page in (parse(value.as_py()) for value in html):
            shapes.append(hash_shape(digest_page(page)))
            trees.append(_serialize_tree(page))
        columns = [pa.array(column, pa.string()) for column in (shapes, trees)]
        return pa.StructArray.from_arrays(columns, ["shape", "tree"])

    @arrow_udf("string")
    def extract(tree: pa.Array, wrapper: pa.Array) -> pa.Array:
        texts = (
            load_wrapper(w.as_py()).extract(_deserialize_tree(t.as_py()))
            for t, w in zip(tree, wrapper)
        )
        return pa.array(texts, pa.string())

    lookup = (
        materialize(induce_wrappers(pages, id_col=id_col))
        if wrappers is None
        else wrappers
    )
    defaults = lookup.filter("shape IS NULL").select(
        "host", col("wrapper").alias("usual")
    )
    df = _with_hosts(pages, id_col).withColumn("page", parse_pages("html"))
    df = df.select("id", "url", "host", "page.*")
    df = join_lookup(
        df, lookup.filter("shape IS NOT NULL"), _SHAPE, "left", hash_salt("id")
    )
    df = join_lookup(df, defaults, ["host"], "left", hash_salt("id"))
    text = extract("tree", coalesce("wrapper", "usual"))
    return df.select(col("id").alias(id_col), "url", text.alias("text"))


def induce_wrappers(pages: DataFrame, *, id_col: str = "page_id") -> DataFrame:
    """Induce a ``wrapper`` per ``host`` and page ``shape``, for hosts with multiple pages.

    Each host's largest layout has a null shape and is the default for shapes without their own row.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def induce(outlines: pa.Array, node_stats: pa.Array) -> pa.Array:
        induced = (
            _induce_wrapper_json(o.as_py(), s.as_py())
            for o, s in zip(outlines, node_stats)
        )
        return pa.array(induced, pa.string())

    df = _with_hosts(pages, id_col).filter("host <> '' AND html <> ''")
    df = df.select("host", hash_salt("id").alias("salt"), "html")
    digests = materialize(
        df.mapInArrow(_digest_pages, _DIGEST_SCHEMA).withColumn(
            "page", xxhash64("tree")
        )
    )
    count_exprs = count("*").alias("size"), count_distinct("page").alias("different")
    shapes = materialize(digests.groupBy(_SHAPE).agg(*count_exprs))
    recurring = materialize(_recurring(digests, shapes))
    layouts = materialize(_assign_layouts(shapes, recurring))
    outlines = materialize(_build_outlines(digests, recurring.join(layouts, _SHAPE)))

    assigned = join_lookup(
        digests, layouts.select(*_SHAPE, "layout"), _SHAPE, salt=col("salt")
    )
    aligned = join_lookup(assigned, outlines, _LAYOUT, salt=col("salt"))
    stats = aligned.select(*_LAYOUT, "tree", "outline").mapInArrow(
        _compute_node_stats, _NODE_STATS_SCHEMA
    )
    totals = stats.groupBy(*_LAYOUT, "node").agg(
        *(F.sum(n).alias(n) for n in ("pages", "weight"))
    )
    nodes = collect_list(struct("node", "pages", "weight")).alias("nodes")
    wrappers = totals.groupBy(_LAYOUT).agg(nodes).join(outlines, _LAYOUT)
    wrappers = wrappers.select(*_LAYOUT, induce("outline", "nodes").alias("wrapper"))

    sized = layouts.withColumn("pages", F.sum("size").over(Window.partitionBy(_LAYOUT)))
    largest = F.max(struct("pages", "layout")).over(Window.partitionBy("host"))[
        "layout"
    ]
    shape = when(col("layout") != largest, col("shape")).alias("shape")
    return (
        sized.select(*_LAYOUT, shape).distinct().join(wrappers, _LAYOUT).drop("layout")
    )


def _recurring(digests: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each shape's paths and texts that recur on its host, with an example ``page``.

    A text that reaches ``CONSTANT_SHARE`` among the pages with its container must also reach it in
    at least one of their shapes, so texts below it in every shape can be left out of the template.
    """
    marks = digests.select(*_SHAPE, "page", inline("marks"))
    counts = marks.groupBy(*_SHAPE, "path", "key", "framing").agg(
        count("*").alias("pages"), F.min("page").alias("page")
    )
    host_frequency = F.sum("pages").over(Window.partitionBy("host", "path", "key"))
    repeated = counts.withColumn("on_host", host_frequency).filter("on_host > 1")
    sized = join_lookup(
        repeated, shapes.drop("different"), _SHAPE, salt=hash_salt("key")
    )
    is_frequent = col("pages") >= CONSTANT_SHARE * col("size")
    return sized.filter(col("key").isNull() | is_frequent).drop("pages", "size")


def _assign_layouts(shapes: DataFrame, recurring: DataFrame) -> DataFrame:
    """Assign each shape to a ``layout``, identified by the largest shape in it.

    Rare shapes are grouped by their set of most frequent texts. If that group has only one distinct
    page, they are grouped by the single most frequent text instead.
    """

    def largest_shape(group_col: str, min_pages: int) -> Column:
        window = Window.partitionBy("host", group_col)
        largest = F.max(struct("different", "shape")).over(window)["shape"]
        return when(F.sum("different").over(window) >= min_pages, largest)

    max_frequency = F.max("on_host").over(Window.partitionBy(_SHAPE))
    texts = recurring.filter("framing").withColumn("most", max_frequency)
    frequent_texts = texts.filter(col("on_host") >= CONSTANT_SHARE * col("most"))
    digest = xxhash64("path", "key")
    signatures = frequent_texts.groupBy(_SHAPE).agg(
        bit_xor(digest).alias("frame"),
        max_by(digest, struct("on_host", digest)).alias("top"),
    )
    layout = coalesce(
        when(col("different") >= _MIN_LAYOUT_PAGES, col("shape")),
        largest_shape("frame", min_pages=2),
        largest_shape("top", min_pages=1),
    )
    return shapes.join(signatures, _SHAPE, "left").select(
        *_SHAPE, "size", layout.alias("layout")
    )


def _build_outlines(digests: DataFrame, recurring: DataFrame) -> DataFrame:
    """Build an ``outline`` for each layout, containing all of its recurring paths and texts."""

    @arrow_udf("string")
    def build_outline(trees: pa.Array, keys: pa.Array) -> pa.Array:
        outlines = (
            Wrapper.outline(map(_deserialize_tree, t.as_py()), {*k.as_py()})
            for t, k in zip(trees, keys)
        )
        return pa.array((wrapper.to_json() for wrapper in outlines), pa.string())

    page_keys = recurring.groupBy(*_LAYOUT, "page").agg(
        collect_set("key").alias("keys")
    )
    matched = join_lookup(
        digests, page_keys.select("host", "page"), ["host", "page"], salt=col("salt")
    )
    examples = (
        matched.select(*_SHAPE, "page", "tree")
        .distinct()
        .join(page_keys, ["host", "page"])
    )
    example = struct(col("shape") != col("layout"), "page", "tree")
    merged = examples.groupBy(_LAYOUT).agg(
        sort_array(collect_list(example))["tree"].alias("trees"),
        flatten(collect_list("keys")).alias("keys"),
    )
    return merged.select(*_LAYOUT, build_outline("trees", "keys").alias("outline"))


def _with_hosts(pages: DataFrame, id_col: str) -> DataFrame:
    host = lower(regexp_extract("url", _HOST_PATTERN, 1)).alias("host")
    return pages.select(col(id_col).alias("id"), "url", "html", host)


def _serialize_tree(page: Node) -> str:
    def to_list(node: Node) -> list:
        return [
            node.tag,
            node.label,
            [*map(to_list, node.children)],
            node.text,
            node.weight,
        ]

    return json.dumps(to_list(page), ensure_ascii=False, separators=(",", ":"))


def _deserialize_tree(tree: str) -> Node:
    def to_node(fields: list) -> Node:
        return Node(*fields[:2], [*map(to_node, fields[2])], *fields[3:])

    return to_node(json.loads(tree))


def _digest_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, trees, marks = [], [], []
        for page in (digest_page(parse(html.as_py())) for html in batch["html"]):
            shapes.append(hash_shape(page))
            trees.append(_serialize_tree(page))
            marks.append([*extract_marks(page)])
        if trees:
            columns = [
                batch["host"],
                batch["salt"],
                shapes,
                trees,
                pa.array(marks, _MARKS_TYPE),
            ]
            yield pa.record_batch(
                columns, names=["host", "salt", "shape", "tree", "marks"]
            )


def _compute_node_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_counts, weights = Counter(), Counter()
        for row in zip(*batch.columns):
            host, layout, tree, outline = (value.as_py() for value in row)
            for node, weight in load_wrapper(outline).tally(_deserialize_tree(tree)):
                page_counts[host, layout, node] += 1
                weights[host, layout, node] += weight
        if page_counts:
            columns = [*zip(*page_counts), [*page_counts.values()], [*weights.values()]]
            yield pa.record_batch(columns, names=[*_LAYOUT, "node", "pages", "weight"])


def _induce_wrapper_json(outline: str, stats: list[dict]) -> str:
    counts, weights = (
        {row["node"]: row[name] for row in stats} for name in ("pages", "weight")
    )
    return load_wrapper(outline).induced(counts, weights).to_json()
