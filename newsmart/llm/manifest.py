"""A Merkle manifest of a document table: one digest that stands for every row.

Each source has a tree of digests over its documents, and a tree over the
sources leads to the root. Every node is found by its digest, whose record lists
the digests of its children. Records are kept in pages of a few levels each, so
that a table of any size takes few steps from the documents to the root and back.

A document is proved by going down from the root: the digits of its rank, in
base three, say which child to follow, and the other children are collected on
the way. Read backwards they lead from the document to the root. Documents below
a page share the way to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmart.sources import fs

CHILDREN = 3
PAGE_LEVELS = 4
_PAGE_NODES = CHILDREN**PAGE_LEVELS
_STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of the fields in order, each ``-`` if null, else its length in bytes, a colon and its text."""
    text = lambda field: (F.col(field) if isinstance(field, str) else field).cast("string")
    return digest(*[F.coalesce(F.concat(F.octet_length(text(f)).cast("string"), F.lit(":"), text(f)), F.lit("-")) for f in fields])


def _ranked(rows: DataFrame, tree: str, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0) and ``size`` within each ``tree``, which may hold most of the table.

    Rows are sorted into ranges and numbered there; only the number of rows that
    each range has of each tree is added up.
    """
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = fs.written(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)), label)
    counts = placed.groupBy(tree, "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy(tree)
    before = F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")
    counts = counts.select(tree, "range", before.alias("offset"), F.sum("n").over(whole).alias("size"))
    return placed.join(counts, [tree, "range"]).withColumn("rank", F.col("at") + F.col("offset")).drop("at", "range", "offset")


def _height(size: Column) -> Column:
    """Levels above ``size`` nodes, at most those of a page."""
    return sum(((size > CHILDREN**i).cast("int") for i in range(PAGE_LEVELS)), F.lit(0))


def _pages(nodes: DataFrame) -> DataFrame:
    """One page for every run of nodes: its ``top`` digest, ``height`` and ``records`` (digest to children)."""
    page = F.floor(F.col("rank") / _PAGE_NODES)
    runs = nodes.groupBy("tree", "size", page.alias("page")).agg(F.sort_array(F.collect_list(F.struct("rank", "node"))).alias("nodes"))

    def level_above(levels: Column) -> Column:
        below = F.element_at(levels, -1)["digest"]
        children = lambda i: F.slice(below, i * CHILDREN + 1, CHILDREN)
        run = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / CHILDREN).cast("int"))
        return F.transform(run, lambda i: F.struct(digest(F.array_join(children(i), "")).alias("digest"), children(i).alias("children")))

    bottom = F.transform("nodes", lambda n: F.struct(n["node"].alias("digest"), F.array().cast("array<string>").alias("children")))
    grown = F.aggregate(F.array_repeat(F.lit(0), F.col("height")), F.array(bottom), lambda levels, _: F.concat(levels, F.array(level_above(levels))))
    pages = runs.withColumn("height", _height(F.col("size"))).withColumn("levels", grown)
    # Equal digests have equal children, so repeated records can go.
    records = F.map_from_entries(F.array_distinct(F.flatten(F.slice("levels", 2, PAGE_LEVELS))))
    return pages.select("tree", "size", "page", "height", F.element_at("levels", -1)[0]["digest"].alias("top"), records.alias("records"))


def _grow(leaves: DataFrame, label: str) -> list[DataFrame]:
    """Pages from the leaves (``tree``, ``size``, ``rank``, ``node``) up to one page for each tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    steps, nodes = [], leaves.select("tree", "size", "rank", "node")
    while True:
        steps.append(fs.written(_pages(nodes), label))
        if largest <= _PAGE_NODES:
            return steps
        largest = -(-largest // _PAGE_NODES)
        nodes = steps[-1].select("tree", F.ceil(F.col("size") / _PAGE_NODES).alias("size"), F.col("page").alias("rank"), F.col("top").alias("node"))


def _down(rank: Column) -> Column:
    """The way from a page's top to the node of this ``rank``, in front of the ``path`` from there to the root."""
    place = rank % _PAGE_NODES
    powers = F.slice(F.array(*[F.lit(CHILDREN**i) for i in reversed(range(PAGE_LEVELS))]), PAGE_LEVELS + 1 - F.col("height"), F.col("height"))
    digits = F.transform(powers, lambda p: F.floor(place / p).cast("int") % CHILDREN)
    step = lambda children, digit: F.struct(children.alias("children"), digit.alias("digit"))
    chosen = lambda steps: F.get(F.element_at(steps, -1)["children"], F.element_at(steps, -1)["digit"])
    start = F.array(step(F.array("top"), F.lit(0)))
    steps = F.aggregate(digits, start, lambda done, digit: F.concat(done, F.array(step(F.col("records")[chosen(done)], digit))))
    others = lambda s: F.struct(
        F.array_join(F.slice(s["children"], 1, s["digit"]), "").alias("before"), F.array_join(F.slice(s["children"], s["digit"] + 2, CHILDREN), "").alias("after")
    )
    return F.concat(F.transform(F.reverse(F.slice(steps, 2, PAGE_LEVELS)), others), F.col("path"))


def _descend(pages: list[DataFrame], tops: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``tree``, ``rank`` and more) with what ``tops`` says of its tree and its whole ``path``.

    ``tops`` has one row for each tree: ``tree``, ``path`` from there to the root, and more.
    """
    above = tops.withColumn("page", F.lit(0).cast("bigint"))
    for level in reversed(pages[1:]):
        opened = level.join(above, ["tree", "page"])
        first = F.col("page") * _PAGE_NODES
        below = opened.withColumn("rank", F.explode(F.sequence(first, F.least("size", first + _PAGE_NODES) - 1)))
        above = below.withColumn("path", _down(F.col("rank"))).withColumn("page", F.col("rank")).select(above.columns)
    opened = pages[0].drop("size").join(above, ["tree", "page"])
    asked = wanted.withColumn("page", F.floor(F.col("rank") / _PAGE_NODES))
    return asked.join(opened, ["tree", "page"]).withColumn("path", _down(F.col("rank"))).drop("page", "height", "top", "records")


def prove(leaves: DataFrame) -> DataFrame:
    """The manifest's proof of every leaf.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf`` (see ``leaf_digest``); other
    columns come through. Returned with ``subroot`` (the digest of its source's
    tree), ``root`` and ``path``: for each level from the leaf to the root, the
    digests joined ``before`` and ``after`` it. The columns ``tree``, ``rank``,
    ``size``, ``node`` and ``page`` must not exist.

    Documents follow each other by ``doc_id`` (nulls first), sources by name (null
    first). Every three nodes in a row, at the end of a level possibly fewer, are
    joined into one until one remains. Rows may repeat: each has its own leaf. An
    empty table has no root and gives no rows.
    """
    # A key that is never null and sorts a null source first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    placed = _ranked(leaves.withColumn("tree", tree).withColumn("node", F.col("leaf")), "tree", ["doc_id", "leaf"], "manifest-leaves")
    pages = _grow(placed, "manifest-pages")
    subroots = pages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    sources = _ranked(subroots, "tree", ["of"], "manifest-sources")
    source_pages = _grow(sources, "manifest-source-pages")
    root = source_pages[-1].select("tree", F.col("top").alias("root"), F.array().cast(f"array<{_STEP}>").alias("path"))
    tops = _descend(source_pages, root, sources).select(F.col("of").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return _descend(pages, tops, placed).drop("tree", "size", "rank", "node")


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that ``leaf`` leads to over the digests of ``path``."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: Column | str = "path") -> Column:
    """All digests of a path in order, joined."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
