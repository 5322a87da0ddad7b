"""Connected components of a graph given as a table of links.

The links are rewired towards the smallest node of their component in
alternating steps: every node hands its larger neighbours to the smallest node
it knows ("large star"), then its smaller ones ("small star"). The number of
steps grows with the logarithm of the longest chain, each step moves no more
than the links there are, and the loop ends only when every link leads to the
smallest node of its component.

Nodes without larger neighbours, which are most nodes of groups that are linked
with their smallest member, are set aside before and follow their neighbour at
the end, so the steps only move links between groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmart.sources import fs

# Leaves are set aside again while more links than this are left and their number falls.
MANY_LINKS = 1_000_000


def _known(links: DataFrame, *more: F.Column) -> DataFrame:
    """Per node of column ``a`` the smallest node among itself and its ``b`` nodes, and ``more`` about them.

    Written, so that Spark knows the size: few nodes are sent to every task; many are joined by plain
    shuffles, where adaptive execution can split a node with very many links.
    """
    low = F.least("a", F.min("b")).alias("low")
    return fs.written(links.groupBy("a").agg(low, *more), "known")


def _large_star(links: DataFrame, known: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(known, "a").select(F.col("larger").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    joined = links.join(_known(links), "a")
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def _settled(links: DataFrame) -> DataFrame:
    """(node, component) by alternating steps until every node but the smallest has that one as its only neighbour."""
    # A node is between others if it has a smaller neighbour and another one besides; links are distinct.
    between = ((F.min("b") < F.col("a")) & (F.count("*") > 1)).alias("between")
    while True:
        known = _known(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), between)
        if not known.agg(F.bool_or("between")).first()[0]:
            return _of_stars(links)
        links = fs.written(_small_star(fs.written(_large_star(links, known), "links")), "links")


def _of_stars(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _set_leaves_aside(links: DataFrame) -> DataFrame:
    """The links with ``leaf``: true for the one link kept of a node without larger neighbours.

    Such a node stays with its smallest neighbour, with which its others are linked instead.
    """
    inner = links.select(F.col("b").alias("inner")).distinct()
    low = F.min("b").over(Window.partitionBy("a"))
    marked = links.join(inner, F.col("a") == F.col("inner"), "left").select("a", "b", F.col("inner").isNull().alias("outer"), low.alias("low"))
    moved = F.col("outer") & (F.col("b") != F.col("low"))
    return marked.select(F.when(moved, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(moved, F.col("low")).otherwise(F.col("b")).alias("b"), (F.col("outer") & ~moved).alias("leaf"))


def _components(links: DataFrame) -> DataFrame:
    parted = fs.written(_set_leaves_aside(links), "leaves")
    leaves = parted.where("leaf").select("a", "b")
    core = fs.written(parted.where("not leaf").select("a", "b").distinct(), "links")
    left = core.count()
    if not left:
        return _of_stars(leaves)
    again = left > MANY_LINKS and left < 0.75 * links.count()
    found = fs.written(_components(core) if again else _settled(core), "components")
    joined = leaves.join(found, F.col("b") == F.col("node"), "left")
    alone = joined.where("node is null").select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.union(joined.select(F.col("a").alias("node"), F.coalesce("component", "b").alias("component"))).union(alone)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every node that has a link to another node, with the smallest node it can reach.

    Returns columns ``node`` and ``component``. Links with a null end and links
    of a node to itself say nothing and are left out; so are their nodes when
    they have no other link. Repeated links and either direction are fine.
    """
    fs.work_root(links.sparkSession)  # sees to a checkpoint folder
    a, b = F.col(left), F.col(right)
    # Written, not checkpointed: a checkpoint keeps the size that Spark guessed for its plan, and
    # the guesses multiply with each step until planning takes longer than the work.
    links = fs.written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    return _components(links)
