"""Graph analyses over tags and stories, as iterative DataFrame jobs.

* ``tag_pair_counts``: the tag co-occurrence graph of raw items.
* ``tag_category_propagation``: spread dictionary categories over that graph
  to suggest categories for unmapped tags.
* ``story_clusters``: connected components of news rows linked by equal URL
  or equal (normalised title, day).

Iterations keep all state in DataFrames; every round is checkpointed to the
session's checkpoint folder so lineage stays short and a lost executor only
costs the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmart.functions import UNKNOWN_CATEGORY, normalize_tag, utc_date
from newsmart.operators.dictionary import mapping_active
from newsmart.operators.components import connected_components
from newsmart.operators.filters import possible_matches
from newsmart.sources import fs


def item_tag_sets(raw: DataFrame) -> DataFrame:
    """Each item (distinct title and URL) with the sorted set of its lower-cased tags.

    ``collect_set`` de-duplicates on every task before the shuffle, so a story
    re-served many times ships one small set per task.
    """
    tags = (
        raw.where(F.col("Title").isNotNull() & F.col("Url").isNotNull())
        .select("Title", "Url", F.explode("Categories").alias("tag"))
        .where(F.col("tag").isNotNull())
    )
    return tags.groupBy("Title", "Url").agg(F.array_sort(F.collect_set(normalize_tag("tag"))).alias("tags"))


def tag_pair_counts(raw: DataFrame, min_items: int = 2) -> DataFrame:
    """Unordered tag pairs (tag_a < tag_b) with the number of items carrying both.

    Pairs are formed inside one item's tag set (a handful of tags), then
    counted with partial aggregation.
    """
    sets = item_tag_sets(raw)
    firsts = sets.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = firsts.select(
        "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags") - F.col("i") - 1)).alias("tag_b")
    )
    counted = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("items"))
    return counted.where(F.col("items") >= min_items)


def tag_category_propagation(pairs: DataFrame, mapping: DataFrame, max_rounds: int = 30) -> DataFrame:
    """Suggested categories for unmapped tags, by label propagation over tag pairs.

    Seeds are active dictionary tags (not the sentinel) and keep their
    category. Each round every other tag takes the category with the largest
    summed edge weight over its labelled neighbours (ties to the smaller
    category), all at once from the previous round's labels. Stops when a
    round changes nothing or after ``max_rounds``.
    """
    fs.work_root(pairs.sparkSession)
    edges = pairs.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("nbr"), F.col("items").alias("w")).unionByName(
        pairs.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("nbr"), F.col("items").alias("w"))
    ).checkpoint()
    seeds = (
        mapping_active(mapping)
        .where(F.col("canonical_category") != UNKNOWN_CATEGORY)
        .groupBy(F.col("raw_category").alias("tag"))
        .agg(F.min("canonical_category").alias("category"))
        .checkpoint()
    )
    spark = pairs.sparkSession
    learned = spark.createDataFrame([], "tag string, category string, support long")
    for _ in range(max_rounds):
        labels = seeds.unionByName(learned.select("tag", "category"))
        scores = (
            edges.join(labels.withColumnRenamed("tag", "nbr"), "nbr")
            .groupBy("tag", "category")
            .agg(F.sum("w").alias("support"))
        )
        best = scores.groupBy("tag").agg(
            F.min(F.struct((-F.col("support")).alias("neg_support"), F.col("category"))).alias("b")
        ).select("tag", F.col("b.category").alias("category"), (-F.col("b.neg_support")).alias("support"))
        nxt = best.join(seeds.select("tag"), "tag", "left_anti").checkpoint()
        previous = learned.select("tag", F.col("category").alias("old_category"), F.col("support").alias("old_support"))
        changed = (
            nxt.join(previous, "tag", "full_outer")
            .where(
                ~F.col("category").eqNullSafe(F.col("old_category")) | ~F.col("support").eqNullSafe(F.col("old_support"))
            )
            .limit(1)
            .count()
        )
        learned = nxt
        if changed == 0:
            break
    return learned.select("tag", F.col("category").alias("suggested_category"), "support")


def story_title(title: Column | str = "title") -> Column:
    """A title as stories compare it: without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(title, r"(?U)^\s+|\s+$", ""))


def story_clusters(news: DataFrame) -> DataFrame:
    """News rows in clusters of at least two: rows with an equal URL, or an
    equal trimmed, lower-cased title on the same UTC day, transitively.

    Every row is linked with the smallest key of each group it shares, so a
    group costs one link per row however large it is, and the clusters are the
    connected components of these links. ``cluster_id`` is the smallest
    ``news_hash``.
    """
    fs.work_root(news.sparkSession)
    title = story_title()
    day = utc_date("published_datetime")
    by_url = news.select("news_hash", F.struct(F.lit("url").alias("kind"), F.lit(None).cast("date").alias("day"), F.col("url").alias("text")).alias("grp"))
    by_title = news.where("published_datetime is not null").select("news_hash", F.struct(F.lit("title").alias("kind"), day.alias("day"), title.alias("text")).alias("grp"))
    memberships = by_url.unionAll(by_title).where("grp.text is not null")
    # Checkpointed, so that adaptive execution can split a hot URL or title in the joins below.
    shared = memberships.groupBy("grp").agg(F.min("news_hash").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    links = possible_matches(memberships, "grp", shared.select("grp")).join(shared, "grp")
    members = connected_components(links, "news_hash", "first").checkpoint()
    sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size")).checkpoint()
    return members.join(sizes, "component").select(F.col("node").alias("news_hash"), F.col("component").alias("cluster_id"), "cluster_size")
