"""SimHash fingerprints of documents and a search for fingerprints that differ in few bits.

Every pair of neighbouring words is a term. Its hash votes on all 64 bits, as
often as the term occurs, and the majority decides, so texts that share most of
their terms get fingerprints that differ in few bits. Votes are counted two to
a 64-bit sum, inside Spark's generated code.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmart.llm.spans import bound

BITS = 64
RADIUS = 3
_PAIR = 0x0000000100000001  # bits 0 and 32


def _terms(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+", -1)
    return bound(words, lambda all_words: F.transform(all_words, lambda word, i: F.xxhash64(word, F.get(all_words, i + 1))))


def fingerprint(docs: DataFrame) -> DataFrame:
    """The other columns of ``docs`` and the ``fingerprint`` (a 64-bit integer) of ``text``.

    Equal texts have equal fingerprints; a null text counts as empty. Repeated
    rows each give their own row. The other columns must be of types that Spark
    can group by. A column named ``fingerprint`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "fingerprint")]
    aside = [f"aside {i}" for i in range(len(others))]
    numbered = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(others, aside)], F.monotonically_increasing_id().alias("row"), "text")
    terms = numbered.select(*aside, "row", F.explode(_terms(F.col("text"))).alias("hash"))
    votes = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_PAIR))).alias(f"votes{i}") for i in range(BITS // 2)]
    counted = terms.groupBy(*aside, "row").agg(F.count("*").alias("n"), *votes)
    bit = lambda count, i: F.when(2 * count > F.col("n"), F.shiftleft(F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint"))
    low = [bit(F.col(f"votes{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i) for i in range(BITS // 2)]
    high = [bit(F.shiftrightunsigned(f"votes{i}", 32), i + 32) for i in range(BITS // 2)]
    every = F.aggregate(F.array(*low, *high), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))
    return counted.select(*aside, every.alias("fingerprint")).toDF(*others, "fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the term counts behind two fingerprints, from 0 to 1: the share of differing bits is the angle."""
    angle = F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / BITS)
    return F.greatest(F.cos(angle), F.lit(0.0))


def _blocks(radius: int) -> list[int]:
    """Masks that cut the fingerprint into twice as many blocks as bits may differ."""
    edges = [round(i * BITS / (2 * radius)) for i in range(2 * radius + 1)]
    return [((1 << b) - (1 << a)) for a, b in zip(edges[:-1], edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every pair of a query ``fingerprint`` and a ``found`` one that differ in at most ``radius`` bits.

    Also says their ``distance`` and in how many ``rows`` the found one stands.
    Of twice ``radius`` blocks at least half are equal in such a pair, so it
    meets in the table of some half of the blocks, where those blocks come
    first; the first such table reports it. Each distinct fingerprint is looked
    up once, however many documents have it. Null fingerprints find nothing.
    """
    tables = [_signed(sum(masks)) for masks in combinations(_blocks(radius), radius)]
    keys = lambda f: F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col(f).bitwiseAND(F.lit(m)).alias("block")) for t, m in enumerate(tables)]))
    counted = lambda rows, name: rows.where("fingerprint is not null").groupBy(F.col("fingerprint").alias(name)).agg(F.count("*").alias("rows"))
    asked = counted(queries, "query").select("query", keys("query").alias("k")).select("query", "k.*")
    known = counted(fingerprints, "found").select("found", "rows", keys("found").alias("k")).select("found", "rows", "k.*")
    differing = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(t)) for t, m in enumerate(tables)])
    near = asked.join(known, ["table", "block"]).where((F.bit_count(differing) <= radius) & (F.col("table") == first))
    return near.select(F.col("query").alias("fingerprint"), "found", F.bit_count(differing).alias("distance"), "rows")


def count_near(docs: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """``docs`` with ``n_near``: how many rows have a ``fingerprint`` that differs in at most ``radius`` bits, the row itself included.

    Only rows for which ``asked`` holds are looked up; the others, and null
    fingerprints, get null. A column ``n_near`` is replaced. ``docs`` is read
    several times, so write it first if it is costly.
    """
    docs = docs.drop("n_near")
    asks = F.coalesce(asked, F.lit(False))
    near = within_radius(docs.where(asks), docs, radius).groupBy("fingerprint").agg(F.sum("rows").alias("n_near"))
    counted = docs.where(asks).join(near, "fingerprint", "left").select(*[F.col(f"`{c}`") for c in docs.columns], "n_near")
    return counted.unionAll(docs.where(~asks).withColumn("n_near", F.lit(None).cast("bigint")))
