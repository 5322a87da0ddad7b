"""Shuffle documents into shards in two passes.

The first pass draws a random number for every document and writes it down
beside the document, so that a lost task can be repeated without another
outcome. The second scatters the documents of each shard by that number into
buckets that fit in memory, shuffles each bucket (``shuffle`` is a Fisher-Yates
shuffle) and puts the buckets of a shard one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmart.sources import fs

SHARDS = 24
# Text bytes of a bucket, on average; a task holds one or a few.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash of key and shard, so a further shard takes rows from the others and moves none between them."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("h"), s.alias("s")))
    return F.array_max(drawn)["s"]


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard``, ``slot`` (its place there, from 0 without gaps) and ``grown_shard`` (the shard if there were one more).

    ``doc_id`` and the number of shards decide on the shard. Rows that share a
    ``doc_id``, and those without one, share a shard but not a bucket, however
    many they are. A null text has no bytes. Columns of these names are
    replaced. ``write_shards`` writes the result.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot", "grown_shard")]
    folder = fs.fresh_dir(spark, "shards")
    docs.select(
        F.struct(*kept).alias("doc"), shard_of(F.col("doc_id"), shards, seed).alias("shard"), shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("bytes"), F.rand(seed).alias("draw"),
    ).write.parquet(folder)
    drawn = spark.read.parquet(folder)
    # One row per shard.
    size = {r["shard"]: r["bytes"] for r in drawn.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    buckets = [max(1, -(-size.get(s, 0) // bucket_bytes)) for s in range(shards)]
    bucket = F.floor(F.col("draw") * F.get(F.array(*map(F.lit, buckets)), F.col("shard"))).cast("int")
    placed = drawn.withColumn("bucket", bucket)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    full = placed.repartition(sum(buckets), "shard", "bucket").groupBy("shard", "bucket").agg(F.collect_list(F.struct("doc", "grown_shard")).alias("rows"))
    rows = full.join(offsets, ["shard", "bucket"]).select("shard", "offset", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "r"))
    return rows.select("r.doc.*", "shard", (F.col("offset") + F.col("at")).alias("slot"), F.col("r.grown_shard").alias("grown_shard"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a folder of its own, every file in the order of its slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
