"""The corpus operators applied to a folder of tables.

Each function takes a SparkSession and a folder with one Parquet table per
name (``documents``, ``benchmark``, ``labels``) and returns one row per
document with the operator's findings, digests standing in for long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmart.llm import bpe, contamination, language, licenses, line_dedup, phrases, pieces, sharding, toxicity
from newsmart.llm import personal_data as pii


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of each document and the text they decode to; the tokenizer lies in the folder TOKENIZER_DIR by default."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(_read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file).drop("text")
    return bpe.decode(encoded, tokenizer_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it stands."""
    found = pii.find_personal_data(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in [*base, "iban"]]
    scores = F.transform("found", lambda s: s["score"])
    return found.select("doc_id", *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed("found").alias("spans"), scores.alias("scores"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents share."""
    kept = line_dedup.drop_repeated_lines(_read(spark, tables_dir, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards that the document's id decides on."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shard(docs, shards=24).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), "grown_shard",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in each document."""
    found = licenses.scan_licenses(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def _held_out() -> Column:
    """A quarter of the documents, by the checksum of their id, that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that are not held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    learned = docs.where(~_held_out())
    labels = _read(spark, tables_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    # Labels grow with the documents, so both are sorted and merged at every size; those that fit the curve are few.
    counted = learned.where(~third).join(labels.hint("merge"), "doc_id")
    fits = learned.join(F.broadcast(labels.where(third & ~_held_out()).limit(toxicity.CALIBRATION_DOCUMENTS)), "doc_id")
    model = toxicity.train(counted, fits)
    found = toxicity.score(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = language.train(docs.where(~_held_out()))
    found = language.identify(docs.select("doc_id", _held_out().alias("held_out"), "text"), models)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(_read(spark, tables_dir, "documents"), max_words=5, min_count=100, top=2000)


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of each document, their places in it and the text they decode to; the model lies in the folder TOKENIZER_DIR by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(_read(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
    digests = encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("token_spans", 256).alias("spans_sha256"), "token_ids")
    return pieces.decode(digests, model_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "spans_sha256")
