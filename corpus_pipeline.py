"""Clean a document corpus and turn it into token ids.

Each stage keeps what the next one works on; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmart.llm import bpe, contamination, language, line_dedup, near_duplicates
from newsmart.llm.columns import set_aside
from newsmart.sources import fs


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without texts that have no letters or fit none of the languages in ``lang``."""
    return language.drop_unknown_languages(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the lines that ten or more documents share; ``n_chars`` follows the text."""

    def shorten(rows: DataFrame) -> DataFrame:
        kept = line_dedup.drop_repeated_lines(rows)
        return kept.withColumn("n_chars", F.length("text").cast(rows.schema["n_chars"].dataType)) if "n_chars" in rows.columns else kept

    return set_aside(docs, ["doc_id", "text", "n_chars"], shorten)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents of which passages of the benchmark make up a twentieth or more."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids, with their other columns in place of the text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


STAGES = [
    ("language", known_languages),
    ("lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", uncontaminated),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fs.fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = fs.join(folder, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
