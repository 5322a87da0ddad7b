"""Category suggestions for quarantined items, learned from loaded news.

A multinomial naive Bayes model over hashed word counts of the title and
the URL (host and path words carry the section, such as ``/sport/``) is
trained with Spark ML on ``news``; the baseline it must beat is the share of
the most frequent category on the hold-out. Training is one distributed aggregation
per class; scoring is a narrow map over the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

# Words are runs of letters or digits in any script.
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
FEATURES = 1 << 18


@dataclass
class SuggestModel:
    model: PipelineModel
    holdout_accuracy: float
    baseline_share: float
    holdout_rows: int


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("url", F.lit(""))))


def is_holdout(key: str = "news_hash"):
    """Rows kept out of training: keys starting with '0' or '1' (about an eighth)."""
    return F.substring(F.col(key), 1, 1).isin("0", "1")


def train(news: DataFrame, smoothing: float = 0.5) -> SuggestModel:
    """Fit on news outside the hold-out and measure accuracy on the hold-out.

    The feature stages are fitted once on the training rows; the featurised
    rows are kept in executor memory for the classifier and the evaluation.
    """
    labelled = _text(news.select("news_hash", "title", "url", "canonical_category")).withColumn("_holdout", is_holdout())
    training = labelled.where(~F.col("_holdout"))
    features = Pipeline(
        stages=[
            StringIndexer(inputCol="canonical_category", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES),
        ]
    ).fit(training)
    featurized = features.transform(labelled).select("label", "features", "_holdout").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classifier = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial").fit(
            featurized.where(~F.col("_holdout"))
        )
        scored = classifier.transform(featurized.where(F.col("_holdout")))
        per_label = scored.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("hits")
        ).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.max("n").alias("largest")).first()
    finally:
        featurized.unpersist()
    n = per_label["n"] or 0
    accuracy = (per_label["hits"] or 0) / n if n else 0.0
    baseline = (per_label["largest"] or 0) / n if n else 0.0
    return SuggestModel(PipelineModel(stages=features.stages + [classifier]), float(accuracy), float(baseline), int(n))


def suggest(model: SuggestModel, quarantine: DataFrame) -> DataFrame:
    """One suggestion per quarantined row, with the model's probability for it."""
    indexer = model.model.stages[0]
    labels = list(indexer.labels)
    scored = model.model.transform(_text(quarantine.select("news_hash", "title", "url")))
    to_label = IndexToString(inputCol="prediction", outputCol="suggested_category", labels=labels)
    return to_label.transform(scored).select(
        "news_hash",
        "suggested_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
