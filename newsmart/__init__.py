"""newsmart: a Spark-native news-feed ETL.

Feeds are fetched into a raw landing layer of numbered portions, loaded
incrementally into a deduplicated, categorised fact table (``news``) or a
quarantine (``uncategorized_news``), and summarised into data marts of
publication volume by category, day, weekday and source.

Every step is a DataFrame (or Structured Streaming) transformation; the caller
owns the SparkSession, the paths and the run parameters.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "catalog"]
