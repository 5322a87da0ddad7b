from pyspark.sql import functions as F

from newsmart.operators import filters


def test_possible_matches_loses_none_and_drops_most_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("name of it"))
    keys = spark.range(0, 40_000, 100).select(F.col("id").cast("string").alias("key"))
    found = [r[0] for r in filters.possible_matches(rows, "name of it", keys).collect()]
    wanted = {str(i) for i in range(0, 20_000, 100) if i % 7}
    assert wanted <= set(found) and len(found) < len(wanted) + 20


def test_possible_matches_with_a_full_map(spark, monkeypatch):
    monkeypatch.setattr(filters, "MAP_BITS", 64)
    assert filters.possible_matches(spark.range(500), "id", spark.range(500)).count() == 500
    assert filters.possible_matches(spark.range(500), "id", spark.range(0)).count() == 0
