import os

from pyspark.sql import functions as F

from newsmart.sources.store import TableStore


def test_snapshots_append_replace_and_compact(spark, scratch):
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    assert not store.exists("t")
    assert store.read("t", "k long").count() == 0
    for i in range(5):
        store.append("t", spark.range(i * 10, i * 10 + 10).withColumnRenamed("id", "k"))
    assert store.read("t").count() == 50
    before = store.snapshot_path("t")
    store.compact("t", rows_per_file=20, sort_by=["k"])
    after = store.snapshot_path("t")
    assert after != before
    assert sorted(r[0] for r in store.read("t").collect()) == list(range(50))
    files = [f for f in os.listdir(after.replace("file://", "")) if f.endswith(".parquet")]
    assert len(files) >= 3
    # A replacement that reads the current snapshot never touches its folder.
    store.replace("t", store.read("t").where(F.col("k") < 5))
    assert store.read("t").count() == 5
    assert os.path.isdir(after.replace("file://", ""))


def test_failed_replace_keeps_previous_snapshot(spark, scratch):
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    store.replace("t", spark.range(3))
    bad = spark.range(3).selectExpr("raise_error('boom') AS id")
    try:
        store.replace("t", bad)
    except Exception:
        pass
    assert store.read("t").count() == 3
