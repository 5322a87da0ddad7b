import json
import os

from pyspark.sql import functions as F


def _write(folder, name, lines, end="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + end)


def test_stream_loads_portions_in_order_when_files_arrive_out_of_order(spark, scratch):
    import time

    import golden

    from newsmart.plans import load
    from newsmart.sources.store import TableStore
    from newsmart.streaming import ingest

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up story served by two portions with different tags; portion 1 lands first.
    newer = json.dumps({"Categories": ["Business"], "Title": "Cup final", "Url": "https://a.example/1", "PublishedDateTime": "2024-01-03T10:00:00Z"})
    older = json.dumps({"Categories": ["Football"], "Title": "Cup final", "Url": "https://a.example/1", "PublishedDateTime": "2024-01-01T10:00:00Z"})
    _write(folder, "1_news", [newer])
    time.sleep(1.1)
    _write(folder, "0_news", [older])
    os.utime(os.path.join(folder, "1_news"), (time.time() - 100, time.time() - 100))
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    load.start_store(store, {"category_mapping": golden.mapping_df(spark)})
    query = ingest.start_landing_load(spark, "file://" + folder, store, "file://" + os.path.join(scratch, "cp"), max_files_per_trigger=1)
    query.awaitTermination()
    rows = store.read("news").collect()
    assert [(r["title"], r["canonical_category"]) for r in rows] == [("Cup final", "sport")]
    assert sorted(r["portion"] for r in store.read("portion_log").collect()) == [0, 1]
