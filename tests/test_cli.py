import os

from newsmart.__main__ import main
from newsmart.plans import load
from newsmart.sources.store import TableStore


def test_report_command_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    code = main(["report", "category_stat", "--tables", os.path.join(data_dir, "sf0.001"), "--out", "file://" + out])
    assert code == 0
    assert spark.read.parquet("file://" + out).count() > 0


def test_unknown_report_is_refused(spark, data_dir):
    assert main(["report", "no_such_report", "--tables", os.path.join(data_dir, "sf0.001")]) == 2


def test_steps_run_one_by_one_on_one_store(spark, scratch, capsys):
    """A made-up feed item: quarantined until a person gives its tag a category."""
    store, landing, chosen = (os.path.join(scratch, name) for name in ("store", "landing", "chosen.csv"))
    os.makedirs(landing)
    with open(os.path.join(landing, "1_news"), "w") as f:
        f.write('{"Categories":["Ski"],"Title":"t","Url":"https://a.example/1","PublishedDateTime":"2024-01-05T10:00:00Z"}\n')
    with open(chosen, "w") as f:
        f.write("tag,category\nski,sport\n")
    tables = TableStore(spark, store)
    load.start_store(tables, {})
    run = lambda *args: main([*args, "--store", store])
    assert run("prepare", "--landing", landing) == 0
    assert (tables.read("news").count(), tables.read("uncategorized_news").count()) == (0, 1)
    assert run("retry") == 0 and tables.read("news").count() == 0
    assert run("assign", "--assignments", chosen) == 0
    assert run("retry") == 0
    assert [r.canonical_category for r in tables.read("news").collect()] == ["sport"]
    assert run("prepare", "--landing", landing) == 0 and tables.read("news").count() == 1
    assert run("marts", "--as-of", "2024-01-06T00:30:00Z") == 0
    assert tables.read("category_stat").first()["news_total_last_day"] == 1
    assert "news_added: 1" in capsys.readouterr().out
