import hashlib

from newsmart import schemas
from newsmart.operators import dictionary


def _md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_seed_prefers_active_then_smallest_category(spark):
    # Made-up (tag, category) pairs that collide once lower-cased.
    pairs = spark.createDataFrame(
        [("Sport", ""), ("sport", "sport"), ("SPORT", "athletics"), ("Space ", "space"), ("space ", "\t"), ("Новости", "news")],
        "raw_category string, canonical_category string",
    )
    got = {r["raw_category_hash"]: (r["raw_category"], r["canonical_category"]) for r in dictionary.mapping_seed(pairs).collect()}
    assert got == {
        _md5("sport"): ("sport", "athletics"),
        _md5("space "): ("space ", "space"),
        _md5("новости"): ("новости", "news"),
    }


def test_audit_reports_the_first_issue(spark):
    rows = [
        (_md5("x"), "y", "sport"),
        (_md5("Travel"), "Travel", "travel"),
        (_md5("misc"), "misc", "_unknown_category_"),
        (_md5("wait"), "wait", " \t"),
        (_md5("ok"), "ok", " "),
    ]
    mapping = spark.createDataFrame(rows, schemas.CATEGORY_MAPPING)
    got = {r["raw_category"]: r["issue"] for r in dictionary.mapping_audit(mapping).collect()}
    assert got == {"y": "hash_mismatch", "Travel": "not_lower_case", "misc": "sentinel", "wait": "pending"}


def test_fill_pending_never_changes_active_rows(spark):
    mapping = spark.createDataFrame(
        [(_md5("a"), "a", ""), (_md5("b"), "b", "sport")], schemas.CATEGORY_MAPPING
    )
    assignments = spark.createDataFrame([("a", "news"), ("b", "culture"), ("c", "science"), ("c", "art")], "tag string, category string")
    got = {r["raw_category"]: r["canonical_category"] for r in dictionary.fill_pending(mapping, assignments).collect()}
    assert got == {"a": "news", "b": "sport", "c": "art"}
