"""Loading raw portions into ``news`` and retrying the quarantine.

``prepare_news`` reads every portion that the load record does not mark as
loaded, validates and categorises its items, appends matched items to
``news`` and unmatched ones to ``uncategorized_news`` (first copy of a key
wins, keys already present are never added again), registers the tags of
wholly unmatched items as pending dictionary rows, and only then records the
portions as loaded. Every step is idempotent, so rerunning a load that
stopped midway converges to the result of one uninterrupted run.

``recategorize`` retries the quarantine against the current dictionary: rows
that now match move to ``news`` and are removed from the quarantine, which is
written as a new snapshot.

The staged batch is written once, so the several outputs of a run never
recompute it and never see the tables they have just appended to.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.functions import UNKNOWN_CATEGORY, tags_to_json
from newsmart.operators import categorize as cat
from newsmart.operators import dictionary
from newsmart.sources import archives, fs, landing
from newsmart.sources.store import TableStore

BASE_TABLES = ["news", "uncategorized_news", "category_mapping", "portion_log"]

LOAD_METRICS = [
    "portions_read",
    "rows_read",
    "rows_rejected",
    "rows_matched",
    "rows_unmatched",
    "news_added",
    "quarantine_added",
    "tags_registered",
]


@dataclass
class LoadRun:
    """What one load did, as counts; the project's run log as data."""

    counts: dict[str, int] = field(default_factory=dict)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(m, int(self.counts.get(m, 0))) for m in LOAD_METRICS]
        return spark.createDataFrame(rows, schemas.LOAD_COUNTS)


def unread_portions(raw: DataFrame, portion_log: DataFrame) -> DataFrame:
    """Raw rows whose portion has no load time in the record (absent counts as unread)."""
    loaded = portion_log.where(F.col("loaded_at").isNotNull()).select(F.col("portion").cast("int").alias("portion"))
    return raw.join(loaded, "portion", "left_anti")


def read_state(store: TableStore) -> dict[str, DataFrame]:
    return {
        "news": store.read("news", schemas.NEWS),
        "uncategorized_news": store.read("uncategorized_news", schemas.UNCATEGORIZED_NEWS),
        "category_mapping": store.read("category_mapping", schemas.CATEGORY_MAPPING),
        "portion_log": store.read("portion_log", schemas.PORTION_LOG),
    }


def stage_unread(store: TableStore, raw: DataFrame) -> DataFrame:
    """Unread raw rows, validated and categorised, written once for reuse."""
    fs.work_root(store.spark)
    state = read_state(store)
    unread = unread_portions(raw, state["portion_log"])
    return fs.written(cat.stage_items(unread, state["category_mapping"]), "staged")


def _append_counted(store: TableStore, name: str, rows: DataFrame, label: str) -> int:
    obs = Observation(label)
    store.append(name, rows.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


def append_news(store: TableStore, staged: DataFrame) -> int:
    """Append the first copy of every matched key not yet in ``news``."""
    news = store.read("news", schemas.NEWS)
    new_rows = cat.insert_if_absent(fs.written(cat.news_candidates(staged), "candidates"), news)
    return _append_counted(store, "news", schemas.conform(new_rows, schemas.NEWS), "news_added")


def append_quarantine(store: TableStore, staged: DataFrame) -> int:
    """Append the first copy of every unmatched key not yet in the quarantine."""
    quarantine = store.read("uncategorized_news", schemas.UNCATEGORIZED_NEWS)
    new_rows = cat.insert_if_absent(fs.written(cat.quarantine_candidates(staged), "candidates"), quarantine)
    return _append_counted(store, "uncategorized_news", schemas.conform(new_rows, schemas.UNCATEGORIZED_NEWS), "quarantine_added")


def register_tags(store: TableStore, unmatched: DataFrame, tags_col: str) -> int:
    """Append pending dictionary rows for unknown tags of unmatched items."""
    mapping = store.read("category_mapping", schemas.CATEGORY_MAPPING)
    rows = dictionary.new_keys_only(dictionary.unknown_tags(unmatched, mapping, tags_col), mapping)
    return _append_counted(store, "category_mapping", schemas.conform(rows, schemas.CATEGORY_MAPPING), "tags_registered")


def mark_loaded(store: TableStore, portions: DataFrame, now: dt.datetime) -> None:
    """Record the given portions as loaded at ``now`` (a new snapshot of the record)."""
    log = store.read("portion_log", schemas.PORTION_LOG)
    read = portions.select(F.col("portion").cast("long").alias("portion")).distinct().withColumn("_read", F.lit(True))
    stamp = F.lit(now).cast("timestamp")
    merged = log.join(read, "portion", "full").select(
        "portion",
        F.coalesce(F.col("file_name"), F.concat(F.col("portion").cast("string"), F.lit("_news"))).alias("file_name"),
        F.coalesce(F.col("landed_at"), stamp).alias("landed_at"),
        F.when(F.col("_read") & F.col("loaded_at").isNull(), stamp).otherwise(F.col("loaded_at")).alias("loaded_at"),
    )
    store.replace("portion_log", schemas.conform(merged, schemas.PORTION_LOG))


def load_batch(store: TableStore, raw: DataFrame, now: dt.datetime | None = None) -> LoadRun:
    """Load a batch of raw items (portion plus the four raw fields) into the base tables.

    Steps run in a fixed order, each idempotent: news first, then the
    quarantine, then pending tags, and the load record last.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    fs.work_root(store.spark)
    mapping = store.read("category_mapping", schemas.CATEGORY_MAPPING)
    staged = fs.written(cat.stage_items(raw, mapping), "staged")
    return _load_staged(store, staged, now)


def prepare_news(store: TableStore, raw: DataFrame, now: dt.datetime | None = None) -> LoadRun:
    """Load the portions of ``raw`` that the store's load record does not mark as loaded."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return _load_staged(store, stage_unread(store, raw), now)


def unread_landed(store: TableStore, landing_dir: str) -> DataFrame:
    """Raw items of the landed portions that the load record does not mark as loaded.

    Portions are fetch runs: their numbers are a short list, read on the Spark
    driver to choose the files.
    """
    log = store.read("portion_log", schemas.PORTION_LOG).where(F.col("loaded_at").isNotNull())
    unread = set(landing.portion_files(store.spark, landing_dir).values()) - {r["portion"] for r in log.select("portion").collect()}
    return schemas.conform(landing.scan_portions(landing.read_lines(store.spark, landing_dir, portions=sorted(unread))), schemas.RAW_NEWS)


def prepare_landed(store: TableStore, landing_dir: str) -> LoadRun:
    """Load every landed portion that is not loaded yet."""
    return prepare_news(store, unread_landed(store, landing_dir))


def _load_staged(store: TableStore, staged: DataFrame, now: dt.datetime) -> LoadRun:
    unmatched = staged.where(F.col("canonical_category") == UNKNOWN_CATEGORY)
    summary = staged.agg(
        F.countDistinct("portion").alias("portions_read"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
        F.count_if(F.col("reason").isNull() & (F.col("canonical_category") != UNKNOWN_CATEGORY)).alias("rows_matched"),
        F.count_if(F.col("reason").isNull() & (F.col("canonical_category") == UNKNOWN_CATEGORY)).alias("rows_unmatched"),
    ).first()
    run = LoadRun(dict(summary.asDict()))
    # What a stopped run has already recorded of these portions is not recorded again.
    rejects = schemas.conform(staged.where(F.col("reason").isNotNull()), schemas.REJECTS)
    recorded = store.read("rejects", schemas.REJECTS).join(staged.select("portion").distinct(), "portion", "left_semi")
    store.append("rejects", rejects.exceptAll(recorded))
    run.counts["news_added"] = append_news(store, staged)
    run.counts["quarantine_added"] = append_quarantine(store, staged)
    run.counts["tags_registered"] = register_tags(store, unmatched, "Categories")
    mark_loaded(store, staged.select("portion"), now)
    return run


def recategorize(store: TableStore) -> LoadRun:
    """Retry the quarantine with the current dictionary.

    Matched rows are appended to ``news`` (unless their key is already there)
    and then removed from the quarantine; unmatched rows stay and their
    unknown tags are registered as pending. Rows with a null time or
    unreadable tags are skipped and stay.
    """
    fs.work_root(store.spark)
    state = read_state(store)
    decoded = cat.quarantine_decode(state["uncategorized_news"])
    retried = cat.categorize(decoded, state["category_mapping"], tags_col="tags").checkpoint(eager=True)
    matched = retried.where(F.col("canonical_category") != UNKNOWN_CATEGORY)
    candidates = cat.first_per_key(
        matched.select(
            "news_hash",
            F.lit(0).alias("portion"),
            "title",
            "url",
            "published_datetime",
            tags_to_json("tags").alias("tags_json"),
            "canonical_category",
        ),
        ["title", "url", "published_datetime", "canonical_category"],
    )
    run = LoadRun({"rows_read": retried.count()})
    new_rows = cat.insert_if_absent(candidates, state["news"])
    run.counts["news_added"] = _append_counted(store, "news", schemas.conform(new_rows, schemas.NEWS), "news_added")
    purged = cat.quarantine_purge(state["uncategorized_news"], matched.select("news_hash"))
    store.replace("uncategorized_news", purged)
    unmatched = retried.where(F.col("canonical_category") == UNKNOWN_CATEGORY)
    run.counts["tags_registered"] = register_tags(store, unmatched, "tags")
    return run


def start_store(store: TableStore, tables: dict[str, DataFrame]) -> TableStore:
    """Give a store its initial tables (missing base tables start empty)."""
    empty = {
        "news": schemas.NEWS,
        "uncategorized_news": schemas.UNCATEGORIZED_NEWS,
        "category_mapping": schemas.CATEGORY_MAPPING,
        "portion_log": schemas.PORTION_LOG,
    }
    for name, schema in empty.items():
        df = tables.get(name)
        if df is None:
            df = store.spark.createDataFrame([], schema)
        store.replace(name, schemas.conform(df, schema))
    return store


def initial_load(store: TableStore, raw: DataFrame, mapping: DataFrame, now: dt.datetime | None = None) -> LoadRun:
    """First full load: empty fact table, quarantine and record; every portion is read."""
    start_store(store, {"category_mapping": mapping})
    return prepare_news(store, raw, now)


def load_archives(store: TableStore, folder: str, mapping: DataFrame, now: dt.datetime | None = None) -> LoadRun:
    """First full load from publishers' archives, which lie in ``folder`` by dialect; all their entries are one portion.

    What can't be read is listed in the table ``unreadable_entries``.
    """
    raw = None
    for dialect in archives.ENDS:
        if fs.data_files(store.spark, fs.join(folder, dialect)):
            items, unreadable = archives.archive_items(store.spark, fs.join(folder, dialect), dialect)
            store.append("unreadable_entries", unreadable.withColumn("dialect", F.lit(dialect)))
            rows = schemas.conform(items.withColumn("portion", F.lit(0)), schemas.RAW_NEWS)
            raw = rows if raw is None else raw.unionByName(rows)
    return initial_load(store, store.spark.createDataFrame([], schemas.RAW_NEWS) if raw is None else raw, mapping, now)
