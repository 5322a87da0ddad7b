"""Ready-to-run reports and jobs over a folder of tables.

Each function takes a SparkSession and a folder holding one Parquet file per
table (``<folder>/<table>.parquet``: ``news``, ``raw_news``, ``raw_lines``,
``category_mapping``, ``uncategorized_news``, ``portion_log``, ``feeds``,
``feed_fetches``) and returns a DataFrame. Jobs that change tables work on a
fresh store under the session's checkpoint folder that starts from the given
folder and keeps new rows itself, so the given folder is only ever read.

Reports that need a run instant use the session setting
``newsmart.report.asOf`` (ISO-8601), by default ``REPORT_AS_OF``: the daily
refresh that follows the last publication day of the bundled tables. The
anomaly report's window likewise reads ``newsmart.report.windowStart`` and
``newsmart.report.windowEnd`` (ISO dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmart import functions as fn
from newsmart import schemas
from newsmart.functions import UNKNOWN_CATEGORY
from newsmart.operators import categorize as cat
from newsmart.operators import audits, dictionary, graph, history, marts, sketches, stories, suggest, trends
from newsmart.plans import collect, daily, delta, export, load, refresh
from newsmart.streaming import counts, ingest
from newsmart.sources import feeds, fs, landing
from newsmart.sources.store import TableStore

# Run instant of the daily refresh the reports are evaluated at.
REPORT_AS_OF = "2024-04-01T00:30:00Z"

# Reporting window of the anomaly report: the quarter the bundled tables cover.
ANOMALY_WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def report_as_of(spark: SparkSession) -> str:
    """The run instant reports are evaluated at (session setting or default)."""
    return spark.conf.get("newsmart.report.asOf", REPORT_AS_OF)


def report_window(spark: SparkSession) -> tuple[dt.date, dt.date]:
    """The calendar window of the anomaly report (session settings or default)."""
    start = spark.conf.get("newsmart.report.windowStart", ANOMALY_WINDOW[0].isoformat())
    end = spark.conf.get("newsmart.report.windowEnd", ANOMALY_WINDOW[1].isoformat())
    return dt.date.fromisoformat(start), dt.date.fromisoformat(end)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- marts


def category_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: total, mean per active day, busiest day and previous-day count."""
    return refresh.publish_mart(spark, "category_stat", marts.category_stat(read_table(spark, tables_dir, "news"), report_as_of(spark)))


def days_to_category_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per category and weekday."""
    return refresh.publish_mart(spark, "days_to_category_stat", marts.days_to_category_stat(read_table(spark, tables_dir, "news")))


def category_to_source_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-day and all-time news per source host and category."""
    mart = marts.category_to_source_stat(read_table(spark, tables_dir, "news"), report_as_of(spark))
    return refresh.publish_mart(spark, "category_to_source_stat", mart)


def category_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per category and UTC publication day."""
    return marts.category_daily_count(read_table(spark, tables_dir, "news"))


def category_source_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count per category, day and source host: the shared base of the marts."""
    return marts.category_source_day_counts(read_table(spark, tables_dir, "news"))


def last_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News published on the calendar day before the run date."""
    return marts.last_day_filter(read_table(spark, tables_dir, "news"), report_as_of(spark))


def weekday_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday mart in display order with its position."""
    return marts.weekday_sort(marts.days_to_category_stat(read_table(spark, tables_dir, "news")))


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the source mart."""
    return marts.mart_preview(marts.category_to_source_stat(read_table(spark, tables_dir, "news"), report_as_of(spark)))


# ---------------------------------------------------------------- dictionary and categorisation


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_news")


def _mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_mapping")


def mapping_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A starting dictionary built from the (tag, category) pairs of the given dictionary."""
    return dictionary.mapping_seed(_mapping(spark, tables_dir))


def mapping_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows whose category is not pending."""
    return dictionary.mapping_active(_mapping(spark, tables_dir))


def mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows that cannot take effect as written."""
    return dictionary.mapping_audit(_mapping(spark, tables_dir))


def tag_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw tag with its normalised form and key."""
    return dictionary.tag_normalize(_raw(spark, tables_dir))


def categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw item with the category of its first dictionary tag."""
    return cat.categorize(_raw(spark, tables_dir), _mapping(spark, tables_dir))


def route_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted raw items routed to news or the quarantine."""
    return cat.route_news(cat.stage_items(_raw(spark, tables_dir), _mapping(spark, tables_dir)))


def register_unknown_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending dictionary rows for the tags of wholly unmatched raw items.

    The rows are appended to a copy of the dictionary; existing rows never change.
    """
    store = _work_store(spark, tables_dir, ["category_mapping"], "register-tags")
    mapping = store.read("category_mapping")
    categorized = cat.categorize(_raw(spark, tables_dir), mapping)
    new_rows = dictionary.unknown_tags(categorized.where(F.col("canonical_category") == UNKNOWN_CATEGORY), mapping)
    store.replace("registered_tags", new_rows)
    registered = store.read("registered_tags")
    store.append("category_mapping", dictionary.new_keys_only(registered, mapping))
    return registered


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New news rows from the raw layer: one per key absent from news."""
    fs.work_root(spark)
    candidates = cat.news_candidates(cat.stage_items(_raw(spark, tables_dir), _mapping(spark, tables_dir))).checkpoint()
    new_rows = cat.insert_if_absent(candidates, read_table(spark, tables_dir, "news"))
    return schemas.conform(new_rows, schemas.NEWS)


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw item with its key, acceptance and rejection reason."""
    return cat.validate_rows(_raw(spark, tables_dir))


def raw_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw items without exact repeats within a portion."""
    return cat.raw_distinct(_raw(spark, tables_dir))


def quarantine_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows that can be retried, with their tag lists."""
    return cat.quarantine_decode(read_table(spark, tables_dir, "uncategorized_news"))


def quarantine_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine keys already loaded into news."""
    return cat.quarantine_resolved(read_table(spark, tables_dir, "uncategorized_news"), read_table(spark, tables_dir, "news"))


def quarantine_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine without rows whose key is in news, published as a new snapshot."""
    store = _work_store(spark, tables_dir, ["uncategorized_news"], "purge")
    keys = read_table(spark, tables_dir, "news").select("news_hash")
    store.replace("uncategorized_news", cat.quarantine_purge(store.read("uncategorized_news"), keys))
    return store.read("uncategorized_news")


# ---------------------------------------------------------------- keys, hosts and times


def news_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business key of every raw item with a title and URL."""
    raw = _raw(spark, tables_dir).where(F.col("Title").isNotNull() & F.col("Url").isNotNull())
    return raw.select("portion", "Title", "Url", fn.news_hash("Title", "Url").alias("news_hash"))


def url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source host of every distinct news URL."""
    urls = read_table(spark, tables_dir, "news").select("url").distinct()
    return urls.select("url", fn.url_host("url").alias("source_id"))


def timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw publication-time text with the instant it denotes."""
    texts = _raw(spark, tables_dir).select("PublishedDateTime").where(F.col("PublishedDateTime").isNotNull()).distinct()
    return texts.select("PublishedDateTime", fn.parse_timestamp("PublishedDateTime").alias("published_datetime"))


def timestamp_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication times rendered as UTC ISO text and database text."""
    news = read_table(spark, tables_dir, "news").where(F.col("published_datetime").isNotNull())
    return news.select(
        "news_hash",
        fn.format_iso_utc("published_datetime").alias("iso_text"),
        fn.format_db_text("published_datetime").alias("db_text"),
    )


# ---------------------------------------------------------------- loads


def _work_store(spark: SparkSession, tables_dir: str, names: list[str], label: str) -> TableStore:
    """A fresh store whose named tables start from the given folder; new rows go to the store, the folder stays untouched."""
    store = TableStore(spark, fs.fresh_dir(spark, label))
    for name in names:
        store.adopt(name, f"{tables_dir.rstrip('/')}/{name}.parquet")
    return store


def _loaded_store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    return _work_store(spark, tables_dir, load.BASE_TABLES, label)


def prepare_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load unread raw portions; returns news after the load."""
    store = _loaded_store(spark, tables_dir, "prepare")
    load.prepare_news(store, _raw(spark, tables_dir))
    return store.read("news")


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run statistics of one load of the unread portions."""
    store = _loaded_store(spark, tables_dir, "load-counts")
    return load.prepare_news(store, _raw(spark, tables_dir)).as_frame(spark)


def recategorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry the quarantine against the dictionary; returns the quarantine after the retry."""
    store = _loaded_store(spark, tables_dir, "recategorize")
    load.recategorize(store)
    return store.read("uncategorized_news")


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full load of every raw portion into empty tables; returns news."""
    store = TableStore(spark, fs.fresh_dir(spark, "initial-load"))
    load.initial_load(store, _raw(spark, tables_dir), _mapping(spark, tables_dir))
    return store.read("news")


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows a load would read: those of portions not yet marked loaded."""
    return load.unread_portions(_raw(spark, tables_dir), read_table(spark, tables_dir, "portion_log"))


# ---------------------------------------------------------------- landing folder


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder's newest portion files, one row per line."""
    return read_table(spark, tables_dir, "raw_lines")


def _portion_bounds(lines: DataFrame) -> tuple[int | None, int | None]:
    row = landing.portions_in(lines).agg(F.min("portion"), F.max("portion")).first()
    return row[0], row[1]


def raw_portion_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable lines of landing portions numbered at least the oldest one present.

    Malformed lines are reported in the session store's ``malformed_lines``
    table, with their file and line number.
    """
    lines = _lines(spark, tables_dir)
    low, _ = _portion_bounds(lines)
    low = low if low is not None else 0
    refresh.default_store(spark).replace("malformed_lines", landing.malformed_lines(lines, min_portion=low))
    return landing.scan_portions(lines, min_portion=low)


def raw_portion_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable lines of a chosen list of portions: the oldest and the newest present."""
    lines = _lines(spark, tables_dir)
    low, high = _portion_bounds(lines)
    return landing.scan_portions(lines, portions=[p for p in {low, high} if p is not None])


def raw_portion_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newest raw portion's items again as the next portion number and read it back."""
    raw = _raw(spark, tables_dir)
    newest = raw.agg(F.max("portion")).first()[0]
    batch = raw.where(F.col("portion") == F.lit(newest))
    store = _work_store(spark, tables_dir, ["portion_log"], "landing")
    landing_dir = fs.join(store.root, "landing")
    number = landing.next_portion_number(
        spark, landing_dir, store.read("portion_log"), raw, landing.portions_in(_lines(spark, tables_dir))
    )
    landing.write_portion(spark, batch, landing_dir, number)
    store.append("portion_log", landing.landing_record(spark, number))
    back = landing.scan_portions(landing.read_lines(spark, landing_dir), portions=[number])
    return back.select(F.col("portion").cast("int").alias("portion"), "Categories", "Title", "Url", "PublishedDateTime")


# ---------------------------------------------------------------- feeds


def feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every fetched RSS or Atom document."""
    return feeds.feed_items(read_table(spark, tables_dir, "feed_fetches"))


def feed_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts that yield no feed document, with the reason."""
    return feeds.fetch_errors(read_table(spark, tables_dir, "feed_fetches"))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: attempts, failures, last good fetch and entries per good document."""
    return feeds.feed_health(read_table(spark, tables_dir, "feeds"), read_table(spark, tables_dir, "feed_fetches"))


def collect_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the fetched documents as portion 0 of a new landing folder; returns the landed items."""
    store = TableStore(spark, fs.fresh_dir(spark, "collect"))
    landing_dir = fs.join(store.root, "landing")
    run = collect.land_run(spark, read_table(spark, tables_dir, "feed_fetches"), landing_dir, store, portion=0)
    back = landing.scan_portions(landing.read_lines(spark, landing_dir), portions=[run.portion])
    return back.select(F.col("portion").cast("int").alias("portion"), "Categories", "Title", "Url", "PublishedDateTime")


def collect_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land only the stories that no earlier fetch brought, in a new landing folder; returns each with the fetch that brought it."""
    store = TableStore(spark, fs.fresh_dir(spark, "delta"))
    delta.collect_delta(store, read_table(spark, tables_dir, "feed_fetches"), fs.join(store.root, "landing"))
    return delta.landed_stories(store)


def feed_dialects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the older feed dialects; unreadable documents are listed in the session store's ``unreadable_documents``."""
    fetches = read_table(spark, tables_dir, "legacy_fetches")
    refresh.default_store(spark).replace("unreadable_documents", feeds.unreadable_documents(fetches))
    return feeds.older_items(fetches)


def feed_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download every feed of the feed list once; one row per attempt, failures included."""
    listed = read_table(spark, tables_dir, "feeds")
    return feeds.fetch_feeds(listed, partitions=8, timeout=10.0).select(
        "feed_url", "fetched_at", "http_status", F.length("body").alias("body_chars"), "error"
    )


# ---------------------------------------------------------------- trends

def _news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news")


def category_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per category and UTC hour, with shares."""
    return trends.category_hourly_profile(_news(spark, tables_dir))


def category_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of each day's news."""
    return trends.category_daily_share(_news(spark, tables_dir))


def category_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling volume per category, gaps counted as zero."""
    return trends.category_rolling_7day(_news(spark, tables_dir))


def category_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change of each category's count."""
    return trends.category_day_over_day(_news(spark, tables_dir))


def category_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of categories by volume per day."""
    return trends.category_daily_rank(_news(spark, tables_dir))


def source_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per source host and day, with categories covered."""
    return trends.source_daily_volume(_news(spark, tables_dir))


def top_sources_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five biggest source hosts of each category."""
    return trends.top_sources_per_category(_news(spark, tables_dir))


def source_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source host: first and last publication, active days, volume."""
    return trends.source_activity_span(_news(spark, tables_dir))


def source_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a source published far more or fewer news than usual in the quarter."""
    return trends.source_anomaly_days(_news(spark, tables_dir), *report_window(spark))


def daily_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily news per category from the last four weeks."""
    return trends.daily_volume_forecast(_news(spark, tables_dir), report_as_of(spark))


# ---------------------------------------------------------------- audits


def news_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-table rows whose key is not the hash of title and URL."""
    return audits.news_key_audit(_news(spark, tables_dir), read_table(spark, tables_dir, "uncategorized_news"))


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs stored in news under more than one row."""
    return audits.title_changes(_news(spark, tables_dir))


def refetch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each source re-serves stories across portions."""
    return audits.refetch_duplicates(_raw(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: raw items landing late or before publication."""
    return audits.late_arrival_report(_raw(spark, tables_dir), read_table(spark, tables_dir, "portion_log"))


def pending_tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 unmapped tags that would release most quarantined items."""
    return audits.pending_tag_frequency(read_table(spark, tables_dir, "uncategorized_news"), _mapping(spark, tables_dir))


def tag_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source's raw items the dictionary categorises."""
    return audits.tag_match_coverage(_raw(spark, tables_dir), _mapping(spark, tables_dir))


def quarantine_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine size and state by publication month."""
    return audits.quarantine_backlog(read_table(spark, tables_dir, "uncategorized_news"), _mapping(spark, tables_dir), _news(spark, tables_dir))


# ---------------------------------------------------------------- sketches


def approx_distinct_sources_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct source hosts per category."""
    return sketches.approx_distinct_sources_per_category(_news(spark, tables_dir))


def approx_daily_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per category."""
    return sketches.approx_daily_count_quantiles(_news(spark, tables_dir))


def approx_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags making up at least 1% of all raw tag occurrences."""
    return sketches.approx_top_tags(_raw(spark, tables_dir))


def approx_distinct_titles_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per source host."""
    return sketches.approx_distinct_titles_per_source(_raw(spark, tables_dir))


# ---------------------------------------------------------------- graphs and learning


def tag_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag pairs that occur together on at least two raw items."""
    return graph.tag_pair_counts(_raw(spark, tables_dir))


def tag_category_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested categories for unmapped tags from the tag co-occurrence graph."""
    fs.work_root(spark)
    pairs = graph.tag_pair_counts(_raw(spark, tables_dir)).checkpoint()
    return graph.tag_category_propagation(pairs, _mapping(spark, tables_dir))


def story_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News rows that report one story, grouped transitively."""
    fs.work_root(spark)
    return graph.story_clusters(_news(spark, tables_dir))


def quarantine_category_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned category suggestion for every quarantined item.

    The hold-out accuracy and the majority-class share are written to the
    ``suggest_quality`` table of the session store and logged.
    """
    model = suggest.train(_news(spark, tables_dir))
    quality = spark.createDataFrame(
        [(model.holdout_rows, model.holdout_accuracy, model.baseline_share)],
        "holdout_rows long, holdout_accuracy double, baseline_share double",
    )
    refresh.default_store(spark).replace("suggest_quality", quality)
    spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("newsmart").warn(
        f"quarantine_category_suggest: hold-out accuracy {model.holdout_accuracy:.4f}, majority share {model.baseline_share:.4f}"
    )
    return suggest.suggest(model, read_table(spark, tables_dir, "uncategorized_news"))


# ---------------------------------------------------------------- streams


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder read as a file stream."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if fs.is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)  # streams watch folders, not files


def stream_raw_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landing line, classified as the lines arrive."""
    root = fs.fresh_dir(spark, "line-validation")
    query = ingest.start_line_validation(
        table_stream(spark, tables_dir, "raw_lines"),
        output_dir=fs.join(root, "status"),
        quarantine_dir=fs.join(root, "quarantine"),
        checkpoint_dir=fs.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(fs.join(root, "status")).select("file_name", "line_no", "status", "reason")


def stream_category_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per category and day, kept by a stateful stream over news."""
    store = TableStore(spark, fs.fresh_dir(spark, "stream-day-counts"))
    aggregate = counts.category_day_counts(table_stream(spark, tables_dir, "news"))
    counts.start_publishing(aggregate, store, "category_daily_count", fs.join(store.root, "_checkpoint")).awaitTermination()
    return store.read("category_daily_count")


def stream_source_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source host: latest publication and volume, kept by a stateful stream over news."""
    store = TableStore(spark, fs.fresh_dir(spark, "stream-last-seen"))
    aggregate = counts.source_last_seen(table_stream(spark, tables_dir, "news"))
    counts.start_publishing(aggregate, store, "source_last_seen", fs.join(store.root, "_checkpoint")).awaitTermination()
    return store.read("source_last_seen")


# ---------------------------------------------------------------- composed runs


def refresh_marts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three marts from one scan of news; returns each mart's row count."""
    store = TableStore(spark, fs.fresh_dir(spark, "marts"))
    published = refresh.refresh_marts(_news(spark, tables_dir), report_as_of(spark), store)
    rows = [(name, df.count()) for name, df in published.items()]
    return spark.createDataFrame(rows, "mart string, rows long")


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sequence over copies of the tables; returns what each step did.

    The given fetch log stands for today's download, the raw layer is
    ``raw_news`` plus the landing lines of ``raw_lines``.
    """
    store = _loaded_store(spark, tables_dir, "daily")
    landing_dir = fs.join(store.root, "landing")
    earlier = landing.scan_portions(_lines(spark, tables_dir), min_portion=0).select(
        F.col("portion").cast("int").alias("portion"), "Categories", "Title", "Url", "PublishedDateTime"
    )
    raw_layer = schemas.conform(_raw(spark, tables_dir), schemas.RAW_NEWS).unionByName(schemas.conform(earlier, schemas.RAW_NEWS))
    return daily.daily_refresh(
        spark, store, landing_dir, raw_layer, report_as_of(spark), fetches=read_table(spark, tables_dir, "feed_fetches")
    )


def news_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export news partitioned by day and category, and read the export back."""
    store = TableStore(spark, fs.fresh_dir(spark, "export"))
    export.export_news(_news(spark, tables_dir), store)
    return export.read_export(store)


# ---------------------------------------------------------------- mart building blocks


def category_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time news per category."""
    return marts.category_total(_news(spark, tables_dir))


def category_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean news per active day and category."""
    return marts.category_daily_average(_news(spark, tables_dir))


def category_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per category on the day before the run date."""
    return marts.category_last_day(_news(spark, tables_dir), report_as_of(spark))


def category_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's busiest day."""
    return marts.category_peak_day(_news(spark, tables_dir))


def category_weekday_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per category and weekday."""
    return marts.category_weekday_count(_news(spark, tables_dir))


def source_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time news per source host and category."""
    return marts.source_total(_news(spark, tables_dir))


def source_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per source host and category on the day before the run date."""
    return marts.source_last_day(_news(spark, tables_dir), report_as_of(spark))


def category_metrics_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category mart assembled from four separately computed metrics."""
    return marts.category_stat_by_joins(_news(spark, tables_dir), report_as_of(spark))


def source_metrics_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source mart assembled from last-day and all-time counts."""
    return marts.category_to_source_stat_by_joins(_news(spark, tables_dir), report_as_of(spark))


def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base tables exposed to SQL by name, queried with ``spark.sql``."""
    for name in load.BASE_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in load.BASE_TABLES))


# ---------------------------------------------------------------- coverage


def category_source_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: number of sources, Herfindahl index and the top source's share."""
    return trends.category_source_concentration(_news(spark, tables_dir))


def tag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw portion: tags seen for the first time and how many the dictionary lacks."""
    return dictionary.tag_first_seen(_raw(spark, tables_dir), _mapping(spark, tables_dir))


# ---------------------------------------------------------------- looking back


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's category mart beside last week's; today's three marts are kept as snapshots of their date."""
    as_of = report_as_of(spark)
    day = marts.last_day_of(as_of) + dt.timedelta(days=1)
    built = refresh.refresh_marts(_news(spark, tables_dir), as_of, TableStore(spark, fs.fresh_dir(spark, "marts")))
    store = refresh.default_store(spark)
    for name, mart in built.items():
        store.replace(f"{name}_history/day={day}", mart)
    return history.compare_with_last_week(built["category_stat"], read_table(spark, tables_dir, "category_stat_history"), day)


def source_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source reports stories first, who follows and how much later."""
    return history.source_lead_lag(_news(spark, tables_dir))


def feed_fetch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeouts, durations and last good document size per feed."""
    return history.feed_fetch_latency(read_table(spark, tables_dir, "feed_fetches"), read_table(spark, tables_dir, "fetch_log"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the items of each loaded portion went; missing ones are listed in the session store's ``missing_items``."""
    tables = [read_table(spark, tables_dir, name) for name in ("portion_log", "news", "uncategorized_news")]
    items = fs.written(history.account_for_items(_raw(spark, tables_dir), *tables), "reconciliation")
    refresh.default_store(spark).replace("missing_items", items.where("place = 'missing'").drop("place"))
    return history.load_reconciliation(items)


def recategorize_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News under today's dictionary, written as one new snapshot of the table."""
    store = _work_store(spark, tables_dir, ["news"], "recategorize-news")
    updated = fs.written(history.recategorize_news(store.read("news"), _raw(spark, tables_dir), _mapping(spark, tables_dir)), "recategorized")
    store.replace("news", updated.drop("previous_category"))
    return updated


# ---------------------------------------------------------------- stories


def daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's three most widely reported stories in every category."""
    return stories.daily_digest(_news(spark, tables_dir))


def headline_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every headline that a story has carried, from when to when."""
    return stories.headline_history(_raw(spark, tables_dir), read_table(spark, tables_dir, "portion_log"))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans between two fetches of a feed in which entries may have come and gone unseen."""
    return stories.feed_gaps(read_table(spark, tables_dir, "feed_fetches"))


def section_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched items categorised by their own tags, else by their feed's section."""
    return stories.section_fallback(read_table(spark, tables_dir, "feed_fetches"), read_table(spark, tables_dir, "feed_sections"), _mapping(spark, tables_dir))
