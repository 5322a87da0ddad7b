"""Command line: ``python -m newsmart <command> ...``.

``collect``, ``prepare``, ``retry`` and ``marts`` are the four daily steps on a
lasting table store and landing folder; ``daily`` runs all four. ``assign``
gives pending tags the categories that a person chose, after which ``retry``
releases quarantined items. ``report`` runs one catalog report over a folder of tables and either
shows it or writes it as Parquet. Submit through ``spark-submit`` on a
cluster; the session settings come from there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from newsmart import catalog, schemas
from newsmart.operators import dictionary
from newsmart.plans import collect, daily, load, refresh
from newsmart.session import build_session
from newsmart.sources.store import TableStore


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsmart")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("daily", help="collect feeds, load portions, retry the quarantine, rebuild the marts")
    run.add_argument("--store", required=True, help="folder of the base tables and marts")
    run.add_argument("--landing", required=True, help="landing folder of raw portions")
    run.add_argument("--raw", required=True, help="Parquet folder of the raw layer")
    run.add_argument("--feeds", required=True, help="Parquet folder of the feed list (column feed_url)")
    run.add_argument("--as-of", default=None, help="run instant, ISO-8601 (default: now)")
    run.add_argument("--compact-over", type=int, default=None, help="compact news once it holds more files than this")

    collect_run = sub.add_parser("collect", help="download the feeds and land their items as the next portion")
    prepare = sub.add_parser("prepare", help="load landed portions that are not loaded yet")
    retry = sub.add_parser("retry", help="try quarantined items against the current dictionary")
    build = sub.add_parser("marts", help="rebuild the marts from news")
    assign = sub.add_parser("assign", help="apply tag assignments to the dictionary")
    for step in (collect_run, prepare, retry, build, assign):
        step.add_argument("--store", required=True, help="folder of the base tables and marts")
    for step in (collect_run, prepare):
        step.add_argument("--landing", required=True, help="landing folder of raw portions")
    collect_run.add_argument("--feeds", required=True, help="Parquet folder of the feed list (column feed_url)")
    build.add_argument("--as-of", default=None, help="run instant, ISO-8601 (default: now)")
    assign.add_argument("--assignments", required=True, help="CSV file with the columns tag and category")

    report = sub.add_parser("report", help="run one catalog report over a folder of tables")
    report.add_argument("name", help="report name, for example category_stat")
    report.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
    report.add_argument("--out", default=None, help="write the result here as Parquet instead of showing it")
    return parser


def run_step(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """Run one step on its own; returns what it did as counts."""
    store = TableStore(spark, args.store)
    if args.command == "collect":
        run = collect.collect_feeds(spark, spark.read.parquet(args.feeds), args.landing, store)
        return {"portion": run.portion, "items": run.items, "failed_fetches": run.failed_fetches}
    if args.command == "prepare":
        return load.prepare_landed(store, args.landing).counts
    if args.command == "retry":
        return load.recategorize(store).counts
    if args.command == "assign":
        chosen = spark.read.csv(args.assignments, header=True)
        mapping = dictionary.fill_pending(store.read("category_mapping", schemas.CATEGORY_MAPPING), chosen)
        store.replace("category_mapping", schemas.conform(mapping, schemas.CATEGORY_MAPPING))
        return {"assignments": chosen.count()}
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).isoformat()
    published, files = refresh.refresh_marts_incremental(store, as_of)
    return {"news_files_aggregated": files} | {name: df.count() for name, df in published.items()}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command in ("collect", "prepare", "retry", "marts", "assign"):
        for name, value in run_step(spark, args).items():
            print(f"{name}: {value}")
        return 0
    if args.command == "daily":
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc).isoformat()
        summary = daily.daily_refresh(
            spark,
            TableStore(spark, args.store),
            args.landing,
            spark.read.parquet(args.raw),
            as_of,
            feed_list=spark.read.parquet(args.feeds),
            compact_over_files=args.compact_over,
        )
        summary.show(100, truncate=False)
        return 0
    job = getattr(catalog, args.name, None)
    if job is None or args.name.startswith("_") or not callable(job):
        print(f"unknown report {args.name}", file=sys.stderr)
        return 2
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
