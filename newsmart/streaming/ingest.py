"""Streaming ingest from the landing folder.

``start_landing_load`` watches the landing folder with Spark's file source:
every micro-batch numbers the lines of its new files, parses the portion
files, loads them exactly like a batch load (first copy of a key wins, keys
already present are never added again, portions in increasing order) and
records malformed lines. The source's checkpoint guarantees no file is read
twice; a batch that is replayed after a crash only re-adds what is missing,
because every load step is idempotent and the store records which files are
done.

``start_line_validation`` classifies every landing line as it arrives:
accepted, rejected with a reason, malformed, or in a non-portion file, and
keeps malformed and rejected lines in a quarantine folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from newsmart import schemas
from newsmart.operators.categorize import rejection_reason
from newsmart.plans import load
from newsmart.sources import fs, landing
from newsmart.sources.store import TableStore


# Landing files the stream has loaded, one row per fetch run.
LOADED_FILES = StructType([StructField("file_name", StringType())])


def start_landing_load(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load landing-folder portion files into the store as a restartable stream."""
    fs.work_root(spark)
    reader = spark.readStream.option("recursiveFileLookup", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scanned = landing.scan_text(reader.text(landing_dir))

    def load_files(batch: DataFrame, epoch_id: int) -> None:
        lines = landing.number_lines(batch).checkpoint(eager=True)
        bad = landing.malformed_lines(lines, min_portion=0).withColumn("epoch", F.lit(epoch_id).cast("long"))
        store.append("malformed_lines", bad.join(store.read("malformed_lines", bad.schema).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))
        done = {r[0] for r in store.read("loaded_files", LOADED_FILES).collect()}
        scanned = landing.scan_portions(lines, min_portion=0).where(~F.col("file_name").isin(list(done)))
        files = {r[0] for r in scanned.select("file_name").distinct().collect()}
        raw = _raw_items(scanned)
        # Portions load in increasing order even when files arrive out of
        # order: other unloaded files of portions up to the newest that are
        # already in the folder are loaded with this batch and skipped when
        # the stream delivers them.
        # Files are recorded, not portions: a portion can have several files
        # that arrive at different times.
        newest = raw.agg(F.max("portion")).first()[0]
        if newest is not None:
            waiting = {n: p for n, p in landing.portion_files(spark, landing_dir).items() if p <= newest and n not in done | files}
            if waiting:
                earlier = landing.scan_portions(landing.read_lines(spark, landing_dir, portions=sorted(waiting.values())))
                raw = raw.unionByName(_raw_items(earlier.where(F.col("file_name").isin(list(waiting)))))
            load.load_batch(store, raw, dt.datetime.now(dt.timezone.utc))
            store.append("loaded_files", spark.createDataFrame([(n,) for n in sorted(files | waiting.keys())], LOADED_FILES))

    writer = scanned.writeStream.foreachBatch(load_files).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _raw_items(scanned: DataFrame) -> DataFrame:
    return scanned.select(F.col("portion").cast("int").alias("portion"), "Categories", "Title", "Url", "PublishedDateTime")


def classify_line_status(lines: DataFrame) -> DataFrame:
    """Status of each landing line: ignored, malformed, rejected (with reason) or accepted."""
    c = landing.classify_lines(lines)
    reason = rejection_reason(F.col("item.Title"), F.col("item.Url"))
    status = (
        F.when(F.col("portion").isNull(), "ignored")
        .when(~F.col("readable"), "malformed")
        .when(reason.isNotNull(), "rejected")
        .otherwise("accepted")
    )
    return c.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(status == "rejected", reason).alias("reason"),
    )


def start_line_validation(
    lines_stream: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Classify a stream of (file_name, line_no, line) rows.

    Statuses are appended to ``output_dir``; malformed and rejected lines,
    with their text, to ``quarantine_dir``. Both are Parquet folders with one
    subfolder per micro-batch, so a replayed batch rewrites its own subfolder
    and never duplicates rows.
    """

    fs.work_root(lines_stream.sparkSession)

    def write(batch: DataFrame, epoch_id: int) -> None:
        classified = batch.transform(classify_line_status).withColumn("epoch", F.lit(epoch_id).cast("long")).checkpoint(eager=True)
        classified.select("file_name", "line_no", "status", "reason").write.mode("overwrite").parquet(
            f"{output_dir.rstrip('/')}/epoch={epoch_id}"
        )
        classified.where(F.col("status").isin("malformed", "rejected")).select(
            "file_name", "line_no", "status", "reason", "line"
        ).write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/epoch={epoch_id}")

    writer = lines_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
