"""Parquet table store for the base tables, marts and load record.

Each table is a folder of numbered snapshots: ``<root>/<table>/snapshot=<n>``.
Readers use the highest snapshot that holds Spark's ``_SUCCESS`` marker, so a
replacement becomes visible only after its write has committed, and a failed
write leaves the previous snapshot in place. Appends add files to the current
snapshot. If the Spark driver dies while an append commits, some of its files may be
visible; loads only add keys that are missing, so a rerun completes it.

A table can start from a Parquet folder that belongs to someone else: its first
snapshot then only names that folder, and new rows go to the snapshot's own files.

One writer per table is assumed (the daily run is one job); readers may run
at any time and always see a committed snapshot.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsmart.sources import fs

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")

# File of a snapshot that names the folder it starts from.
_BASE = "_base"


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return fs.join(self.root, name)

    def _numbers(self, name: str) -> list[int]:
        """Snapshot numbers present in the table folder, committed or not."""
        return sorted(int(m.group(1)) for e in fs.list_names(self.spark, self._table_dir(name)) if (m := _SNAPSHOT.match(e)))

    def _latest_number(self, name: str) -> int | None:
        """The newest committed snapshot, probing from the newest folder down."""
        for n in reversed(self._numbers(name)):
            if fs.exists(self.spark, fs.join(self._table_dir(name), f"snapshot={n}", "_SUCCESS")):
                return n
        return None

    def _next_number(self, name: str) -> int:
        used = self._numbers(name)
        return (used[-1] + 1) if used else 0

    def snapshot_path(self, name: str) -> str | None:
        n = self._latest_number(name)
        return None if n is None else fs.join(self._table_dir(name), f"snapshot={n}")

    def exists(self, name: str) -> bool:
        return self._latest_number(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current snapshot; an empty frame of ``schema`` if the table has none."""
        path = self.snapshot_path(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed snapshot under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        base = fs.read_text(self.spark, fs.join(path, _BASE))
        if base is None:
            return reader.parquet(path)
        given = reader.parquet(base)
        return given.unionByName(reader.parquet(path)) if fs.data_files(self.spark, path) else given

    def adopt(self, name: str, folder: str) -> None:
        """Start a table from the Parquet file or folder given, which is read and never written to."""
        path = fs.join(self._table_dir(name), f"snapshot={self._next_number(name)}")
        fs.mkdirs(self.spark, path)
        fs.write_text(self.spark, fs.join(path, _BASE), folder)
        fs.write_text(self.spark, fs.join(path, "_SUCCESS"), "")

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new snapshot; it becomes current once committed.

        ``df`` may read the table's current snapshot: that folder is never
        written to.
        """
        path = fs.join(self._table_dir(name), f"snapshot={self._next_number(name)}")
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the current snapshot, creating the table if needed."""
        path = self.snapshot_path(name)
        if path is None:
            self.replace(name, df)
            return
        df.write.mode("append").parquet(path)

    def compact(self, name: str, rows_per_file: int = 2_000_000, sort_by: list[str] | None = None) -> str:
        """Rewrite the current snapshot as a new one with evenly sized files.

        Daily appends leave many small files; compaction merges them with
        Spark's ``rebalance`` (adaptive execution sizes the partitions) and
        caps files at ``rows_per_file`` rows. Sorting by ``sort_by`` inside
        each file (for example by time) keeps Parquet row-group statistics
        tight, so range filters skip more data. The old snapshot stays until
        the new one has committed.
        """
        current = self.read(name)
        laid_out = current.hint("rebalance")
        if sort_by:
            laid_out = laid_out.sortWithinPartitions(*sort_by)
        path = fs.join(self._table_dir(name), f"snapshot={self._next_number(name)}")
        laid_out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
        return path

    def register_views(self, names: list[str]) -> list[str]:
        """Expose the current snapshots of the named tables to ``spark.sql`` as temporary views."""
        registered = []
        for name in names:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
                registered.append(name)
        return registered
