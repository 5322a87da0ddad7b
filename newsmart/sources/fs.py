"""Small file-system helpers over Hadoop's FileSystem API.

They go through the session's Hadoop configuration, so the same code works on
a local disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it is missing."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in a folder (no hidden or marker files)."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    _fs(spark, path).delete(_path(spark, path), True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a marker or a note), failing if it already exists."""
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh private folder, which is then registered as
    its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="newsmart-")
    sc.setCheckpointDir(configured)
    return str(sc._jsc.sc().getCheckpointDir().get())


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the work root and read from there, column by column as needed."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    root = os.path.dirname(work_root(spark).rstrip("/"))
    return join(root, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
