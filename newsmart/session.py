"""Session settings the jobs are tuned for.

Jobs never create a session themselves; ``build_session`` is a convenience for
command-line runs and tests. On a cluster, pass the same settings through
``spark-submit --conf`` and size ``spark.sql.shuffle.partitions`` to the data.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_ARCHIVE = "newsmart-package.zip"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files of a job once its checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "newsmart", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Hand this package to the session's Python workers, once per session.

    Functions that run in Python workers import the package there. Spark
    copies the archive from the machine that runs the Spark driver to every
    executor, so nothing has to be installed on the cluster.
    """
    context = spark.sparkContext
    if _ARCHIVE in context._python_includes:
        return
    package = Path(__file__).parent
    path = Path(tempfile.mkdtemp(prefix="newsmart-code-")) / _ARCHIVE
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    context.addPyFile(str(path))
