"""Spark session defaults and the shared work folder of a session."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on.  UTC keeps capture times exact; adaptive
#: execution coalesces small shuffles, splits skewed join partitions and turns
#: joins against small runtime results into broadcasts within the size limit.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Pages and texts are small when compressed but take long to parse, so small partitions stay apart.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes for itself.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage.  A local session that names none gets a
    fresh local folder; on a cluster that is an error, since the executors would
    not see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def dataset_dir(spark: SparkSession, root: str, name: str) -> str:
    """A folder under the work folder for outputs derived from the tables at ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/shelfwatch/{tag}/{name}"
