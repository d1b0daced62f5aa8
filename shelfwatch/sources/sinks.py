"""Writers for the job outputs.

* The snapshot table and the outbox are partitioned tables whose partitions a
  rerun replaces (dynamic partition overwrite), so retries never duplicate.
* Change reports are replaced as a whole per layout, so a retailer with no
  changes is left with an empty detail instead of last week's rows.
* The post history is written as a new complete version next to the old ones.
  Writing a version again makes a further attempt in a folder of its own.  An
  attempt counts only once its ``_SUCCESS`` marker exists, so readers see the
  last complete one, never a part.

Writes are preceded by a ``rebalance`` hint on the partition columns: adaptive
execution then splits a partition that holds a large share of the rows over
several tasks and merges small ones, instead of one task per partition value.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch import schemas


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).format(fmt).save(path))


def replace_table(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                  fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` as the whole content of ``path``."""
    writer = (df.hint("rebalance", *partition_cols) if partition_cols else df).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.format(fmt).save(path)


def write_snapshot_table(snapshot: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Store snapshot rows partitioned by retailer and run date; a rerun replaces its partitions.

    ``replaced`` lists partitions (retailer, snapshot_date) that are replaced even when
    no row of theirs is left.  Each gets one row without a sku, which readers skip.
    """
    rows = snapshot.select(*schemas.SNAPSHOT_COLUMNS)
    if replaced is not None:
        rows = rows.unionByName(replaced.select("retailer", "snapshot_date"), allowMissingColumns=True)
    replace_partitions(rows, path, ["retailer", "snapshot_date"])


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot rows; all have a sku."""
    return spark.read.schema(schemas.SNAPSHOT).parquet(path).where("sku is not null").select(*schemas.SNAPSHOT_COLUMNS)


def sink_change_report(changes: DataFrame, pivot: DataFrame, summary: DataFrame, path: str,
                       text_export: bool = True) -> None:
    """Replace a report: detail log, keyword pivot and change summary, each partitioned
    by retailer, plus CSV exports of detail and pivot when ``text_export``."""
    replace_table(changes.select(*schemas.CHANGE_COLUMNS), f"{path}/detail", ["retailer"])
    replace_table(pivot, f"{path}/summary", ["retailer"])
    replace_table(summary, f"{path}/change_summary", ["retailer"])
    if text_export:
        replace_table(changes.select(*schemas.CHANGE_COLUMNS), f"{path}/detail_csv", ["retailer"], "csv", header="true")
        replace_table(pivot, f"{path}/summary_csv", ["retailer"], "csv", header="true")


def read_change_detail(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CHANGES).parquet(f"{path}/detail").select(*schemas.CHANGE_COLUMNS)


#: Delimited text that gives every value back as it was: quotes are doubled, outer white space and line
#: breaks stay, and a null is ``\\N``, which tells it from an empty text.
_TEXT_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_text(df: DataFrame, path: str, retailers: list[str]) -> None:
    """Write ``df`` as delimited text files in one folder per retailer, replacing the last export.

    Those of ``retailers`` without rows get a file with only a header.
    """
    replace_table(df, path, ["retailer"], "csv", **_TEXT_OPTIONS)
    busy = {r.retailer for r in df.select("retailer").distinct().collect()}
    nothing = df.drop("retailer").limit(0).coalesce(1)
    for retailer in sorted(set(retailers) - busy):
        # Partition readers turn %XX back into the character.
        name = re.sub(r"[^\w .-]", lambda m: f"%{ord(m[0]):02X}" if ord(m[0]) < 128 else m[0], retailer)
        replace_table(nothing, f"{path}/retailer={name}", None, "csv", **_TEXT_OPTIONS)


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of ``export_text`` with the columns of ``schema``, which has ``retailer``."""
    in_files = StructType([f for f in schema if f.name != "retailer"] + [schema["retailer"]])
    return spark.read.schema(in_files).options(**_TEXT_OPTIONS).csv(path).select(*schema.names)


def sink_outbox(messages: DataFrame, path: str, run_id: str) -> None:
    """Write a run's messages under ``run_id``; writing the same run again replaces them."""
    # The run's folder is replaced as a whole, so a rerun without messages clears it.
    replace_table(messages.select("kind", "topic", "subject", F.col("item_count").cast("bigint"), "body_html"), f"{path}/run_id={run_id}")


def read_outbox(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    return (spark.read.schema(schemas.OUTBOX).parquet(path)
            .where(F.col("run_id") == run_id).select("kind", "topic", "subject", "item_count", "body_html"))


_ATTEMPT = re.compile(r"^version=(\d+)-(\d+)$")


def _attempts(spark: SparkSession, base: str) -> dict[tuple[int, int], bool]:
    """Version and attempt of each folder of a history, and whether it is complete."""
    jbase, fs = _fs(spark, base)
    if not fs.exists(jbase):
        return {}
    found = {}
    for status in fs.listStatus(jbase):
        if m := _ATTEMPT.match(status.getPath().getName()):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(m.group(1)), int(m.group(2))] = bool(fs.exists(marker))
    return found


def history_versions(spark: SparkSession, base: str) -> list[int]:
    """Versions of a history folder with a complete attempt, ascending."""
    return sorted({version for (version, _), complete in _attempts(spark, base).items() if complete})


def sink_post_history(history: DataFrame, base: str, version: int | None = None) -> int:
    """Write the whole history as a new version and return its number.

    Complete versions are never touched.  Writing a given ``version`` (a stream's
    batch) again makes a new attempt, which takes its place once complete;
    otherwise the next number after the latest is used.
    """
    spark = history.sparkSession
    if version is None:
        done = history_versions(spark, base)
        version = (done[-1] + 1) if done else 1
    attempt = 1 + max((a for v, a in _attempts(spark, base) if v == version), default=0)
    history.select(*schemas.HISTORY_COLUMNS).write.parquet(f"{base}/version={version}-{attempt}")
    return version


def read_post_history_version(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """The latest complete history version (below ``before`` when given), or None."""
    complete = [key for key, done in _attempts(spark, base).items() if done and (before is None or key[0] < before)]
    if not complete:
        return None
    version, attempt = max(complete)
    return spark.read.schema(schemas.POST_HISTORY).parquet(f"{base}/version={version}-{attempt}") \
        .select(*schemas.HISTORY_COLUMNS)
