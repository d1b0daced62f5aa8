"""Scans of the input tables with declared schemas.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Schemas are declared, never inferred, so a scan plans without touching data
and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """The input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_captures(spark: SparkSession, shop_path: str | None, social_path: str | None) -> DataFrame:
    """One capture feed of shop searches and social page polls.

    Rows are copied as stored: null and empty html stay.  ``source`` tells the
    two apart, since their capture ids are independent.
    """
    frames = []
    if shop_path:
        shop = spark.read.schema(schemas.SHOP_PAGES).parquet(shop_path)
        frames.append(shop.select(F.lit("shop").alias("source"), "capture_id", "retailer", "snapshot_date",
                                  "keyword", "pg_no", "page_url", "captured_at", "html"))
    if social_path:
        social = spark.read.schema(schemas.SOCIAL_PAGES).parquet(social_path)
        frames.append(social.select(F.lit("social").alias("source"), "capture_id", "page_url",
                                    "captured_at", "html"))
    feed = frames[0]
    for frame in frames[1:]:
        feed = feed.unionByName(frame, allowMissingColumns=True)
    return feed.select("source", "capture_id", "retailer", "snapshot_date", "keyword", "pg_no", "page_url",
                       "captured_at", "html", F.char_length("html").cast("int").alias("html_chars"))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder (or the single file ``<name>.parquet``) as a stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_post_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored post history with its eight declared columns; empty when absent."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schemas.POST_HISTORY)
    return spark.read.schema(schemas.POST_HISTORY).parquet(path)


def read_html_files(spark: SparkSession, path: str, glob: str = "*.html") -> DataFrame:
    """Saved pages from a folder of ``.html`` files as capture rows.

    ``page_url`` is the file path and ``captured_at`` its modification time (UTC);
    the bytes are decoded as UTF-8.  The folder is listed by Spark's binary file
    source, so files are read in parallel and no file passes through the driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(
        F.col("path").alias("page_url"),
        F.col("modificationTime").cast("timestamp_ntz").alias("captured_at"),
        F.decode(F.col("content"), "UTF-8").alias("html"))


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Stored weekly sheets exported as CSV with a header, under the declared schema.

    Missing cells read as empty text, as in the sheets, and are normalised later.
    """
    return (spark.read.schema(schemas.STORED_LISTINGS).option("header", "true")
            .option("emptyValue", "").option("nullValue", None).option("mode", "PERMISSIVE").csv(path))
