"""Keeping the snapshot table current from a stream of captured search pages.

Each micro-batch parses its own captures once and appends them to two state
tables, both keyed by run date and batch id so a retried batch replaces its own
files and later batches read the dates they touch only:
the capture metadata of every non-empty capture, and the parsed records.
It then rebuilds the snapshot rows of the (retailer, run date) partitions
the batch touched from all state of those partitions (a recapture or a late
page replaces the earlier one by the same choice rule as the batch job) and
replaces those partitions of the snapshot table.  The result therefore does
not depend on how the stream was cut into batches, or stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import captures, extract
from shelfwatch.session import dataset_dir
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import Tables, stream_table

META_COLUMNS = ["capture_id", "retailer", "snapshot_date", "keyword", "pg_no", "captured_at"]
STATE_KEYS = ["snapshot_date", "batch_id"]


def snapshot_batch(spark: SparkSession, storefronts: DataFrame, brand_list: DataFrame, base: str,
                   table: str):
    """The ``foreachBatch`` function of the snapshot stream."""
    meta_path, records_path = f"{base}/captures", f"{base}/records"

    def run(pages: DataFrame, batch_id: int) -> None:
        live = pages.where(extract.nonempty_html())
        meta = live.select(*META_COLUMNS, F.lit(batch_id).alias("batch_id"))
        sinks.replace_partitions(meta, meta_path, STATE_KEYS)
        records = extract.shop_records(pages, storefronts).withColumn("batch_id", F.lit(batch_id))
        sinks.replace_partitions(records, records_path, STATE_KEYS)

        touched = meta.select("retailer", "snapshot_date").distinct()
        # Run dates are weekly: a batch touches a handful.
        dates = F.col("snapshot_date").isin([row[0] for row in touched.select("snapshot_date").distinct().collect()])
        state_meta = spark.read.schema(meta.schema).parquet(meta_path).where(dates).join(touched, ["retailer", "snapshot_date"], "left_semi")
        latest = (state_meta.groupBy(*captures.PAGE_KEYS)
                  .agg(F.max(F.struct("captured_at", "capture_id")).alias("_latest"))
                  .select(F.col("_latest.capture_id").alias("capture_id")))
        state_records = (spark.read.schema(records.schema).parquet(records_path).where(dates)
                         .join(touched, ["retailer", "snapshot_date"], "left_semi")
                         .join(latest, "capture_id", "left_semi").drop("batch_id"))
        sinks.write_snapshot_table(captures.snapshot_rows(state_records, brand_list), table, touched)

    return run


def run_snapshot_stream(spark: SparkSession, pages_stream: DataFrame, storefronts: DataFrame,
                        brand_list: DataFrame, base: str, table: str, checkpoint: str) -> DataFrame:
    """Process every available capture of ``pages_stream`` and return the snapshot table."""
    query = (pages_stream.writeStream
             .foreachBatch(snapshot_batch(spark, storefronts, brand_list, base, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sinks.read_snapshot_table(spark, table)


def stream_capture_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot table kept current from the captured pages read as a stream."""
    t = Tables(spark, root)
    base = dataset_dir(spark, root, "stream_snapshots")
    return run_snapshot_stream(spark, stream_table(spark, root, "shop_pages"), t.storefronts, t.brand_list,
                               f"{base}/state", f"{base}/table", f"{base}/checkpoint")
