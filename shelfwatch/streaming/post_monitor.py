"""Continuous post monitoring with Structured Streaming.

Social page polls are read as a stream.  Every micro-batch applies its polls,
in capture id order, to the post history and writes the result as history
version ``batch_id + 1``; a retried batch reads the latest version below its
own, so it recomputes the same version and never loses its alerts.  Digests, one
for each poll that adds posts, are stored under the batch and go to the outbox under
run ``batch-<id>``; a retry replaces both.

Applying a batch's polls one after another is done as one set operation: a
post key (text, resolved date, page) not yet in the history is added by the
first poll (lowest capture id) of the batch that holds it, with all its
repeats in that poll; afterwards only the rows added by a page's last poll of
the batch keep the new flag.  No state expires, so a late post counts as new
as long as it was never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import extract, posts
from shelfwatch.session import dataset_dir
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import Tables, stream_table


ALERTS = ("capture_id long, page_url string, captured_at timestamp_ntz, page string, item_count long, "
          "headlines array<string>, body_html string")
ALERT_COLUMNS = ["capture_id", "page_url", "captured_at", "page", "item_count", "headlines", "body_html"]


def apply_polls(history: DataFrame, polls: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New history after applying ``polls`` (social captures) in capture id order.

    ``records`` are the parsed records of ``polls``.  Returns the history and the rows
    added by any poll, which feed the digests.
    """
    live = polls.where(extract.nonempty_html())
    batch = posts.with_resolved_dates(extract.extract_posts(records))
    first = batch.groupBy(*posts.POST_KEY).agg(F.min("capture_id").alias("capture_id"))
    firsts = batch.join(first, posts.same_post(batch, first) & (batch["capture_id"] == first["capture_id"]), "left_semi")
    added = posts.unseen_posts(firsts, history)
    last_poll = live.groupBy("page_url").agg(F.max("capture_id").alias("_last"))
    flagged = added.join(last_poll, "page_url", "left").withColumn(
        "_is_new", F.coalesce(F.col("capture_id") == F.col("_last"), F.lit(False)))
    marks = live.select("page_url").distinct().select("page_url", F.lit(True).alias("_polled"))
    old = (history.join(marks, "page_url", "left")
           .withColumn("if_new", F.when(F.col("_polled"), F.lit(0)).otherwise(F.col("if_new")).cast("int"))
           .select(*schemas.HISTORY_COLUMNS))
    new = flagged.select("post_text", "post_date", "post_date_refined", "post_url", "page", "page_url",
                         F.col("_is_new").cast("int").alias("if_new"), "report_time")
    digest_rows = flagged.select(
        "capture_id", "card_idx", "post_text", "post_date", "post_date_refined", "post_url", "page",
        "page_url", "report_time")
    return old.unionByName(new.select(*schemas.HISTORY_COLUMNS)), digest_rows


def monitor_batch(spark: SparkSession, initial: DataFrame, base: str, outbox: str):
    """The ``foreachBatch`` function of the post monitor."""
    from shelfwatch.plans.posts import post_messages

    def run(polls: DataFrame, batch_id: int) -> None:
        state = sinks.read_post_history_version(spark, f"{base}/history", before=batch_id + 1)
        history = state if state is not None else initial
        records = extract.social_records(polls).persist()
        try:
            new_history, digest_rows = apply_polls(history, polls, records)
            sinks.sink_post_history(new_history, f"{base}/history", batch_id + 1)
            profiles = extract.page_profile(records)
            digests = posts.poll_digests(digest_rows, profiles).join(profiles.select("capture_id", "captured_at"), "capture_id", "left")
            alerts = f"{base}/alerts/batch_id={batch_id}"
            sinks.replace_table(digests.select(*ALERT_COLUMNS), alerts)
            digests = spark.read.schema(ALERTS).parquet(alerts)
            topic = F.concat("page_url", F.lit(" poll "), F.col("capture_id").cast("string"))
            sinks.sink_outbox(post_messages(digests, topic), outbox, f"batch-{batch_id}")
        finally:
            records.unpersist()

    return run


def run_post_monitor(spark: SparkSession, polls_stream: DataFrame, initial: DataFrame, base: str,
                     outbox: str, checkpoint: str) -> DataFrame:
    """Process every available poll of ``polls_stream`` and return the latest history."""
    query = (polls_stream.writeStream.foreachBatch(monitor_batch(spark, initial, base, outbox))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = sinks.read_post_history_version(spark, f"{base}/history")
    return latest if latest is not None else initial


def stream_post_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Apply every poll of the social pages, in arrival order, to the stored post history."""
    t = Tables(spark, root)
    base = dataset_dir(spark, root, "stream_posts")
    return run_post_monitor(spark, stream_table(spark, root, "social_pages"), t.post_sheet, base,
                            f"{base}/outbox", f"{base}/checkpoint")


def stream_post_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The messages of the continuous post monitor: one for each poll that found new posts."""
    t = Tables(spark, root)
    base = dataset_dir(spark, root, "stream_alerts")
    run_post_monitor(spark, stream_table(spark, root, "social_pages"), t.post_sheet, base, f"{base}/outbox", f"{base}/checkpoint")
    return read_alerts(spark, base)


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All messages that a post monitor has stored in its folder."""
    if not sinks.history_versions(spark, f"{base}/history"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{base}/alerts").select(*ALERT_COLUMNS)
