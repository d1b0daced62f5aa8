"""Missed daily post-monitor runs, caught up in date order.

Every run starts from the history that the run before it wrote, so the runs are a
chain.  Each run writes its messages and counts first and its history version last.
A version counts only once it is complete, so a chain that was stopped goes on with
the first run that has none, and repeating that run replaces what it had written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract, posts
from shelfwatch.plans import common
from shelfwatch.plans.posts import post_messages
from shelfwatch.session import dataset_dir
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import Tables

RUNS = "page_url string, n_new long, n_history long, run_date date"


def daily_polls(social_pages: DataFrame) -> DataFrame:
    """The poll of each page and day: its latest capture with html, ties to the larger id."""
    latest = social_pages.where(extract.nonempty_html()).groupBy("page_url", F.to_date("captured_at").alias("run_date")) \
        .agg(F.max(F.struct("captured_at", "capture_id")).alias("_latest"))
    return latest.select("run_date", "page_url", F.col("_latest.capture_id").alias("capture_id"))


def _version(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def apply_day(history: DataFrame, records: DataFrame, polled: DataFrame, base: str, day: date, root: str) -> None:
    """One day's run: messages, counts for each polled page, then the new history version."""
    spark = history.sparkSession
    batch = posts.with_resolved_dates(extract.extract_posts(records))
    unseen = common.stage(posts.unseen_posts(batch, history), spark, root, "unseen")
    sinks.sink_outbox(post_messages(posts.post_digest(unseen, extract.page_profile(records))), f"{base}/outbox", day.isoformat())
    known = history.select("page_url", F.lit(0).alias("new")).unionByName(unseen.select("page_url", F.lit(1).alias("new"))) \
        .groupBy("page_url").agg(F.sum("new").alias("n_new"), F.count("*").alias("n_history"))
    counts = polled.join(known, "page_url", "left").select("page_url", F.coalesce("n_new", F.lit(0)).alias("n_new"), F.coalesce("n_history", F.lit(0)).alias("n_history"))
    sinks.replace_table(counts.coalesce(1), f"{base}/runs/run_date={day.isoformat()}")
    sinks.sink_post_history(posts.merge_post_history(history, unseen, polled), f"{base}/history", _version(day))


def post_monitor_backfill(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Run the post monitor for every captured day that has no complete history version yet.

    The result has each run's pages with the rows it added and the rows the page then had.
    ``base`` holds versions, messages and counts; a folder for the input tables by default.
    """
    t = Tables(spark, root)
    base = base or dataset_dir(spark, root, "post_backfill")
    polls = common.stage(daily_polls(t.social_pages), spark, root, "daily_polls")
    # One row per calendar day.
    days = [r["run_date"] for r in polls.select("run_date").distinct().orderBy("run_date").collect()]
    done = set(sinks.history_versions(spark, f"{base}/history"))
    missed = [day for day in days if _version(day) not in done]
    if missed:
        pages = t.social_pages.join(polls.where(F.col("run_date").isin(missed)), "capture_id", "left_semi")
        records = extract.social_records(pages).withColumn("run_date", F.to_date("captured_at"))
        records = common.stage(records, spark, root, "daily_records", ["run_date"])
    for day in missed:
        before = sinks.read_post_history_version(spark, f"{base}/history", before=_version(day))
        apply_day(t.post_sheet if before is None else before, records.where(F.col("run_date") == day).drop("run_date"),
                  polls.where(F.col("run_date") == day).select("page_url"), base, day, root)
    if not days:
        return spark.createDataFrame([], RUNS).select("run_date", "page_url", "n_new", "n_history")
    return spark.read.schema(RUNS).parquet(f"{base}/runs").select("run_date", "page_url", "n_new", "n_history")
