"""Weekly change report jobs: this week's captures against last week's stored sheet.

For each retailer the present side is the snapshot rebuilt from the captures
of its latest run; only that run's pages are parsed.  The previous side is its
latest stored sheet dated before that run.  Each job writes the detail log,
keyword pivot and change summary (replacing the last report) and one outbox
message per retailer, and returns the detail read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import profiles
from shelfwatch.operators import changes, listings, reports
from shelfwatch.plans import common
from shelfwatch.session import dataset_dir
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import Tables


def report_sides(spark: SparkSession, root: str, layouts: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(previous, present, present dates) of the retailers of ``layouts``."""
    t = Tables(spark, root)
    fronts = t.storefronts.where(F.col("layout").isin(*layouts))
    retailers = fronts.select("retailer")
    present_dates = common.latest_run_dates(t.shop_pages.join(retailers, "retailer", "left_semi"))
    pages = t.shop_pages.join(present_dates.withColumnRenamed("present_date", "snapshot_date"),
                              ["retailer", "snapshot_date"], "left_semi")
    present = common.capture_snapshot(spark, root, pages)

    stored = t.stored_listings.join(present_dates, "retailer")
    prev_dates = (stored.where(F.col("snapshot_date") < F.col("present_date"))
                  .groupBy("retailer").agg(F.max("snapshot_date").alias("snapshot_date")))
    prev_rows = t.stored_listings.join(prev_dates, ["retailer", "snapshot_date"], "left_semi")
    previous = listings.distinct_by_layout(listings.comparable_rows(prev_rows, fronts))

    # All five change rules and the report window read both sides.
    prev = common.stage(changes.with_dedupe_flag(previous), spark, root, "previous_side")
    pres = common.stage(changes.with_dedupe_flag(present, fronts), spark, root, "present_side")
    return prev, pres, present_dates


def change_messages(digest: DataFrame) -> DataFrame:
    """Outbox rows of change digests."""
    return digest.select(F.lit("change").alias("kind"), F.col("retailer").alias("topic"), "subject", "item_count", "body_html")


def _run_date(present_dates: DataFrame) -> str:
    """The latest run date, which names a run in the outbox."""
    return str(present_dates.agg(F.max("present_date")).first()[0])


def change_report(spark: SparkSession, root: str, layouts: tuple[str, ...], name: str,
                  run_id: str | None = None) -> DataFrame:
    """Run the weekly change report for the retailers of ``layouts`` and store its outputs."""
    t = Tables(spark, root)
    prev, pres, present_dates = report_sides(spark, root, layouts)
    log = changes.change_log(prev, pres, ["retailer"])
    out = dataset_dir(spark, root, f"reports/{name}")
    pivot_input = common.stage(log, spark, root, f"{name}_log")
    pivot = reports.keyword_pivot(reports.keyword_summary(pivot_input))
    summary = reports.change_summary(pivot_input)
    sinks.sink_change_report(pivot_input, pivot, summary, out)
    detail = sinks.read_change_detail(spark, out)

    fronts = t.storefronts.where(F.col("layout").isin(*layouts))
    as_of = present_dates.select("retailer", F.col("present_date").alias("as_of"))
    digest = reports.change_digest(fronts, as_of, detail, reports.change_summary(detail))
    sinks.sink_outbox(change_messages(digest), dataset_dir(spark, root, f"outbox/{name}"), run_id or _run_date(present_dates))
    return detail


def grocery_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole grocery run: captures and last stored sheet to change log, summaries and mail."""
    return change_report(spark, root, (profiles.GROCERY,), "grocery")


def marketplace_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole marketplace run: paged captures and last stored sheet to change log, summaries and mail."""
    return change_report(spark, root, (profiles.MARKETPLACE,), "marketplace")


def darkstore_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole darkstore run: captures and last stored sheet to change log, summaries and mail."""
    return change_report(spark, root, (profiles.DARKSTORE,), "darkstore")


def sink_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the change reports of all layouts into one report output and read the detail back."""
    return change_report(spark, root, profiles.LAYOUTS, "all")


def export_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each retailer's weekly change report as text files, and count what the files hold.

    Every retailer has a detail and a summary folder of its own, with only a header if nothing changed.
    """
    fronts = Tables(spark, root).storefronts.select("retailer")
    retailers = [r.retailer for r in fronts.collect()]
    prev, pres, _ = report_sides(spark, root, profiles.LAYOUTS)
    log = common.stage(changes.change_log(prev, pres, ["retailer"]), spark, root, "export_log")
    pivot = common.stage(reports.keyword_pivot(reports.keyword_summary(log)), spark, root, "export_pivot")
    out = dataset_dir(spark, root, "report_files")
    sinks.export_text(log, f"{out}/detail", retailers)
    sinks.export_text(pivot, f"{out}/summary", retailers)

    detail = sinks.read_text(spark, f"{out}/detail", log.schema).groupBy("retailer") \
        .agg(F.count("*").alias("n_detail"), F.count("brand").alias("n_own"))
    summary = sinks.read_text(spark, f"{out}/summary", pivot.schema).groupBy("retailer").agg(F.count("*").alias("n_keywords"))
    return fronts.join(detail, "retailer", "left").join(summary, "retailer", "left") \
        .na.fill(0, ["n_detail", "n_own", "n_keywords"])


def change_digests(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """One weekly change digest per retailer, even when nothing changed, and the latest run date."""
    t = Tables(spark, root)
    prev, pres, present_dates = report_sides(spark, root, profiles.LAYOUTS)
    log = common.stage(changes.change_log(prev, pres, ["retailer"]), spark, root, "digest_log")
    as_of = present_dates.select("retailer", F.col("present_date").alias("as_of"))
    digests = reports.change_digest(t.storefronts, as_of, log, reports.change_summary(log))
    return common.stage(digests, spark, root, "change_digests"), _run_date(present_dates)


def change_digest(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The weekly change digests, also written to the outbox."""
    digests, run_date = change_digests(spark, root)
    sinks.sink_outbox(change_messages(digests), dataset_dir(spark, root, "outbox/change_digest"), run_id or run_date)
    return digests
