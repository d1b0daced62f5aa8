"""Shared steps of the jobs: input tables, staging, and the comparison sides."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import profiles
from shelfwatch.operators import captures, changes, extract, listings
from shelfwatch.session import dataset_dir
from shelfwatch.sources.tables import Tables


def stage(df: DataFrame, spark: SparkSession, root: str, name: str,
          partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder in the work folder and read it back.

    This cuts the lineage after an expensive step (HTML parsing, sheet
    normalisation) so later steps that read it several times, and task retries
    after a lost executor, read files instead of recomputing.
    """
    path = dataset_dir(spark, root, f"staging/{name}-{uuid.uuid4().hex}")
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def parsed_shop_records(spark: SparkSession, root: str, staged: bool = True,
                        layouts: tuple[str, ...] = profiles.LAYOUTS) -> DataFrame:
    """Records of the shop captures of ``layouts``, parsed once."""
    t = Tables(spark, root)
    records = extract.shop_records(t.shop_pages, t.storefronts, layouts)
    return stage(records, spark, root, "shop_records") if staged else records


def chosen_shop_records(spark: SparkSession, root: str, shop_pages: DataFrame | None = None,
                        layouts: tuple[str, ...] = profiles.LAYOUTS) -> DataFrame:
    """Records of the chosen capture of every page, from one staged parse.

    Captures are chosen before they are parsed: that takes one more look for empty
    pages, but spares comparing every card with the choice in each later step.
    """
    t = Tables(spark, root)
    pages = shop_pages if shop_pages is not None else t.shop_pages
    return stage(extract.shop_records(pages, t.storefronts, layouts, only=captures.chosen_captures(pages)), spark, root, "parsed_pages")


def capture_snapshot(spark: SparkSession, root: str, shop_pages: DataFrame | None = None) -> DataFrame:
    """Snapshot rows rebuilt from captures (not stored)."""
    t = Tables(spark, root)
    return captures.snapshot_rows(chosen_shop_records(spark, root, shop_pages), t.brand_list)


def comparable_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Stored sheets as comparable rows (filter_comparable)."""
    t = Tables(spark, root)
    return listings.filter_comparable(t.stored_listings, t.storefronts)


def stored_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Staged distinct_listings rows of each retailer's two latest stored dates.

    The dates come from a scan that keeps only the columns the row filter needs;
    the sheets are then cut to those dates (a semi join with one row per
    retailer and date) before the rows are shaped, deduplicated and staged.
    """
    t = Tables(spark, root)
    dated = listings.comparable_rows(t.stored_listings, t.storefronts).select("retailer", "snapshot_date")
    pairs = changes.latest_two_dates(dated)
    wanted = pairs.select("retailer", F.col("previous_date").alias("snapshot_date")).unionByName(
        pairs.select("retailer", F.col("present_date").alias("snapshot_date")))
    rows = t.stored_listings.join(wanted, ["retailer", "snapshot_date"], "left_semi")
    # The title rules cost more than moving a row, so the rows are dealt evenly first.
    snap = listings.distinct_by_layout(listings.comparable_rows(rows.hint("rebalance"), t.storefronts))
    return stage(snap, spark, root, "stored_snapshot")


def stored_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Previous and present sides of each retailer's latest stored comparison."""
    snap = changes.with_dedupe_flag(stored_snapshot(spark, root))
    return changes.split_sides(snap, changes.latest_two_dates(snap))


def stored_change_log(spark: SparkSession, root: str) -> DataFrame:
    prev, pres = stored_sides(spark, root)
    return changes.change_log(prev, pres, ["retailer"])


def latest_run_dates(shop_pages: DataFrame) -> DataFrame:
    """Each retailer's latest snapshot_date in the captures (its present run)."""
    return shop_pages.groupBy("retailer").agg(F.max("snapshot_date").alias("present_date"))
