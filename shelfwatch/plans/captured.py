"""Jobs on captured shop search pages: extraction, positions, snapshots and analyses.

Jobs that use the parsed records more than once stage them first (see
``common.stage``), so each page is parsed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import profiles
from shelfwatch.operators import captures, changes, extract, insights
from shelfwatch.plans import common
from shelfwatch.session import dataset_dir
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import Tables, scan_captures as scan_feed, table_path


def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    """All captured pages, shop searches and social polls, in one feed."""
    return scan_feed(spark, table_path(root, "shop_pages"), table_path(root, "social_pages"))


def extract_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per product card of every shop capture, with its raw field texts."""
    return extract.records_with_fields(common.parsed_shop_records(spark, root, staged=False))


def extract_grocery_cards(spark: SparkSession, root: str) -> DataFrame:
    """Product cards of grocery search pages."""
    return extract.grocery_cards(common.parsed_shop_records(spark, root, False, (profiles.GROCERY,)))


def extract_marketplace_cards(spark: SparkSession, root: str) -> DataFrame:
    """Product cards of marketplace search pages."""
    return extract.marketplace_cards(common.parsed_shop_records(spark, root, False, (profiles.MARKETPLACE,)))


def extract_darkstore_cards(spark: SparkSession, root: str) -> DataFrame:
    """Product cards of darkstore search pages."""
    return extract.darkstore_cards(common.parsed_shop_records(spark, root, False, (profiles.DARKSTORE,)))


def flag_badges(spark: SparkSession, root: str) -> DataFrame:
    """Mall and mart badge flags of marketplace cards."""
    return extract.flag_badges(common.parsed_shop_records(spark, root, False, (profiles.MARKETPLACE,)))


def union_captures(spark: SparkSession, root: str) -> DataFrame:
    """Cards of all three layouts in one table."""
    return extract.union_cards(common.parsed_shop_records(spark, root))


def page_position(spark: SparkSession, root: str) -> DataFrame:
    """Grocery and darkstore cards with their place on the page."""
    return captures.page_position(common.parsed_shop_records(spark, root, False, (profiles.GROCERY, profiles.DARKSTORE)))


def running_position(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace cards ranked across the pages of each search."""
    return captures.running_position(common.chosen_shop_records(spark, root, layouts=(profiles.MARKETPLACE,)))


def novelty_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace cards of the result pages kept while each adds a new relevant title."""
    kept = captures.novelty_cutoff(common.chosen_shop_records(spark, root, layouts=(profiles.MARKETPLACE,)))
    return kept.select("capture_id", "card_idx", "retailer", "snapshot_date", "keyword", "pg_no", "title")


def validate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures that cannot feed a snapshot, with the reason; also written as the quarantine table."""
    t = Tables(spark, root)
    records = common.parsed_shop_records(spark, root, staged=False).select("capture_id")
    bad = captures.validate_captures(t.shop_pages, t.storefronts, records)
    path = dataset_dir(spark, root, "quarantine")
    sinks.replace_table(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def selector_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of complete captures and cards on which each page field is found, per layout and run."""
    t = Tables(spark, root)
    return captures.selector_drift(extract.shop_records(t.shop_pages.where(extract.complete_html()), t.storefronts, headers=True))


def capture_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Missing keyword searches and late captures of every retailer run."""
    t = Tables(spark, root)
    return captures.capture_coverage(t.shop_pages, t.storefronts, t.search_terms)


def build_snapshot_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Rebuild the snapshot table at ``path`` from the captures and read it back.

    Partitions (retailer, snapshot_date) present in the captures are replaced;
    rerunning never duplicates them.
    """
    captured = Tables(spark, root).shop_pages.select("retailer", "snapshot_date").distinct()
    sinks.write_snapshot_table(common.capture_snapshot(spark, root), path, captured)
    return sinks.read_snapshot_table(spark, path)


def capture_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly run's captured pages as comparable snapshot rows, stored as the snapshot table."""
    return build_snapshot_table(spark, root, dataset_dir(spark, root, "snapshots"))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return common.stage(common.capture_snapshot(spark, root), spark, root, "snapshot")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price range per retailer and product over all captured runs."""
    return insights.price_history(common.capture_snapshot(spark, root))


def offer_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of weekly snapshots with a product sold below list price."""
    snap = _snapshots(spark, root)
    return insights.offer_spells(insights.price_history(snap), snap)


def hollow_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers whose list price went up as they began, so that buyers pay no less than before."""
    snap = _snapshots(spark, root)
    return insights.hollow_offers(insights.price_history(snap), snap)


def listing_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last run, runs present and runs missed per retailer and product."""
    return insights.listing_lifetimes(_snapshots(spark, root))


def cross_retailer_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Offer price spread of a product across retailers on one run date."""
    return insights.cross_retailer_price_spread(common.capture_snapshot(spark, root))


def approx_assortment_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per retailer and run."""
    return insights.approx_assortment_size(common.capture_snapshot(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile offer price per keyword and run."""
    return insights.approx_price_quantiles(common.capture_snapshot(spark, root))


def own_brand_search_share(spark: SparkSession, root: str) -> DataFrame:
    """Own-brand share of each search result, overall and in the top ten places."""
    t = Tables(spark, root)
    chosen = common.chosen_shop_records(spark, root)
    single = captures.page_position(chosen).select("retailer", "snapshot_date", "keyword", "title", "position")
    paged = captures.running_position(captures.novelty_cutoff(chosen)) \
        .select("retailer", "snapshot_date", "keyword", "title", "position")
    return insights.own_brand_search_share(single.unionByName(paged), t.brand_list)


def sheet_capture_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored sheets against snapshots rebuilt from captures of the same runs."""
    return insights.sheet_capture_reconcile(common.comparable_sheets(spark, root),
                                            common.capture_snapshot(spark, root))


def weekly_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Change log of every pair of consecutive weekly runs of every retailer."""
    t = Tables(spark, root)
    snap = changes.with_dedupe_flag(_snapshots(spark, root), t.storefronts)
    prev, pres = changes.consecutive_pairs(snap)
    log = changes.change_log(prev, pres, ["retailer", "from_date", "to_date"])
    return log.select("retailer", "from_date", "to_date", *changes.RULE_COLUMNS)


def brand_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly changes per own brand and change type across retailers and runs."""
    return insights.brand_change_counts(weekly_change_log(spark, root))


def badge_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of marketplace result cards carrying the mall or mart badge, per search, over the
    pages the novelty cutoff keeps."""
    return insights.badge_share(captures.novelty_cutoff(common.chosen_shop_records(spark, root, layouts=(profiles.MARKETPLACE,))))
