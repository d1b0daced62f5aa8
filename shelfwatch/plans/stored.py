"""Jobs on the stored weekly sheets: normalisation, tagging and the weekly comparison.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  The comparison jobs compare, per retailer, the latest stored
sheet with the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import changes, listings, reports
from shelfwatch.plans import common
from shelfwatch.sources.tables import Tables


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """Stored sheets with empty and 'nan' cells as null."""
    return listings.normalize_missing(Tables(spark, root).stored_listings)


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stored price texts as exact decimals."""
    return listings.parse_prices(Tables(spark, root).stored_listings)


def fill_list_price(spark: SparkSession, root: str) -> DataFrame:
    """List and offer price of marketplace and darkstore sheet rows."""
    t = Tables(spark, root)
    return listings.fill_list_price(t.stored_listings, t.storefronts)


def tag_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Relevance of every stored title to its keyword."""
    return listings.tag_relevance(Tables(spark, root).stored_listings)


def tag_brand(spark: SparkSession, root: str) -> DataFrame:
    """Own brand of every stored title."""
    t = Tables(spark, root)
    return listings.tag_brand(t.stored_listings, t.brand_list)


def split_pack_size(spark: SparkSession, root: str) -> DataFrame:
    """Pack size and basepack of marketplace and darkstore stored titles."""
    t = Tables(spark, root)
    return listings.split_pack_size(t.stored_listings, t.storefronts)


def split_at_first_digit(spark: SparkSession, root: str) -> DataFrame:
    """First split of marketplace stored titles at their first digit."""
    t = Tables(spark, root)
    return listings.split_at_first_digit(t.stored_listings, t.storefronts)


def strip_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Grocery basepack from stored titles."""
    t = Tables(spark, root)
    return listings.strip_quantity(t.stored_listings, t.storefronts)


def filter_comparable(spark: SparkSession, root: str) -> DataFrame:
    """Comparable snapshot rows of every stored sheet."""
    return common.comparable_sheets(spark, root)


def distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """Comparable rows with identical rows once where the layout asks for it."""
    t = Tables(spark, root)
    return listings.distinct_listings(common.comparable_sheets(spark, root), t.storefronts)


def load_stored_snapshot(spark: SparkSession, root: str, run_date: str = "2026-09-21") -> DataFrame:
    """Each retailer's latest stored sheet before ``run_date``."""
    return listings.load_stored_snapshot(Tables(spark, root).stored_listings, run_date)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose list price changed between the latest stored sheet and the one before."""
    prev, pres = common.stored_sides(spark, root)
    return changes.price_changes(prev, pres, ["retailer"])


def offer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose offer price changed, offers starting or ending included."""
    prev, pres = common.stored_sides(spark, root)
    return changes.offer_changes(prev, pres, ["retailer"])


def pack_size_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose pack size changed at the same basepack, keyword and list price."""
    prev, pres = common.stored_sides(spark, root)
    return changes.pack_size_changes(prev, pres, ["retailer"])


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Present listings whose product is nowhere in the previous sheet."""
    prev, pres = common.stored_sides(spark, root)
    return changes.new_listings(prev, pres, ["retailer"])


def dropped_listings(spark: SparkSession, root: str) -> DataFrame:
    """Previous listings whose product is missing from the present sheet."""
    prev, pres = common.stored_sides(spark, root)
    return changes.dropped_listings(prev, pres, ["retailer"])


def stamp_report_window(spark: SparkSession, root: str) -> DataFrame:
    """Dates compared and first and last capture times of each retailer's comparison."""
    return changes.stamp_report_window(common.stored_snapshot(spark, root))


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """The full weekly change log per retailer from the stored sheets."""
    return common.stored_change_log(spark, root)


def sort_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change log numbered for the report."""
    return reports.sort_changes(common.stored_change_log(spark, root))


def preview_changes(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of each retailer's sorted change log."""
    return reports.preview_changes(common.stored_change_log(spark, root), n)


def keyword_summary(spark: SparkSession, root: str) -> DataFrame:
    """Change counts per retailer, keyword and change type."""
    return reports.keyword_summary(common.stored_change_log(spark, root))


def keyword_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The keyword summary laid out wide."""
    return reports.keyword_pivot(reports.keyword_summary(common.stored_change_log(spark, root)))


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Change totals per retailer and type with the reporting window."""
    return reports.change_summary(common.stored_change_log(spark, root))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of a run: changes per retailer, stored and new posts per page."""
    t = Tables(spark, root)
    return reports.run_counts(t.storefronts, common.stored_change_log(spark, root), t.post_sheet)
