"""Listing operators on stored weekly sheets and on snapshot rows.

The stored sheets hold one row per product card as the old process saved it:
text cells, layout-specific columns, stored brand and relevance tags.  These
operators normalise them into comparable snapshot rows.  Everything is a
narrow projection except the join to the (small) storefronts table, which
adaptive execution broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch import profiles, schemas
from shelfwatch.functions import text

STORED_TEXT_COLUMNS = [f.name for f in schemas.STORED_LISTINGS.fields if f.dataType.typeName() == "string"]


def normalize_missing(stored: DataFrame) -> DataFrame:
    """Empty and exactly 'nan' text cells become null; everything else is kept byte for byte."""
    return stored.select(*[text.normalize_missing(F.col(c)).alias(c) if c in STORED_TEXT_COLUMNS else F.col(c)
                           for c in stored.columns])


def parse_prices(stored: DataFrame) -> DataFrame:
    """The four stored price texts as decimals, next to the identifying columns."""
    return stored.select(
        "retailer", "snapshot_date", "keyword", "sku", "position", "pg_no",
        text.parse_money(F.col("price")).alias("price_num"),
        text.parse_money(F.col("price_if_discounted")).alias("discounted_num"),
        text.parse_money(F.col("current_price")).alias("current_num"),
        text.parse_money(F.col("original_price")).alias("original_num"))


def with_layout(df: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Attach each row's retailer layout; rows of unknown retailers are dropped."""
    return df.join(storefronts.select("retailer", "layout"), "retailer", "inner")


def fill_list_price(stored: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Marketplace and darkstore rows with list and offer price; the list price falls
    back to the current price when no struck-through price exists."""
    rows = with_layout(stored, storefronts).where(F.col("layout").isin(*profiles.FALLBACK_LIST_LAYOUTS))
    offer = text.parse_money(F.col("current_price"))
    return rows.select(
        "retailer", "snapshot_date", "keyword", "sku", "position",
        F.coalesce(text.parse_money(F.col("original_price")), offer).alias("list_price"),
        offer.alias("offer_price"))


def tag_relevance(stored: DataFrame) -> DataFrame:
    """Relevance of each stored title to its keyword, recomputed by the subsequence rule."""
    return stored.select("retailer", "snapshot_date", "keyword", "sku", "position",
                         text.relevance(F.col("keyword"), F.col("sku")).alias("relevance"))


def tag_brand(stored: DataFrame, brand_list: DataFrame) -> DataFrame:
    """Own brand named by each stored title, recomputed from the dictionary."""
    rows = stored.select("retailer", "snapshot_date", "keyword", "sku", "position")
    return text.with_brand(rows, F.col("sku"), brand_list)


def pack_size_columns(title: Column) -> tuple[Column, Column]:
    """(grammage, basepack) of a title by the pack-size rules."""
    grammage = text.grammage_of(title)
    return grammage, text.basepack_without(title, grammage)


def split_pack_size(stored: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Pack size and basepack of marketplace and darkstore stored titles."""
    rows = (with_layout(stored, storefronts)
            .where(F.col("layout").isin(*profiles.SPLIT_SIZE_LAYOUTS) & text.present(F.col("sku"))))
    grammage, basepack = pack_size_columns(F.col("sku"))
    return rows.select("retailer", "snapshot_date", "keyword", "sku",
                       grammage.alias("grammage"), basepack.alias("basepack"))


def split_at_first_digit(stored: DataFrame, storefronts: DataFrame) -> DataFrame:
    """The quick first split of marketplace titles at their first digit."""
    rows = (with_layout(stored, storefronts)
            .where((F.col("layout") == profiles.MARKETPLACE) & text.present(F.col("sku"))))
    prefix = text.first_digit_prefix(F.col("sku"))
    return rows.select("retailer", "snapshot_date", "keyword", "sku",
                       prefix.alias("first_basepack"),
                       text.after_prefix(F.col("sku"), prefix).alias("first_grammage"))


def strip_quantity(stored: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Grocery basepack recovered from stored titles by removing the quantity text."""
    rows = (with_layout(stored, storefronts)
            .where((F.col("layout") == profiles.GROCERY) & text.present(F.col("sku"))))
    quantity = text.normalize_missing(F.col("quantity"))
    return rows.select("retailer", "snapshot_date", "keyword", "sku", quantity.alias("grammage"),
                       text.strip_quantity(F.col("sku"), quantity).alias("basepack"))


def stored_report_time(c: Column) -> Column:
    """Stored 'yyyy-MM-dd HH:mm:ss' capture time, null when it does not parse."""
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shaped, c.try_cast("timestamp_ntz"))


def comparable_rows(stored: DataFrame, storefronts: DataFrame) -> DataFrame:
    """``filter_comparable`` rows with the retailer's ``layout`` kept as an extra column."""
    rows = with_layout(normalize_missing(stored), storefronts)
    grocery = F.col("layout") == profiles.GROCERY
    sku = F.col("sku")
    grammage, basepack = pack_size_columns(sku)
    offer_market = text.parse_money(F.col("current_price"))
    priced = rows.select(
        "retailer", "snapshot_date", "keyword", "sku", "layout", "relevance", "brand",
        F.when(grocery, text.strip_quantity(sku, F.col("quantity"))).otherwise(basepack).alias("basepack"),
        F.when(grocery, F.col("quantity")).otherwise(grammage).alias("grammage"),
        F.when(grocery, text.parse_money(F.col("price"))).otherwise(
            F.coalesce(text.parse_money(F.col("original_price")), offer_market)).alias("list_price"),
        F.when(grocery, text.parse_money(F.col("price_if_discounted"))).otherwise(offer_market)
        .alias("offer_price"),
        stored_report_time(F.col("report_time")).alias("report_time"))
    required = F.when(F.col("layout") == profiles.GROCERY, F.col("list_price")).otherwise(F.col("offer_price"))
    relevant_ok = (~F.col("layout").isin(*profiles.RELEVANCE_LAYOUTS)) | (F.col("relevance") == "relevant")
    return (priced.where(F.col("sku").isNotNull() & required.isNotNull() & relevant_ok)
            .select(*schemas.SNAPSHOT_COLUMNS, "layout"))


def filter_comparable(stored: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Stored sheet rows as comparable snapshot rows under each retailer's layout profile.

    Grocery: list price from ``price``, offer from ``price_if_discounted``, basepack by
    removing the quantity; marketplace and darkstore: offer from ``current_price``, list
    from ``original_price`` else the offer, size split from the title.  The stored brand
    is kept.  Rows lacking the profile's required price or title, or (where the profile
    filters relevance) not tagged relevant, are dropped.
    """
    return comparable_rows(stored, storefronts).select(*schemas.SNAPSHOT_COLUMNS)


def distinct_by_layout(rows: DataFrame) -> DataFrame:
    """Rows carrying ``layout`` with identical rows once for layouts that ask for it.

    Grocery rows keep their repetitions.  The split is by layout, so the distinct
    aggregation (partial, map-side) only runs over the layouts that need it.
    """
    kept = rows.where(~F.col("layout").isin(*profiles.DISTINCT_LAYOUTS))
    deduped = rows.where(F.col("layout").isin(*profiles.DISTINCT_LAYOUTS)).distinct()
    return kept.unionByName(deduped)


def distinct_listings(snapshot: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Snapshot rows with identical rows removed for layouts whose profile asks for it."""
    return distinct_by_layout(with_layout(snapshot, storefronts)).select(*schemas.SNAPSHOT_COLUMNS)


def load_stored_snapshot(stored: DataFrame, run_date: str = "2026-09-21") -> DataFrame:
    """Each retailer's latest stored sheet dated before ``run_date``, cells normalised.

    The date choice is an aggregate over (retailer, snapshot_date) only; the chosen
    dates (one row per retailer) are joined back, which adaptive execution broadcasts.
    """
    before = stored.where(F.col("snapshot_date") < F.lit(run_date).cast("date"))
    chosen = before.groupBy("retailer").agg(F.max("snapshot_date").alias("snapshot_date"))
    return normalize_missing(before.join(chosen, ["retailer", "snapshot_date"], "left_semi"))
