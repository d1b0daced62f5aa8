"""Jobs on products across shops and runs, over the snapshots rebuilt from captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import profiles
from shelfwatch.operators import captures, extract, products
from shelfwatch.operators.listings import pack_size_columns
from shelfwatch.plans import common
from shelfwatch.sources.tables import Tables


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return common.stage(common.capture_snapshot(spark, root), spark, root, "snapshot")


def normalize_pack_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every pack-size text as an amount in grams, millilitres or pieces."""
    return products.pack_sizes(common.capture_snapshot(spark, root))


def match_products(spark: SparkSession, root: str) -> DataFrame:
    """The same product at different shops, however its title and size are written."""
    return products.match_products(_snapshots(spark, root), Tables(spark, root).storefronts)


def hidden_price_rises(spark: SparkSession, root: str) -> DataFrame:
    """Products replaced by a smaller pack that costs more per amount."""
    return products.hidden_price_rises(_snapshots(spark, root))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly like-for-like price index per shop and search keyword."""
    return products.price_index(_snapshots(spark, root), Tables(spark, root).storefronts)


def brand_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """What own brands cost per amount beside their rivals in each search."""
    return products.brand_price_gap(common.capture_snapshot(spark, root), Tables(spark, root).storefronts)


def offer_depth_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly discounts of own brands per retailer."""
    return products.offer_depth_trend(common.capture_snapshot(spark, root))


def stock_outs(spark: SparkSession, root: str) -> DataFrame:
    """Sold-out products per grocery retailer, run and own brand."""
    cards = extract.grocery_cards(common.chosen_shop_records(spark, root, layouts=(profiles.GROCERY,)))
    return products.stock_outs(cards, Tables(spark, root).brand_list)


def keyword_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each product moved in a keyword's results between consecutive runs."""
    chosen = common.chosen_shop_records(spark, root)
    search = ["retailer", "keyword", "snapshot_date", "title"]
    grammage, basepack = pack_size_columns(F.col("title"))
    placed = captures.page_position(chosen).select("capture_id", "card_idx", *search, "position")
    sizes = extract.grocery_cards(chosen).select("capture_id", "card_idx", "quantity", F.lit(True).alias("_grocery"))
    single = placed.join(sizes, ["capture_id", "card_idx"], "left").select(
        *search, F.when(F.col("_grocery"), F.col("title")).otherwise(basepack).alias("basepack"),
        F.when(F.col("_grocery"), F.col("quantity")).otherwise(grammage).alias("grammage"), "position")
    paged = captures.running_position(captures.novelty_cutoff(chosen)).select(*search, basepack.alias("basepack"), grammage.alias("grammage"), "position")
    return products.keyword_rank_changes(single.unionByName(paged), Tables(spark, root).brand_list)
