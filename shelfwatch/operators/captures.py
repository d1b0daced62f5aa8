"""From captured search pages to comparable snapshot rows.

A page of a search (retailer, run date, keyword, page number) may be captured
several times.  The chosen capture is the one with non-empty html and the
latest capture time, ties to the larger capture id.  The choice is an
aggregation (``max`` of a struct, combined map-side), so a page captured a
huge number of times costs one row per task before the shuffle.  Jobs parse
the chosen captures only.

Positions and the marketplace page cutoff are computed on per-page rows (one
row per page), never by windows over all cards of a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch import profiles, schemas
from shelfwatch.functions import text
from shelfwatch.operators import extract
from shelfwatch.operators.listings import pack_size_columns

PAGE_KEYS = ["retailer", "snapshot_date", "keyword", "pg_no"]
SEARCH_KEYS = ["retailer", "snapshot_date", "keyword"]


def chosen_captures(shop_pages: DataFrame) -> DataFrame:
    """``capture_id`` of the chosen capture of every captured page."""
    latest = (shop_pages.where(extract.nonempty_html())
              .groupBy(*PAGE_KEYS)
              .agg(F.max(F.struct("captured_at", "capture_id")).alias("_latest")))
    return latest.select(F.col("_latest.capture_id").alias("capture_id"))


def page_position(records: DataFrame) -> DataFrame:
    """Grocery and darkstore cards numbered by their place on the page (their card_idx)."""
    return records.where(F.col("layout").isin(profiles.GROCERY, profiles.DARKSTORE)).select(
        "capture_id", "card_idx", "retailer", "snapshot_date", "keyword", "title",
        F.col("card_idx").alias("position"))


def running_position(chosen_cards: DataFrame) -> DataFrame:
    """Marketplace cards ranked across the pages of one search, continuing page to page.

    Each page contributes its card count; a page's offset is the running sum of
    the counts of earlier pages, computed over one row per page.
    """
    cards = chosen_cards.where(F.col("layout") == profiles.MARKETPLACE)
    pages = cards.groupBy("capture_id", *PAGE_KEYS).agg(F.max("card_idx").alias("_n"))
    w = Window.partitionBy(*SEARCH_KEYS).orderBy("pg_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pages.select("capture_id", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return cards.join(offsets, "capture_id").select(
        "capture_id", "card_idx", "retailer", "snapshot_date", "keyword", "pg_no", "title",
        (F.col("_offset") + F.col("card_idx")).cast("int").alias("position"))


def novel_pages(chosen_cards: DataFrame) -> DataFrame:
    """Marketplace pages kept by the novelty cutoff: (retailer, snapshot_date, keyword, pg_no).

    Walking a search's pages from 1, a page is kept while it holds a relevant
    title that no earlier page holds; the first page failing this (or a missing
    page number) ends the walk.  A page adds something new exactly when one of
    its relevant titles is first seen on it, so the first page of every relevant
    title (an aggregation) gives the pages that add something; the kept pages are
    those numbered 1..n without a gap, found over one row per page.
    """
    cards = chosen_cards.where(F.col("layout") == profiles.MARKETPLACE)
    relevant = cards.where(text.relevance(F.col("keyword"), F.col("title")) == "relevant")
    first_seen = relevant.groupBy(*SEARCH_KEYS, "title").agg(F.min("pg_no").alias("pg_no"))
    adding = first_seen.select(*PAGE_KEYS).distinct()
    w = Window.partitionBy(*SEARCH_KEYS).orderBy("pg_no")
    ranked = adding.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == F.col("pg_no")).select(*PAGE_KEYS)


def novelty_cutoff(chosen_cards: DataFrame) -> DataFrame:
    """Marketplace cards of the pages the novelty cutoff keeps, irrelevant ones included."""
    cards = chosen_cards.where(F.col("layout") == profiles.MARKETPLACE)
    return cards.join(novel_pages(chosen_cards), PAGE_KEYS, "left_semi")


def snapshot_rows(chosen_cards: DataFrame, brand_list: DataFrame) -> DataFrame:
    """Comparable snapshot rows from the chosen cards of every layout.

    Grocery keeps relevant titled cards with a list price, basepack the title and
    pack size the quantity text, repetitions kept; marketplace keeps relevant
    titled cards with an offer price on pages the novelty cutoff keeps; darkstore
    keeps titled cards with an offer price.  Marketplace and darkstore rows are
    distinct.  The brand is tagged from the title.
    """
    def shape(df: DataFrame, basepack, grammage) -> DataFrame:
        return df.select(
            "retailer", "snapshot_date", "keyword", F.col("title").alias("sku"), basepack.alias("basepack"),
            grammage.alias("grammage"), "list_price", "offer_price", "report_time")

    relevant = text.relevance(F.col("keyword"), F.col("title")) == "relevant"
    grocery = extract.grocery_cards(chosen_cards).where(
        F.col("title").isNotNull() & F.col("list_price").isNotNull() & relevant)
    grocery = shape(grocery, F.col("title"), F.col("quantity"))

    market_cards = extract.marketplace_cards(novelty_cutoff(chosen_cards)).where(
        F.col("title").isNotNull() & F.col("offer_price").isNotNull() & relevant)
    g, b = pack_size_columns(F.col("title"))
    market = shape(market_cards, b, g).distinct()

    dark_cards = extract.darkstore_cards(chosen_cards).where(
        F.col("title").isNotNull() & F.col("offer_price").isNotNull())
    dark = shape(dark_cards, b, g).distinct()
    # The brand depends on the title alone, so rows identical before tagging stay
    # identical after it: tagging once after the union keeps the distinct rows right.
    rows = grocery.unionByName(market).unionByName(dark)
    return text.with_brand(rows, F.col("sku"), brand_list).select(*schemas.SNAPSHOT_COLUMNS)


def validate_captures(shop_pages: DataFrame, storefronts: DataFrame, records: DataFrame) -> DataFrame:
    """Captures that cannot feed a snapshot, with the first failing check as reason.

    ``records`` are the parsed records of the captures under their layout
    (``extract.shop_records``); only their capture ids are used.
    """
    html = F.col("html")
    known = storefronts.select("retailer", F.lit(True).alias("_known"))
    carded = records.groupBy("capture_id").agg(F.lit(True).alias("_carded"))
    latest = (shop_pages.where(extract.nonempty_html()).groupBy(*PAGE_KEYS)
              .agg(F.max(F.struct("captured_at", "capture_id")).alias("_latest")))
    base = (shop_pages.select("capture_id", *PAGE_KEYS, "captured_at",
                              F.when(html.isNull(), F.lit("missing html"))
                              .when(html.rlike(r"(?U)^\s*$"), F.lit("empty html")).alias("_html_reason"),
                              extract.complete_html().alias("_complete"))
            .join(known, "retailer", "left")
            .join(carded, "capture_id", "left")
            .join(latest, PAGE_KEYS, "left"))
    superseded = F.struct(F.col("captured_at"), F.col("capture_id")) < F.col("_latest")
    reason = (F.when(F.col("_html_reason").isNotNull(), F.col("_html_reason"))
              .when(F.col("_known").isNull(), F.lit("unknown retailer"))
              .when(~F.col("_complete"), F.lit("truncated"))
              .when(F.col("_carded").isNull(), F.lit("no cards"))
              .when(superseded, F.lit("superseded")))
    return (base.select("capture_id", "retailer", "snapshot_date", "keyword", "pg_no", "captured_at",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def selector_drift(records: DataFrame) -> DataFrame:
    """How often each page field is found per layout and run, and the change since the run before.

    ``records`` are those of ``extract.shop_records`` with header rows.  The field
    ``card`` tells how many captures have any card; a field is found if its element is
    there, even without text.
    """
    columns = sorted({c for fields in extract.LAYOUT_TEXT_FIELDS.values() for _, c in fields})
    counts = records.groupBy("layout", "snapshot_date").agg(
        F.count_if(F.col("record").isNull()).alias("n_captures"), F.count_if(F.col("card_idx") == 1).alias("n_carded"),
        F.count("record").alias("n_cards"), *(F.count(c).alias(c) for c in columns))

    def row(field: str, n: str, found: str) -> F.Column:
        return F.struct(F.lit(field).alias("field"), F.col(n).alias("n"), F.col(found).alias("n_found"))

    rows = F.coalesce(*(F.when(F.col("layout") == layout, F.array(row("card", "n_captures", "n_carded"),
                                                                  *(row(name, "n_cards", c) for name, c in fields)))
                        for layout, fields in extract.LAYOUT_TEXT_FIELDS.items()))
    before = Window.partitionBy("layout", "field").orderBy("snapshot_date")
    return (counts.select("layout", "snapshot_date", F.inline(rows))
            .withColumn("share", F.try_divide("n_found", "n"))
            .withColumn("change", F.col("share") - F.lag("share").over(before)))


def capture_coverage(shop_pages: DataFrame, storefronts: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per retailer run: expected keywords, those captured with html, the missing ones
    (sorted), and how many captures came on a later day than the run date.

    The expected set per run is the layout's search terms, a fixed-size list, so
    the missing list per run is bounded by it.
    """
    runs = (shop_pages.groupBy("retailer", "snapshot_date")
            .agg(F.count_if(F.to_date("captured_at") > F.col("snapshot_date")).alias("late"))
            .join(storefronts.select("retailer", "layout"), "retailer"))
    terms = search_terms.select("layout", "keyword").distinct()
    captured = (shop_pages.where(extract.nonempty_html())
                .groupBy("retailer", "snapshot_date", "keyword").agg(F.lit(True).alias("_hit")))
    expected = runs.join(terms, "layout").join(captured, ["retailer", "snapshot_date", "keyword"], "left")
    per_run = expected.groupBy("retailer", "snapshot_date").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("_hit").isNotNull()).alias("captured"),
        F.array_sort(F.collect_list(F.when(F.col("_hit").isNull(), F.col("keyword")))).alias("missing"))
    return (runs.join(per_run, ["retailer", "snapshot_date"], "left")
            .select("retailer", "snapshot_date",
                    F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
                    F.coalesce("captured", F.lit(0)).cast("bigint").alias("captured"),
                    F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
                    F.col("late").cast("bigint").alias("late")))
