"""Record extraction from captured pages.

``extract_records`` is the one distributed parsing job: a narrow
``mapInArrow``.  Shop pages are joined to their storefront first, so only pages of
the wanted layouts are parsed, each by its own layout's rules.  Pages are then dealt
evenly over several tasks a core: parsing costs far more than moving a page, and a few
large tasks would leave most cores idle until the last one ends.  The layout-specific
extractors are projections on top of it.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import profiles
from shelfwatch.functions import html as html_module
from shelfwatch.functions import text
from shelfwatch.functions.html import Field, RecordSpec, any_of, attr_contains, css, extract_arrow_batches, \
    output_fields

# The parser is the only library code that runs in Python workers.  It needs
# only numpy and pyarrow, so it travels with each task by value
# and executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(html_module)

# Badge icons of marketplace cards, matched inside the decoded style attribute.
MALL_BADGE = "badges/mall-108-54.png"
MART_BADGE = "badges/mart-64-32.png"

GROCERY_SPEC = RecordSpec(profiles.GROCERY, css("div", cls="product"), (
    Field("title", css("div", cls="name")),
    Field("quantity", css("div", cls="subText")),
    Field("price_text", css("div", cls="price")),
    Field("discounted_text", css("div", cls="discountedPrice")),
    Field("buy_text", css("p", cls="buyText")),
))

MARKETPLACE_SPEC = RecordSpec(profiles.MARKETPLACE, css("div", cls="gridItem--Yd0sa"), (
    Field("title", css(None, id="id-title")),
    Field("current_text", css("span", cls="currency--GVKjl")),
    Field("original_raw", css("del", cls="currency--GVKjl")),
    Field("voucher", css("div", cls="voucher-wrapper--vCNzH")),
    Field("rating", css("span", cls="ratig-num--KNake rating--pwPrV")),
    Field("reviews_raw", css("span", cls="rating__review--ygkUy")),
    Field("in_mall", attr_contains("i", "style", MALL_BADGE), exists=True),
    Field("in_mart", attr_contains("i", "style", MART_BADGE), exists=True),
))


def _class_or_testid(tag: str, name: str):
    return any_of(css(tag, cls=name), css(tag, data_testid=name))


DARKSTORE_SPEC = RecordSpec(profiles.DARKSTORE, css("div", cls="box-flex product-card-attributes"), (
    Field("title", _class_or_testid("p", "product-card-name")),
    Field("price_text", _class_or_testid("span", "product-card-price")),
    Field("before_text", _class_or_testid("span", "product-card-price-before-discount")),
    Field("offer_tag", css("span", cls="bds-c-tag__label")),
))

SHOP_SPECS = (GROCERY_SPEC, MARKETPLACE_SPEC, DARKSTORE_SPEC)

# Raw text fields per layout, as reported by extract_records.
LAYOUT_TEXT_FIELDS = {
    profiles.GROCERY: [("title", "title"), ("quantity", "quantity"), ("price_text", "price_text"),
                       ("discounted_text", "discounted_text"), ("buy_text", "buy_text")],
    profiles.MARKETPLACE: [("title", "title"), ("current_text", "current_text"),
                           ("original_text", "original_raw"), ("voucher", "voucher"), ("rating", "rating"),
                           ("reviews", "reviews_raw")],
    profiles.DARKSTORE: [("title", "title"), ("price_text", "price_text"), ("before_text", "before_text"),
                         ("offer_tag", "offer_tag")],
}

ARTICLE = css("div", role="article")
POST_SPEC = RecordSpec("article", ARTICLE, (
    Field("page", css("strong")),
    Field("link_label", css("a", cls="when"), attr="aria-label"),
    Field("link_text", css("a", cls="when")),
    Field("href", css("a", cls="when"), attr="href"),
    Field("caption", css("div", cls="caption")),
    Field("tags", css("div", cls="tags")),
))
PROFILE_SPEC = RecordSpec("document", None, (
    Field("cover_url", css("img", data_imgperflogname="profileCoverPhoto"), attr="src"),
    Field("first_page", css("strong"), within=ARTICLE),
))
SOCIAL_SPECS = (POST_SPEC, PROFILE_SPEC)

SHOP_KEYS = ["capture_id", "retailer", "snapshot_date", "keyword", "pg_no", "captured_at"]
SOCIAL_KEYS = ["capture_id", "page_url", "captured_at"]


def nonempty_html() -> F.Column:
    return F.col("html").isNotNull() & (F.col("html") != "")


def complete_html() -> F.Column:
    """Whether the page arrived whole: only white space follows its last end tag."""
    return F.col("html").rlike(r"(?iU)</html>\s*\z")


#: Parse tasks for each core.
TASKS_PER_CORE = 8


def _parse_tasks(spark: SparkSession) -> int:
    return max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def extract_records(captures: DataFrame, specs: tuple, keep: list[str], headers: bool = False,
                    by: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """One row per record of every non-empty capture, in document order.

    Output: the ``keep`` columns, ``record`` (the spec's name), ``card_idx`` (from 1
    per spec and capture) and one string column per field; a missing field is
    null and never loses the row.  ``headers`` adds one row per non-empty capture
    with a null ``record`` and ``card_idx`` 0.  ``by`` is a kept column that names each
    capture's one spec.  ``only`` holds the ``capture_id`` of the captures to parse.
    """
    source = captures.where(nonempty_html()).select(*keep, "html")
    if only is not None:
        # Hashing the ids spares sorting the pages.
        source = source.join(only.hint("shuffle_hash"), "capture_id", "left_semi")
    # By the id itself, Spark could keep the partitions of the join instead, and merge them to a few
    # since they are small.  But small pages take long to parse.
    source = source.repartition(_parse_tasks(captures.sparkSession), F.xxhash64("capture_id"))
    schema = T.StructType(
        [f for f in source.schema.fields if f.name in keep]
        + [T.StructField("record", T.StringType()), T.StructField("card_idx", T.IntegerType())]
        + [T.StructField(n, T.StringType()) for n in output_fields(specs)])
    return source.mapInArrow(partial(extract_arrow_batches, specs=specs, keep=list(keep), headers=headers, by=by), schema)


def shop_records(shop_pages: DataFrame, storefronts: DataFrame, layouts: tuple[str, ...] = profiles.LAYOUTS,
                 headers: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Records of the shop captures of ``layouts``, each under its retailer's layout.

    Captures of unknown retailers are dropped.  ``headers`` adds a header row (null
    ``record``, ``card_idx`` 0) per non-empty capture.  ``only`` holds the ``capture_id``
    of the captures to parse.
    """
    fronts = storefronts.where(F.col("layout").isin(*layouts)).select("retailer", "layout")
    return extract_records(shop_pages.join(fronts, "retailer"), SHOP_SPECS, [*SHOP_KEYS, "layout"], headers, by="layout", only=only)


def records_with_fields(records: DataFrame) -> DataFrame:
    """The records of ``shop_records`` with their layout's raw texts as a map."""
    def field_map(layout: str):
        pairs = []
        for name, col in LAYOUT_TEXT_FIELDS[layout]:
            pairs += [F.lit(name), F.col(col)]
        return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())

    fields = F.when(F.col("layout") == profiles.GROCERY, field_map(profiles.GROCERY)) \
        .when(F.col("layout") == profiles.MARKETPLACE, field_map(profiles.MARKETPLACE)) \
        .otherwise(field_map(profiles.DARKSTORE))
    return records.select("capture_id", "card_idx", "layout", fields.alias("fields"))


def report_second(c: F.Column) -> F.Column:
    return F.date_trunc("second", c).cast("timestamp_ntz")


def grocery_cards(records: DataFrame) -> DataFrame:
    """Grocery cards: title, size text, prices and buy button text."""
    return records.where(F.col("layout") == profiles.GROCERY).select(
        "capture_id", "card_idx", "retailer", "snapshot_date", "keyword", "title", "quantity", "price_text",
        "discounted_text", "buy_text",
        text.parse_token_money(F.col("price_text")).alias("list_price"),
        text.parse_token_money(F.col("discounted_text")).alias("offer_price"),
        report_second(F.col("captured_at")).alias("report_time"))


def marketplace_cards(records: DataFrame) -> DataFrame:
    """Marketplace cards: title, prices, voucher, rating and review count."""
    original = F.substring(F.col("original_raw"), 3, 2147483647)
    reviews = F.expr("substring(reviews_raw, 2, char_length(reviews_raw) - 2)")
    offer = text.parse_plain_money(F.col("current_text"))
    return records.where(F.col("layout") == profiles.MARKETPLACE).select(
        "capture_id", "card_idx", "retailer", "snapshot_date", "keyword", "pg_no", "title", "current_text",
        original.alias("original_text"), "voucher", "rating", reviews.alias("reviews"),
        offer.alias("offer_price"),
        F.coalesce(text.parse_plain_money(original), offer).alias("list_price"),
        report_second(F.col("captured_at")).alias("report_time"))


def darkstore_cards(records: DataFrame) -> DataFrame:
    """Darkstore cards: name, price, price before discount and offer tag."""
    offer = text.parse_token_money(F.col("price_text"))
    return records.where(F.col("layout") == profiles.DARKSTORE).select(
        "capture_id", "card_idx", "retailer", "snapshot_date", "keyword", "title", "price_text", "before_text",
        "offer_tag", offer.alias("offer_price"),
        F.coalesce(text.parse_token_money(F.col("before_text")), offer).alias("list_price"),
        report_second(F.col("captured_at")).alias("report_time"))


def flag_badges(records: DataFrame) -> DataFrame:
    """Mall and mart badge flags of marketplace cards, 0 or 1, never null."""
    return records.where(F.col("layout") == profiles.MARKETPLACE).select(
        "capture_id", "card_idx",
        F.col("in_mall").isNotNull().cast("int").alias("in_mall"),
        F.col("in_mart").isNotNull().cast("int").alias("in_mart"))


def union_cards(records: DataFrame) -> DataFrame:
    """Cards of all three layouts in one table, matched by column name."""
    common = ["capture_id", "card_idx", "layout", "retailer", "snapshot_date", "keyword", "pg_no", "title",
              "quantity", "list_price", "offer_price", "report_time"]
    g = grocery_cards(records).withColumn("layout", F.lit(profiles.GROCERY)).withColumn("pg_no", F.lit(1))
    m = marketplace_cards(records).withColumn("layout", F.lit(profiles.MARKETPLACE))
    d = darkstore_cards(records).withColumn("layout", F.lit(profiles.DARKSTORE)).withColumn("pg_no", F.lit(1))
    out = g.unionByName(m, allowMissingColumns=True).unionByName(d, allowMissingColumns=True)
    return out.select(*common)


def social_records(social_pages: DataFrame) -> DataFrame:
    """Articles and the document-level profile of every non-empty social capture."""
    return extract_records(social_pages, SOCIAL_SPECS, SOCIAL_KEYS)


def article_texts(records: DataFrame) -> DataFrame:
    """Every article (nested ones too) with its composed post text, before any filter."""
    return records.where(F.col("record") == "article").select(
        "capture_id", "card_idx", text.post_text(F.col("caption"), F.col("tags")).alias("post_text"))


def canonical_post_links(records: DataFrame) -> DataFrame:
    """Articles whose link has a non-empty href, with the canonical post address."""
    return records.where((F.col("record") == "article") & F.col("href").isNotNull() & (F.col("href") != "")) \
        .select("capture_id", "card_idx", text.canonical_link(F.col("href")).alias("post_url"))


def extract_posts(records: DataFrame) -> DataFrame:
    """Posts: articles with a link, their page name, date label, link and text."""
    label = F.when(F.col("link_label").isNotNull() & (F.col("link_label") != ""), F.col("link_label")) \
        .otherwise(F.col("link_text"))
    return records.where((F.col("record") == "article") & F.col("href").isNotNull() & (F.col("href") != "")) \
        .select("capture_id", "card_idx", "page_url", "page", label.alias("post_date"),
                text.canonical_link(F.col("href")).alias("post_url"),
                text.post_text(F.col("caption"), F.col("tags")).alias("post_text"),
                "captured_at", F.date_trunc("minute", F.col("captured_at")).cast("timestamp_ntz")
                .alias("report_time"))


def page_profile(records: DataFrame) -> DataFrame:
    """Per social capture: cover image link and the page name on its first article."""
    return records.where(F.col("record") == "document").select(
        "capture_id", "page_url", "captured_at", "cover_url", F.col("first_page").alias("page"))
