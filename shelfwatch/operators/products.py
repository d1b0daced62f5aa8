"""Products across shops and runs: comparable sizes, matching names, and how prices move.

All operators take snapshot rows: one per product card of a retailer's weekly run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import text
from shelfwatch.functions.amounts import with_amount
from shelfwatch.operators.insights import run_index

#: Names match from this share of common words, in percent.
SIMILAR_PERCENT = 80


def pack_sizes(snapshot: DataFrame) -> DataFrame:
    """Amount and unit of every pack-size text in the snapshots."""
    return with_amount(snapshot.select("grammage").where("grammage is not null").distinct())


def _name_words(basepack: Column) -> Column:
    return F.regexp_extract_all(F.lower(basepack), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def _rare_words_first(names: DataFrame) -> DataFrame:
    """Add ``prefix``: the rarest of each name's further words, one of which any similar name shares.

    Similar names of n words differ in so few that this holds for the first
    n - ceil(0.8 n) + 1 words in any common order.  With rare words first, few names meet.
    """
    words = names.select("*", F.explode_outer("others").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n_names"))
    ranked = words.join(counts, "word", "left").groupBy(*names.columns).agg(
        F.array_sort(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("n_names", "word")))).alias("ranked"))
    size = F.size("others") + 1
    length = size - F.ceil(size * SIMILAR_PERCENT / 100).cast("int") + 1
    # A name of one word has nothing else to share; the empty word stands for that.
    prefix = F.when(F.size("others") == 0, F.array(F.lit(""))).otherwise(F.slice(F.col("ranked.word"), F.lit(1), length))
    return ranked.select(*names.columns, prefix.alias("prefix"))


def match_products(snapshot: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Pairs of products of different shops with equal amounts and similar names.

    Names are similar if they begin with the same word and at least SIMILAR_PERCENT
    percent of their different words are in both.  Letter case, punctuation, repeated
    words and the order of the further words don't matter.

    Names with the same words are compared once.  They meet at their rarest words, not
    at the first one, which very many products of a brand share.
    """
    products = with_amount(snapshot.join(storefronts.select("retailer", "shop"), "retailer")
                           .where("grammage is not null and basepack is not null").select("shop", "basepack", "grammage").distinct()) \
        .where("amount is not null").withColumn("_words", _name_words(F.col("basepack"))).where(F.size("_words") > 0)
    first = F.get("_words", 0)
    products = products.select("shop", "basepack", "grammage", "amount", "unit", first.alias("first"),
                               F.array_sort(F.array_remove(F.array_distinct("_words"), first)).alias("others"))
    block = ["unit", "amount", "first"]
    names = _rare_words_first(products.select(*block, "others").distinct())
    meeting = names.select(*block, "others", F.explode("prefix").alias("word"))
    a, b = (meeting.withColumnRenamed("others", f"others_{side}") for side in "ab")
    n_a, n_b = F.size("others_a") + 1, F.size("others_b") + 1
    fits = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * SIMILAR_PERCENT
    common = F.size(F.array_intersect("others_a", "others_b")) + 1
    pairs = a.join(b, [*block, "word"]).where(fits).select(*block, "others_a", "others_b", common.alias("_common")) \
        .withColumn("_either", n_a + n_b - F.col("_common")).where(F.col("_common") * 100 >= F.col("_either") * SIMILAR_PERCENT).distinct()
    for side in "ab":
        own = products.select(*block, F.col("others").alias(f"others_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ("shop", "basepack", "grammage")))
        pairs = pairs.join(own, [*block, f"others_{side}"])
    return pairs.where("shop_a < shop_b").select(
        "shop_a", "basepack_a", "grammage_a", "shop_b", "basepack_b", "grammage_b", (F.col("_common") / F.col("_either")).alias("similarity"))


def hidden_price_rises(snapshot: DataFrame) -> DataFrame:
    """Products that a smaller pack with a higher price per amount replaced between two runs.

    A size that both runs sell is never part of a pair, and writing a size differently is no change.
    """
    runs = run_index(snapshot)
    n_runs = runs.groupBy("retailer").agg(F.max("run_no").alias("_last"))
    product = ["retailer", "basepack", "unit", "amount"]
    sold = with_amount(snapshot.withColumn("price", F.least("list_price", "offer_price"))).where("amount > 0 and price > 0 and basepack is not null") \
        .groupBy(*product, "snapshot_date").agg(F.min("price").alias("price")).join(runs, ["retailer", "snapshot_date"]).join(F.broadcast(n_runs), "retailer")
    w = Window.partitionBy(*product).orderBy("run_no")
    sold = sold.withColumn("_before", F.lag("run_no").over(w)).withColumn("_after", F.lead("run_no").over(w))
    gone = sold.where("run_no < _last and not (_after <=> run_no + 1)").select(
        "retailer", "basepack", "unit", (F.col("run_no") + 1).alias("run_no"), F.col("snapshot_date").alias("from_date"),
        F.col("amount").alias("old_amount"), F.col("price").alias("old_price"))
    come = sold.where("run_no > 1 and not (_before <=> run_no - 1)").select(
        "retailer", "basepack", "unit", "run_no", F.col("snapshot_date").alias("to_date"), F.col("amount").alias("new_amount"), F.col("price").alias("new_price"))
    # Multiplying crosswise compares the prices per amount exactly.
    new, old = F.col("new_price") * F.col("old_amount"), F.col("old_price") * F.col("new_amount")
    return gone.join(come, ["retailer", "basepack", "unit", "run_no"]).where((F.col("new_amount") < F.col("old_amount")) & (new > old)).select(
        "retailer", "from_date", "to_date", "basepack", "unit", "old_amount", "new_amount", "old_price", "new_price",
        (new.cast("double") / old.cast("double") - 1).alias("rise"))


def price_index(snapshot: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Chained price index of each shop and keyword, 100 in its first run.

    Each run is compared with the one before by the geometric mean of the price ratios
    of items that both have.  Items found in one run only never move the index.
    """
    item = ["shop", "keyword", "retailer", "basepack", "grammage"]
    prices = snapshot.join(storefronts.select("retailer", "shop"), "retailer").withColumn("price", F.coalesce("offer_price", "list_price")) \
        .where("price > 0").groupBy(*item, "snapshot_date").agg(F.min("price").cast("double").alias("price"))
    search = Window.partitionBy("shop", "keyword").orderBy("snapshot_date")
    runs = prices.select("shop", "keyword", "snapshot_date").distinct().withColumn("_before", F.lag("snapshot_date").over(search))
    own = Window.partitionBy(*item).orderBy("snapshot_date")
    steps = prices.withColumn("_seen", F.lag("snapshot_date").over(own)).withColumn("_ratio", F.log(F.col("price") / F.lag("price").over(own))) \
        .join(runs, ["shop", "keyword", "snapshot_date"])
    matched = F.when(F.col("_seen") == F.col("_before"), F.col("_ratio"))
    links = steps.groupBy("shop", "keyword", "snapshot_date").agg(F.count(matched).alias("n_matched"), F.coalesce(F.avg(matched), F.lit(0.0)).alias("_log"))
    return links.select("shop", "keyword", "snapshot_date", "n_matched", F.exp("_log").alias("link"), (100 * F.exp(F.sum("_log").over(search))).alias("price_index"))


def brand_price_gap(snapshot: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Median price per gram, millilitre or piece of each own brand beside that of its rivals in the same search.

    An item counts once per search, at its lowest price.  Medians are exact; a group is
    what one search of one shop finds on one date.
    """
    search = ["shop", "snapshot_date", "keyword", "unit"]
    price = F.least("list_price", "offer_price")
    items = (with_amount(snapshot).where((F.col("amount") > 0) & (price > 0)).join(storefronts.select("retailer", "shop"), "retailer")
             .groupBy(*search, "brand", "retailer", "basepack", "amount").agg(F.min(price).alias("price")))
    medians = items.groupBy(*search, "brand").agg(
        F.count("*").alias("n_items"), F.median(F.col("price").cast("double") / F.col("amount").cast("double")).alias("unit_price"))
    rivals = medians.where("brand is null").select(*search, F.col("n_items").alias("n_rivals"), F.col("unit_price").alias("rival_price"))
    return medians.where("brand is not null").join(rivals, search, "left").na.fill(0, ["n_rivals"]).select(
        "shop", "snapshot_date", "keyword", "unit", "brand", "n_items", "unit_price", "n_rivals", "rival_price",
        (F.col("unit_price") / F.col("rival_price") - 1).alias("gap"))


def offer_depth_trend(snapshot: DataFrame) -> DataFrame:
    """Mean and deepest discount of each retailer's own-brand products per run.

    A product counts once per run and brand, with its deepest discount under any keyword.
    A ratio of 0.8 is a fifth off; products without an offer have 1.
    """
    ratio = F.when(F.col("offer_price") < F.col("list_price"), F.col("offer_price").cast("double") / F.col("list_price").cast("double")).otherwise(1.0)
    products = snapshot.where("brand is not null and list_price > 0").groupBy("retailer", "brand", "snapshot_date", "basepack", "grammage").agg(F.min(ratio).alias("ratio"))
    return products.groupBy("retailer", "brand", "snapshot_date").agg(
        F.count("*").alias("n_products"), F.count_if(F.col("ratio") < 1).alias("n_on_offer"),
        F.avg("ratio").alias("mean_ratio"), F.min("ratio").alias("deepest_ratio"))


def stock_outs(grocery_cards: DataFrame, brand_list: DataFrame, sold_out: str = "Out of stock") -> DataFrame:
    """Products of each retailer, run and own brand, and how many of them can't be bought.

    A product, a title and its size text, is sold out if the buy button of all its cards
    in the run says ``sold_out``, in any letter case.  Cards without a button can be bought.
    """
    gone = F.coalesce(F.lower(text.strip_ws(F.col("buy_text"))) == sold_out.lower(), F.lit(False))
    products = grocery_cards.where("title is not null and title <> ''").groupBy("retailer", "snapshot_date", "title", "quantity").agg(F.bool_and(gone).alias("gone"))
    return text.with_brand(products, F.col("title"), brand_list).groupBy("retailer", "snapshot_date", "brand") \
        .agg(F.count("*").alias("n_products"), F.count_if("gone").alias("n_sold_out"))


def keyword_rank_changes(cards: DataFrame, brand_list: DataFrame) -> DataFrame:
    """Each product's best place in a search, and its place in the run before.

    ``cards`` has retailer, keyword, snapshot_date, title, basepack, grammage and position.
    Runs of a retailer and keyword are the dates with cards.  A product of either of two
    consecutive runs has a row.  Own brands come first; a product whose titles name
    several has the one of the highest priority.
    """
    search, product = ["retailer", "keyword"], ["basepack", "grammage"]
    branded = text.with_brand(cards.where("title is not null and title <> ''"), F.col("title"), brand_list)
    priorities = brand_list.select("brand", "priority")
    best = branded.join(priorities, "brand", "left").groupBy(*search, "snapshot_date", *product).agg(
        F.min("position").cast("int").alias("position"), F.max(F.struct("priority", "brand")).alias("brand"))
    w = Window.partitionBy(*search).orderBy("snapshot_date")
    runs = best.select(*search, "snapshot_date").distinct() \
        .withColumn("before", F.lag("snapshot_date").over(w)).withColumn("after", F.lead("snapshot_date").over(w))
    rows = best.join(runs, [*search, "snapshot_date"])
    none = F.lit(None).cast("int")
    # Each row takes part in two comparisons: with the run before and with the one after.
    now = rows.where("before is not null").select(*search, F.col("before").alias("from_date"), F.col("snapshot_date").alias("to_date"), *product, "brand", none.alias("prev_position"), "position")
    then = rows.where("after is not null").select(*search, F.col("snapshot_date").alias("from_date"), F.col("after").alias("to_date"), *product, "brand", F.col("position").alias("prev_position"), none.alias("position"))
    both = now.unionByName(then).groupBy(*search, "from_date", "to_date", *product).agg(
        F.max("brand")["brand"].alias("brand"), F.max("prev_position").alias("prev_position"), F.max("position").alias("position"))
    return both.select(*search, "from_date", "to_date", *product, "brand", "prev_position", "position", (F.col("position") - F.col("prev_position")).alias("move")) \
        .orderBy(F.col("brand").isNull(), *search, "to_date", "position")
