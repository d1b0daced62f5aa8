"""Change detection between a previous and a present snapshot.

Five rules compare the two sides of every comparison pair (a retailer's two
weekly snapshots):

* ``price``: same keyword, basepack and pack size, different list price;
* ``offer price``: same keys, different offer price (null-safe, so offers
  starting or ending count);
* ``grammage``: same keyword, basepack and list price, different pack size;
* ``new in results``: present rows whose (basepack, pack size) is nowhere in the
  previous snapshot, keyword ignored;
* ``dropped from results``: the reverse.

Pairs are many-to-many.  Layouts that keep repeated rows get one output row per
matching pair of input rows; the others get each distinct output row once.

Each side is first aggregated to distinct rows with a count, which Spark
combines map-side before the shuffle, so a product held by a huge group of
copies reaches the join as one row.  The multiplicity is restored with
``explode`` only for the layouts that keep repetitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch import profiles
from shelfwatch.functions import text

PRICE = "price"
OFFER = "offer price"
GRAMMAGE = "grammage"
NEW = "new in results"
DROPPED = "dropped from results"

RULE_COLUMNS = ["keyword", "basepack", "grammage", "attr_changed", "attr_prev", "attr_now", "brand",
                "report_time_from", "report_time_to"]


def with_dedupe_flag(snapshot: DataFrame, storefronts: DataFrame | None = None) -> DataFrame:
    """Add ``_dedupe``: whether the retailer's layout keeps identical rows once.

    Rows that carry ``layout`` need no join; others get it from ``storefronts``.
    """
    if "layout" not in snapshot.columns:
        snapshot = snapshot.join(storefronts.select("retailer", "layout"), "retailer", "inner")
    return snapshot.withColumn("_dedupe", F.col("layout").isin(*profiles.DISTINCT_LAYOUTS)).drop("layout")


def _stamps(prev: DataFrame, pres: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    start = prev.groupBy(*keys).agg(F.min("report_time").alias("report_time_from"))
    end = pres.groupBy(*keys).agg(F.max("report_time").alias("_present_end"))
    return start, end


# Repetitions of one row that are made at a time.
REPEAT_BLOCK = 10_000


def _expand(df: DataFrame, mult: Column) -> DataFrame:
    """Repeat each row ``mult`` times (1 for deduplicated layouts).

    The count is split into blocks first, so no row holds all its repetitions at once.
    """
    blocks = F.sequence(F.lit(0).cast("bigint"), mult - 1, F.lit(REPEAT_BLOCK).cast("bigint"))
    return (df.withColumn("_rest", mult).withColumn("_from", F.explode(blocks))
            .withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(REPEAT_BLOCK), F.col("_rest") - F.col("_from")))))
            .drop("_rest", "_from", "_rep"))


def _pair_rows(prev: DataFrame, pres: DataFrame, keys: list[str], rules: tuple[str, ...] = (PRICE, OFFER, GRAMMAGE)) -> DataFrame:
    """Pairs of a previous and a present row whose value differs while the rest matches.

    Each side has a row per rule with the value it compares and, beside keyword and
    basepack, the one that must be the same.  All rules so share one join.
    """
    size, price, offer = F.col("grammage"), text.money_text(F.col("list_price")), text.money_text(F.col("offer_price"))
    compared = {PRICE: (size, price), OFFER: (size, offer), GRAMMAGE: (price, size)}
    match = [*keys, "keyword", "basepack", "attr_changed", "_same"]

    def distinct_states(side: DataFrame, count: str, *others: str) -> DataFrame:
        states = F.array(*(F.struct(F.lit(rule).alias("attr_changed"), compared[rule][0].alias("_same"), compared[rule][1].alias("_value"))
                           for rule in rules))
        rows = side.select(*keys, "keyword", "basepack", *others, F.inline(states))
        # A missing list price is no change of price; a missing offer or size is a value.
        return (rows.where(F.col("_same").isNotNull() & ((F.col("attr_changed") != PRICE) | F.col("_value").isNotNull()))
                .groupBy(*match, "_value", *others).agg(F.count(F.lit(1)).alias(count)))

    left = distinct_states(prev, "_n_prev").withColumnRenamed("_value", "_before")
    right = distinct_states(pres, "_n_pres", "brand", "report_time", "_dedupe")
    out = right.join(left, match).where(~F.col("_before").eqNullSafe(F.col("_value"))).select(
        *keys, "keyword", "basepack",
        F.when(F.col("attr_changed") == GRAMMAGE, F.col("_value")).otherwise(F.col("_same")).alias("grammage"),
        "attr_changed", F.coalesce("_before", F.lit("")).alias("attr_prev"), F.coalesce("_value", F.lit("")).alias("attr_now"),
        "brand", F.col("report_time").alias("report_time_to"), "_dedupe", (F.col("_n_prev") * F.col("_n_pres")).alias("_mult"))
    if GRAMMAGE in rules:
        # The price is no output column there, so pairs at several prices can give the same row.
        out = out.groupBy(*[c for c in out.columns if c != "_mult"]).agg(F.sum("_mult").alias("_mult"))
    return _repeated(out)


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row ``_mult`` times, or once for layouts that keep identical rows once."""
    return _expand(rows, F.when(F.col("_dedupe"), F.lit(1).cast("bigint")).otherwise(F.col("_mult"))).drop("_mult", "_dedupe")


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], nullable: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    for k in nullable:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _one_sided_rows(prev: DataFrame, pres: DataFrame, keys: list[str], rules: tuple[str, ...] = (NEW, DROPPED)) -> DataFrame:
    """Rows whose product (basepack, grammage) is on one side only.

    Dropped rows get a null time; ``_stamp`` fills in the present snapshot's latest.
    """
    columns = [*keys, "keyword", "basepack", "grammage", "brand", "_dedupe"]
    rows = pres.select(*columns, F.col("report_time").alias("report_time_to"), F.lit(NEW).alias("attr_changed")).unionByName(
        prev.select(*columns, F.lit(None).cast("timestamp_ntz").alias("report_time_to"), F.lit(DROPPED).alias("attr_changed")))
    single = (rows.groupBy(*keys, "basepack", "grammage").agg(F.min("attr_changed").alias("_first"), F.max("attr_changed").alias("_last"))
              .where("_first = _last"))
    counted = rows.where(F.col("attr_changed").isin(*rules)).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_mult"))
    out = counted.join(single, _null_safe(counted, single, keys, ["basepack", "grammage"]), "left_semi")
    return _repeated(out.withColumn("attr_prev", F.lit("-")).withColumn("attr_now", F.lit("-")))


def _stamp(rows: DataFrame, prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Add the comparison's window: the previous side's earliest time to every row, and the
    present side's latest time to dropped rows.  One join per window, after the union; a
    comparison has one window, so the windows travel to the rows."""
    start, end = _stamps(prev, pres, keys)
    stamped = rows.join(F.broadcast(start), keys, "left").join(F.broadcast(end), keys, "left")
    to = F.when(F.col("attr_changed") == DROPPED, F.col("_present_end")).otherwise(F.col("report_time_to"))
    return stamped.withColumn("report_time_to", to).select(*keys, *RULE_COLUMNS)


def price_changes(prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Same keyword, basepack and pack size (nulls match nothing), different list price."""
    return _stamp(_pair_rows(prev, pres, keys, (PRICE,)), prev, pres, keys)


def offer_changes(prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Same keys, offer price differs; a null offer differs from any value."""
    return _stamp(_pair_rows(prev, pres, keys, (OFFER,)), prev, pres, keys)


def pack_size_changes(prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Same keyword, basepack and list price, pack size differs (null-safe); the row
    carries the present pack size."""
    return _stamp(_pair_rows(prev, pres, keys, (GRAMMAGE,)), prev, pres, keys)


def new_listings(prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Present rows whose product is nowhere in the previous snapshot."""
    return _stamp(_one_sided_rows(prev, pres, keys, (NEW,)), prev, pres, keys)


def dropped_listings(prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Previous rows whose product is nowhere in the present snapshot; the time is the
    latest of the present snapshot."""
    return _stamp(_one_sided_rows(prev, pres, keys, (DROPPED,)), prev, pres, keys)


def change_log(prev: DataFrame, pres: DataFrame, keys: list[str]) -> DataFrame:
    """Bag union of the five rules, repetitions kept, old and new values as text."""
    return _stamp(_pair_rows(prev, pres, keys).unionByName(_one_sided_rows(prev, pres, keys)), prev, pres, keys)


def latest_two_dates(snapshot: DataFrame) -> DataFrame:
    """Per retailer with at least two snapshot dates: its latest date and the one before.

    Works on the distinct (retailer, date) pairs, a table of one row per run.
    """
    dates = snapshot.select("retailer", "snapshot_date").distinct()
    present = dates.groupBy("retailer").agg(F.max("snapshot_date").alias("present_date"))
    previous = (dates.join(present, "retailer").where(F.col("snapshot_date") < F.col("present_date"))
                .groupBy("retailer", "present_date").agg(F.max("snapshot_date").alias("previous_date")))
    return previous.select("retailer", "previous_date", "present_date")


def split_sides(snapshot: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Previous and present rows of each retailer's comparison pair."""
    prev = snapshot.join(pairs.select("retailer", F.col("previous_date").alias("snapshot_date")),
                         ["retailer", "snapshot_date"], "left_semi")
    pres = snapshot.join(pairs.select("retailer", F.col("present_date").alias("snapshot_date")),
                         ["retailer", "snapshot_date"], "left_semi")
    return prev, pres


def stamp_report_window(snapshot: DataFrame) -> DataFrame:
    """Per retailer with two dates: the dates compared and the first and last capture times."""
    pairs = latest_two_dates(snapshot)
    prev, pres = split_sides(snapshot, pairs)
    start = prev.groupBy("retailer").agg(F.min("report_time").alias("report_time_from"))
    end = pres.groupBy("retailer").agg(F.max("report_time").alias("report_time_to"))
    return (pairs.join(start, "retailer", "left").join(end, "retailer", "left")
            .select("retailer", "previous_date", "present_date", "report_time_from", "report_time_to"))


def consecutive_pairs(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of every pair of consecutive snapshot dates of every retailer.

    Each row is tagged with its pair (``from_date``, ``to_date``): as the present
    side of the pair ending on its date and as the previous side of the pair
    starting on it.  The date order is a window over the distinct run dates of a
    retailer, a table of one row per run, which is sent to the rows.
    """
    from pyspark.sql import Window

    dates = snapshot.select("retailer", "snapshot_date").distinct()
    w = Window.partitionBy("retailer").orderBy("snapshot_date")
    runs = dates.select("retailer", "snapshot_date",
                        F.lag("snapshot_date").over(w).alias("_before"),
                        F.lead("snapshot_date").over(w).alias("_after"))
    prev = (snapshot.join(F.broadcast(runs.where(F.col("_after").isNotNull())), ["retailer", "snapshot_date"])
            .withColumn("from_date", F.col("snapshot_date")).withColumn("to_date", F.col("_after")))
    pres = (snapshot.join(F.broadcast(runs.where(F.col("_before").isNotNull())), ["retailer", "snapshot_date"])
            .withColumn("from_date", F.col("_before")).withColumn("to_date", F.col("snapshot_date")))
    return prev, pres
