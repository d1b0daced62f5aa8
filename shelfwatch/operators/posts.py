"""Post monitoring: latest polls against the stored post history.

A post is identified by its text, resolved date and page address; the link is
not compared.  Merging never deletes: rows of polled pages lose their new
flag, unseen posts are appended flagged new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions import text
from shelfwatch.functions.dates import resolve_post_date
from shelfwatch.operators import extract

POST_KEY = ["post_text", "post_date_refined", "page_url"]


def latest_polls(social_pages: DataFrame) -> DataFrame:
    """``capture_id`` of each page's latest poll with non-empty html (ties to the larger id)."""
    latest = (social_pages.where(extract.nonempty_html()).groupBy("page_url")
              .agg(F.max(F.struct("captured_at", "capture_id")).alias("_latest")))
    return latest.select(F.col("_latest.capture_id").alias("capture_id"))


def polled_pages(social_pages: DataFrame) -> DataFrame:
    """Pages with at least one poll of non-empty html, even one without posts."""
    return social_pages.where(extract.nonempty_html()).select("page_url").distinct()


def with_resolved_dates(posts: DataFrame) -> DataFrame:
    """Add ``post_date_refined`` from each post's label and capture time."""
    return posts.withColumn("post_date_refined", resolve_post_date(F.col("post_date"), F.col("captured_at")))


def same_post(left: DataFrame, right: DataFrame):
    """Whether rows of both sides are the same post."""
    return ((left["post_text"] == right["post_text"]) & (left["page_url"] == right["page_url"])
            & left["post_date_refined"].eqNullSafe(right["post_date_refined"]))


def unseen_posts(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch posts whose (text, resolved date, page) is in no history row; repeats kept.

    The history side is reduced to its distinct keys before the anti join, so
    repeated history rows never reach the shuffle twice.  Its texts grow with the
    history, so they are shuffled and never broadcast through the driver.
    """
    keys = history.select(*POST_KEY).distinct().hint("merge")
    return batch.join(keys, same_post(batch, keys), "left_anti").select(
        "capture_id", "card_idx", "post_text", "post_date", "post_date_refined", "post_url", "page", "page_url",
        "report_time")


def merge_post_history(history: DataFrame, unseen: DataFrame, polled: DataFrame) -> DataFrame:
    """History rows (flag cleared on polled pages) plus the unseen rows flagged new."""
    marks = polled.select("page_url", F.lit(True).alias("_polled"))
    old = (history.join(marks, "page_url", "left")
           .withColumn("if_new", F.when(F.col("_polled"), F.lit(0)).otherwise(F.col("if_new")).cast("int"))
           .select(*schemas.HISTORY_COLUMNS))
    new = unseen.select("post_text", "post_date", "post_date_refined", "post_url", "page", "page_url",
                        F.lit(1).alias("if_new"), "report_time").select(*schemas.HISTORY_COLUMNS)
    return old.unionByName(new)


def select_new_posts(merged: DataFrame, polled: DataFrame) -> DataFrame:
    """Rows flagged new on the pages just polled."""
    return merged.where(F.col("if_new") == 1).join(polled.select("page_url"), "page_url", "left_semi") \
        .select(*schemas.HISTORY_COLUMNS)


def post_headlines(history: DataFrame, width: int = 65) -> DataFrame:
    """Each stored post text with its headline."""
    return history.select("page_url", "post_url", "post_text",
                          text.headline(F.col("post_text"), width).alias("headline"))


def post_digest(unseen: DataFrame, profiles: DataFrame) -> DataFrame:
    """One digest per page with unseen posts in its latest poll."""
    return poll_digests(unseen, profiles).drop("capture_id")


def poll_digests(unseen: DataFrame, profiles: DataFrame) -> DataFrame:
    """One digest per poll with unseen posts: cover, count, page name, headlines and an
    HTML list of linked headlines with their raw date labels.

    The collected list holds the unseen posts of one poll, so it is bounded by the
    articles of one captured page.
    """
    item = F.struct(
        F.col("card_idx").alias("card_idx"),
        text.headline(F.col("post_text")).alias("headline"),
        F.concat(F.lit('<li><a href="'), text.html_escape(F.coalesce("post_url", F.lit(""))), F.lit('">'),
                 text.html_escape(text.headline(F.col("post_text"))), F.lit("</a> ("),
                 text.html_escape(F.coalesce("post_date", F.lit(""))), F.lit(")</li>")).alias("line"))
    grouped = unseen.groupBy("page_url", "capture_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.array_sort(F.collect_list(item)).alias("_items"))
    prof = profiles.select("capture_id", "page", "cover_url")
    out = grouped.join(prof, "capture_id", "left")
    cover = F.when(F.col("cover_url").isNotNull(),
                   F.concat(F.lit('<img src="'), text.html_escape(F.col("cover_url")), F.lit('"><br>'))) \
        .otherwise(F.lit(""))
    body = F.concat(cover, F.lit("<p>"), F.col("item_count").cast("string"), F.lit(" new post(s) on "),
                    text.html_escape(F.coalesce("page", F.lit(""))), F.lit("</p><ul>"),
                    F.array_join(F.transform("_items", lambda i: i["line"]), ""), F.lit("</ul>"))
    return out.select("capture_id", "page_url", "page", "cover_url", F.col("item_count").cast("bigint").alias("item_count"),
                      F.transform("_items", lambda i: i["headline"]).alias("headlines"), body.alias("body_html"))


def post_realerts(history: DataFrame) -> DataFrame:
    """Posts held under more than one resolved date, each of which alerted separately."""
    return (history.groupBy("page_url", "post_text").agg(
        F.count_distinct("post_date_refined").alias("n_dates"),
        F.min("post_date_refined").alias("first_date"),
        F.max("post_date_refined").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("report_time").alias("first_report"))
        .where(F.col("n_dates") >= 2))


def page_post_activity(history: DataFrame) -> DataFrame:
    """Posts per page and week (weeks start on Monday) from the stored history."""
    return (history.where(F.col("post_date_refined").isNotNull())
            .groupBy("page_url", F.trunc("post_date_refined", "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_url").alias("n_posts"),
                 F.count_if(F.col("if_new") == 1).alias("n_flagged")))


def approx_distinct_posts(history: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows per page, and a sketch estimate of its distinct post links.

    The HLL sketch keeps exact coupon lists while a page has few links and
    merges map-side, so the cost per page is bounded whatever its size.
    """
    return history.groupBy("page_url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("post_url", lg_config_k)).alias("posts"))


def post_cadence_alerts(history: DataFrame, factor: float = 2.0) -> DataFrame:
    """Weeks in which a page posted far more or far less than in the eight weeks before.

    A post counts once, in the week of its earliest date.  A page's calendar has every
    week from its first post to the last one over by the day of the latest report, also
    weeks without posts.  Weeks start on Monday.  A week stands out if its posts are more
    than ``factor`` times the median of the eight weeks before, or fewer than the median
    divided by it; ``burst`` tells the first case.
    """
    dated = history.groupBy("page_url", "post_url").agg(F.min("post_date_refined").alias("day")).where("day is not null")
    weekly = dated.groupBy("page_url", F.trunc("day", "week").alias("week_start")).agg(F.count("*").alias("posts"))
    latest = history.agg(F.trunc(F.date_sub(F.to_date(F.max("report_time")), 7), "week").alias("last"))
    weeks = weekly.groupBy("page_url").agg(F.min("week_start").alias("first")).withColumn("last", latest.scalar()).where("first <= last") \
        .select("page_url", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    calendar = weeks.join(weekly, ["page_url", "week_start"], "left").fillna(0, ["posts"])
    before = F.array_sort(F.collect_list("posts").over(Window.partitionBy("page_url").orderBy("week_start").rowsBetween(-8, -1)))
    judged = calendar.withColumn("_before", before).where(F.size("_before") == 8) \
        .withColumn("median", (F.get("_before", 3) + F.get("_before", 4)) / 2)
    burst = F.col("posts") > factor * F.col("median")
    return judged.where(burst | (F.col("posts") < F.col("median") / factor)).select("page_url", "week_start", "posts", "median", burst.alias("burst"))
