"""Post history: unseen posts, merging laws, digests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import posts
from shelfwatch.plans import posts as post_jobs

AT = dt.datetime(2026, 9, 20, 12, 0)


def history(spark, rows):
    return spark.createDataFrame(rows, schemas.POST_HISTORY)


def batch(spark, rows):
    return spark.createDataFrame(rows, "capture_id bigint, card_idx int, post_text string, post_date string, "
                                       "post_date_refined date, post_url string, page string, page_url string, "
                                       "report_time timestamp_ntz")


# Made-up posts of two made-up pages.
HIST = [
    ("hello\n", "1 d", dt.date(2026, 9, 19), "u/1", "A", "pa", 1, AT),
    ("undated\n", "Just now", None, "u/2", "A", "pa", 0, AT),
    ("other\n", "2 d", dt.date(2026, 9, 18), "u/3", "B", "pb", 1, AT),
]
BATCH = [
    (5, 1, "hello\n", "1 d", dt.date(2026, 9, 19), "u/other-link", "A", "pa", AT),
    (5, 2, "undated\n", "Just now", None, "u/2", "A", "pa", AT),
    (5, 3, "fresh\n", "3 h", dt.date(2026, 9, 20), "u/9", "A", "pa", AT),
    (5, 4, "fresh\n", "3 h", dt.date(2026, 9, 20), "u/9", "A", "pa", AT),
    (5, 5, "hello\n", "1 d", dt.date(2026, 9, 18), "u/1", "A", "pa", AT),
]


def test_unseen_compares_text_date_page_not_link(spark):
    got = posts.unseen_posts(batch(spark, BATCH), history(spark, HIST)).collect()
    assert sorted(r.card_idx for r in got) == [3, 4, 5]


def test_history_texts_are_not_sent_through_the_driver(spark):
    plan = posts.unseen_posts(batch(spark, BATCH), history(spark, HIST))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_merge_keeps_everything_and_resets_polled_pages(spark):
    hist = history(spark, HIST)
    polled = spark.createDataFrame([("pa",)], "page_url string")
    unseen = posts.unseen_posts(batch(spark, BATCH), hist)
    merged = posts.merge_post_history(hist, unseen, polled)
    rows = merged.collect()
    assert len(rows) == len(HIST) + 3
    assert Counter((r.page_url, r.if_new) for r in rows) == Counter({("pa", 0): 2, ("pa", 1): 3, ("pb", 1): 1})
    assert posts.select_new_posts(merged, polled).count() == 3

    again = posts.merge_post_history(merged, posts.unseen_posts(batch(spark, BATCH), merged), polled)
    assert again.count() == merged.count()
    assert again.where((F.col("page_url") == "pa") & (F.col("if_new") == 1)).count() == 0


def test_post_digest_counts_and_orders(spark):
    unseen = batch(spark, [BATCH[3], BATCH[2], BATCH[4]])
    profile = spark.createDataFrame([(5, "pa", AT, "c.jpg", "A <b>")],
                                    "capture_id bigint, page_url string, captured_at timestamp_ntz, "
                                    "cover_url string, page string")
    d = posts.post_digest(unseen, profile).collect()
    assert len(d) == 1 and d[0].item_count == 3 and d[0].page == "A <b>" and d[0].cover_url == "c.jpg"
    assert d[0].headlines == ["fresh\n", "fresh\n", "hello\n"]
    assert "A &lt;b&gt;" in d[0].body_html and "<b>" not in d[0].body_html


def test_monitor_run_rerun_adds_nothing(spark, sf001):
    first = post_jobs.post_monitor_run(spark, sf001)
    n = first.count()
    second = post_jobs.post_monitor_run(spark, sf001)
    assert second.count() == n
    merged = post_jobs.merge_post_history(spark, sf001)
    assert Counter(map(tuple, second.collect())) == Counter(map(tuple, merged.collect()))


def test_history_load_declares_schema(spark, sf001, tmp_path):
    loaded = post_jobs.load_post_history(spark, sf001)
    assert loaded.schema == schemas.POST_HISTORY
    from shelfwatch.sources.tables import read_post_history
    empty = read_post_history(spark, str(tmp_path / "absent"))
    assert empty.count() == 0 and empty.schema == schemas.POST_HISTORY


def test_sources_for_saved_files(spark, tmp_path, sf0001):
    from shelfwatch.sources.tables import read_html_files, read_sheet_export
    # Made-up saved page.
    (tmp_path / "a.html").write_text("<html><body><div role=\"article\">x</div></body></html>", encoding="utf-8")
    (tmp_path / "skip.txt").write_text("not a page", encoding="utf-8")
    pages = read_html_files(spark, str(tmp_path)).collect()
    assert len(pages) == 1 and pages[0].html.startswith("<html>") and pages[0].page_url.endswith("a.html")
    sheet = spark.read.parquet(f"{sf0001}/stored_listings.parquet")
    out = str(tmp_path / "sheet_csv")
    sheet.write.option("header", "true").csv(out)
    back = read_sheet_export(spark, out)
    assert back.schema == schemas.STORED_LISTINGS and back.count() == sheet.count()
