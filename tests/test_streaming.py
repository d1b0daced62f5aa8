"""Streams give the batch results whatever the batch cuts, and survive a restart.

The social pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import extract, posts
from shelfwatch.plans import common
from shelfwatch.sources.tables import Tables
from shelfwatch.streaming.post_monitor import read_alerts, run_post_monitor
from shelfwatch.streaming.snapshots import run_snapshot_stream


def _write_files(folder, table: pa.Table, cuts):
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(cuts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _page(posts_html):
    return ('<html><body><img data-imgperflogname="profileCoverPhoto" src="c.jpg">'
            + "".join(f'<div role="article"><strong>Acme</strong><a class="when" aria-label="{d}" '
                      f'href="https://s.example/p/{i}?q=1">x</a><div class="caption">{t}</div></div>'
                      for i, t, d in posts_html) + "</body></html>")


POLLS = [
    (1, "pa", dt.datetime(2026, 9, 1, 10), _page([(1, "one", "1 h"), (2, "two", "2 d")])),
    (2, "pb", dt.datetime(2026, 9, 1, 11), _page([(7, "seven", "5 March 2026")])),
    (3, "pa", dt.datetime(2026, 9, 2, 10), _page([(1, "one", "1 h"), (3, "three", "3 h"), (3, "three", "3 h")])),
    (4, "pa", dt.datetime(2026, 9, 2, 10), _page([(1, "one", "1 h"), (3, "three", "3 h"), (3, "three", "3 h")])),
    (5, "pb", dt.datetime(2026, 9, 3, 9), None),
    (6, "pb", dt.datetime(2026, 9, 2, 23), _page([(8, "eight", "Yesterday at 10:00"), (9, "nine", "")])),
    (7, "pa", dt.datetime(2026, 9, 4, 8), _page([(4, "four", "1 d"), (1, "one", "1 h")])),
]


def _polls_table():
    return pa.table({"capture_id": pa.array([p[0] for p in POLLS], pa.int64()),
                     "page_url": [p[1] for p in POLLS],
                     "captured_at": pa.array([p[2] for p in POLLS], pa.timestamp("us")),
                     "html": [p[3] for p in POLLS]})


def _poll_by_poll(spark, history):
    """Brute force: merge every poll in capture id order with the batch operators."""
    for capture_id, page, at, html in POLLS:
        if not html:
            continue
        poll = spark.createDataFrame([(capture_id, page, at, html)], schemas.SOCIAL_PAGES)
        batch = posts.with_resolved_dates(extract.extract_posts(extract.social_records(poll)))
        unseen = posts.unseen_posts(batch, history)
        history = posts.merge_post_history(history, unseen, poll.select("page_url"))
        history = spark.createDataFrame(history.collect(), schemas.POST_HISTORY)
    return history


def _initial(spark):
    rows = [("one\n", "1 h", dt.date(2026, 9, 1), "https://s.example/p/1", "Acme", "pa", 1, dt.datetime(2026, 8, 1)),
            ("old\n", "x", None, "https://s.example/p/0", "Acme", "pc", 1, dt.datetime(2026, 8, 1))]
    return spark.createDataFrame(rows, schemas.POST_HISTORY)


def test_post_stream_matches_poll_by_poll(spark, tmp_path):
    expected = Counter(map(tuple, _poll_by_poll(spark, _initial(spark)).collect()))
    table = _polls_table()
    for label, cuts in {"one batch": [(0, 7)], "uneven": [(0, 2), (2, 3), (3, 7)],
                        "singles": [(i, i + 1) for i in range(7)]}.items():
        base = tmp_path / label.replace(" ", "_")
        _write_files(str(base / "in"), table, cuts)
        stream = spark.readStream.schema(schemas.SOCIAL_PAGES).option("maxFilesPerTrigger", 1).parquet(
            str(base / "in"))
        got = run_post_monitor(spark, stream, _initial(spark), str(base / "state"), str(base / "outbox"),
                               str(base / "ckpt"))
        assert Counter(map(tuple, got.collect())) == expected, label
        alerts = spark.read.parquet(str(base / "outbox")).select("topic", "item_count")
        assert sorted(map(tuple, alerts.collect())) == [
            ("pa poll 1", 1), ("pa poll 3", 3), ("pa poll 7", 2), ("pb poll 2", 1), ("pb poll 6", 2)], label
        stored = sorted((r.capture_id, r.captured_at, r.page, r.headlines) for r in read_alerts(spark, str(base / "state")).collect())
        assert stored == [(i, POLLS[i - 1][2], "Acme", texts) for i, texts in (
            (1, ["two\n"]), (2, ["seven\n"]), (3, ["one\n", "three\n", "three\n"]), (6, ["eight\n", "nine\n"]), (7, ["four\n", "one\n"]))], label


def test_post_stream_restart_and_retry_outbox(spark, tmp_path):
    expected = Counter(map(tuple, _poll_by_poll(spark, _initial(spark)).collect()))
    table = _polls_table()
    base = tmp_path / "restart"
    _write_files(str(base / "in"), table, [(0, 3)])
    args = (_initial(spark), str(base / "state"), str(base / "outbox"), str(base / "ckpt"))
    reader = lambda: spark.readStream.schema(schemas.SOCIAL_PAGES).option("maxFilesPerTrigger", 1) \
        .parquet(str(base / "in"))
    run_post_monitor(spark, reader(), *args)
    for i, (lo, hi) in enumerate([(3, 5), (5, 7)], start=1):
        path = str(base / "in" / f"part-late-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_800_000_000 + i, 1_800_000_000 + i))
    got = run_post_monitor(spark, reader(), *args)
    assert Counter(map(tuple, got.collect())) == expected
    outbox = spark.read.parquet(str(base / "outbox"))
    assert outbox.groupBy("run_id", "topic").count().where(F.col("count") > 1).count() == 0


def test_recapture_without_cards_empties_its_partition(spark, tmp_path):
    """A made-up darkstore page is captured again, later, with no product left."""
    day = dt.date(2026, 9, 7)
    card = ('<div class="box-flex product-card-attributes"><p class="product-card-name">Soap 1kg</p>'
            '<span class="product-card-price">Tk 10</span></div>')
    pages = pa.table({
        "capture_id": pa.array([1, 2, 3], pa.int64()), "retailer": ["a", "b", "a"], "snapshot_date": [day] * 3,
        "keyword": ["soap"] * 3, "pg_no": pa.array([1] * 3, pa.int32()), "page_url": ["u"] * 3,
        "captured_at": pa.array([dt.datetime(2026, 9, 7, h) for h in (8, 8, 9)], pa.timestamp("us")),
        "html": [f"<html>{card}</html>", f"<html>{card}</html>", "<html>nothing found</html>"]})
    fronts = spark.createDataFrame([("a", "darkstore"), ("b", "darkstore")], "retailer string, layout string")
    brands = spark.createDataFrame([(1, "Dove")], "priority int, brand string")
    for label, cuts in {"one": [(0, 3)], "two": [(0, 2), (2, 3)]}.items():
        base = tmp_path / label
        _write_files(str(base / "in"), pages, cuts)
        stream = spark.readStream.schema(schemas.SHOP_PAGES).option("maxFilesPerTrigger", 1).parquet(str(base / "in"))
        got = run_snapshot_stream(spark, stream, fronts, brands, str(base / "state"), str(base / "table"), str(base / "ckpt"))
        assert [(r.retailer, r.sku) for r in got.collect()] == [("b", "Soap 1kg")], label


def test_snapshot_stream_matches_batch(spark, sf0001, tmp_path):
    expected = Counter(map(tuple, common.capture_snapshot(spark, sf0001).collect()))
    table = pq.read_table(f"{sf0001}/shop_pages.parquet").sort_by("capture_id")
    n = table.num_rows
    t = Tables(spark, sf0001)
    base = tmp_path / "snap"
    _write_files(str(base / "in"), table, [(0, n // 3), (n // 3, n // 2)])
    reader = lambda: spark.readStream.schema(schemas.SHOP_PAGES).option("maxFilesPerTrigger", 1) \
        .parquet(str(base / "in"))
    args = (t.storefronts, t.brand_list, str(base / "state"), str(base / "table"), str(base / "ckpt"))
    run_snapshot_stream(spark, reader(), *args)
    path = str(base / "in" / "part-late.parquet")
    pq.write_table(table.slice(n // 2), path)
    os.utime(path, (1_800_000_000, 1_800_000_000))
    got = run_snapshot_stream(spark, reader(), *args)
    assert Counter(map(tuple, got.collect())) == expected
