"""Capture jobs on the real pages against plain-Python walks over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq

from shelfwatch.functions.html import extract
from shelfwatch.operators import captures
from shelfwatch.operators.extract import LAYOUT_TEXT_FIELDS, SHOP_SPECS, SOCIAL_SPECS, shop_records
from shelfwatch.plans import captured, posts


def _tables(root):
    pages = pq.read_table(f"{root}/shop_pages.parquet").to_pylist()
    layouts = {r["retailer"]: r["layout"] for r in pq.read_table(f"{root}/storefronts.parquet").to_pylist()}
    return pages, layouts


def test_validate_captures(spark, sf001):
    pages, layouts = _tables(sf001)
    names = [s.name for s in SHOP_SPECS]
    latest = {}
    for p in pages:
        if p["html"]:
            key = (p["retailer"], p["snapshot_date"], p["keyword"], p["pg_no"])
            latest[key] = max(latest.get(key, (p["captured_at"], p["capture_id"])), (p["captured_at"], p["capture_id"]))
    want = {}
    for p in pages:
        html = p["html"]
        key = (p["retailer"], p["snapshot_date"], p["keyword"], p["pg_no"])
        if html is None:
            reason = "missing html"
        elif html.strip() == "":
            reason = "empty html"
        elif p["retailer"] not in layouts:
            reason = "unknown retailer"
        elif not re.sub(r"\s+$", "", html).lower().endswith("</html>"):
            reason = "truncated"
        elif not any(s == names.index(layouts[p["retailer"]]) for s, _, _ in extract(html, SHOP_SPECS)):
            reason = "no cards"
        elif (p["captured_at"], p["capture_id"]) < latest[key]:
            reason = "superseded"
        else:
            continue
        want[p["capture_id"]] = reason
    got = {r.capture_id: r.reason for r in captured.validate_captures(spark, sf001).collect()}
    assert got == want


def test_selector_drift(spark, sf001):
    pages, layouts = _tables(sf001)
    names = [s.name for s in SHOP_SPECS]
    count = Counter()
    for p in pages:
        layout = layouts.get(p["retailer"])
        if layout is None or not re.sub(r"\s+$", "", p["html"] or "").lower().endswith("</html>"):
            continue
        cards = [values for s, _, values in extract(p["html"], SHOP_SPECS) if names[s] == layout]
        spec = [f.name for f in SHOP_SPECS[names.index(layout)].fields]
        run = layout, p["snapshot_date"]
        count[*run, "card", "n"] += 1
        count[*run, "card", "found"] += bool(cards)
        for field, column in LAYOUT_TEXT_FIELDS[layout]:
            count[*run, field, "n"] += len(cards)
            count[*run, field, "found"] += sum(c[spec.index(column)] is not None for c in cards)
    want, last = {}, {}
    for layout, day, field in sorted({k[:3] for k in count}):
        n, found = count[layout, day, field, "n"], count[layout, day, field, "found"]
        share, before = found / n if n else None, last.get((layout, field))
        want[layout, day, field] = n, found, share, None if None in (share, before) else share - before
        last[layout, field] = share
    got = {(r.layout, r.snapshot_date, r.field): (r.n, r.n_found, r.share, r.change) for r in captured.selector_drift(spark, sf001).collect()}
    assert got == want


def test_a_field_that_left_the_markup_shows(spark):
    # Made-up shop pages: the second run calls its prices by another name.
    page = '<div class="product"><div class="name">Soap</div><div class="{}"></div></div></HTML> \n'
    days = [dt.date(2026, 9, 14), dt.date(2026, 9, 21)]
    rows = [(i, "a", day, "soap", 1, dt.datetime(2026, 9, 21), page.format(name)) for i, (day, name) in enumerate(zip(days, ("price", "cost")))]
    shops = spark.createDataFrame(rows, "capture_id long, retailer string, snapshot_date date, keyword string, pg_no int, captured_at timestamp_ntz, html string")
    fronts = spark.createDataFrame([("a", "grocery")], "retailer string, layout string")
    drift = captures.selector_drift(shop_records(shops, fronts, headers=True))
    got = {(r.snapshot_date, r.field): (r.share, r.change) for r in drift.collect()}
    assert got[days[0], "price_text"] == (1.0, None) and got[days[1], "price_text"] == (0.0, -1.0)
    assert got[days[1], "card"] == got[days[1], "title"] == (1.0, 0.0)


def test_card_extractors_on_real_pages(spark, sf001):
    pages, layouts = _tables(sf001)
    names = [s.name for s in SHOP_SPECS]
    want = Counter()
    for p in pages:
        layout = layouts.get(p["retailer"])
        if not p["html"] or layout is None:
            continue
        for s, idx, values in extract(p["html"], SHOP_SPECS):
            if names[s] == layout:
                want[(p["capture_id"], idx, layout, values[0])] += 1
    got = Counter()
    for job, layout in ((captured.extract_grocery_cards, "grocery"), (captured.extract_marketplace_cards, "marketplace"),
                        (captured.extract_darkstore_cards, "darkstore")):
        for r in job(spark, sf001).collect():
            got[(r.capture_id, r.card_idx, layout, r.title)] += 1
    assert got == want
    assert captured.union_captures(spark, sf001).count() == sum(want.values())


def test_posts_on_real_pages(spark, sf001):
    rows = pq.read_table(f"{sf001}/social_pages.parquet").to_pylist()
    want = Counter()
    for p in rows:
        if not p["html"]:
            continue
        for s, idx, values in extract(p["html"], SOCIAL_SPECS):
            if s != 0:
                continue
            page, label, text, href, caption, tags = values
            if href:
                post_text = ((caption or "") + "\n" + (tags or "")).replace("'", "")
                date = label if label else text
                want[(p["capture_id"], idx, page, date, href.split("?")[0], post_text)] += 1
    got = Counter((r.capture_id, r.card_idx, r.page, r.post_date, r.post_url, r.post_text)
                  for r in posts.extract_posts(spark, sf001).collect())
    assert got == want


def _resolve(label, at):
    import datetime as dt
    if label is None:
        return None
    rest = label.split(" at")[0]
    words = rest.split()
    if not words:
        return None
    last = words[-1]
    if len(last) == 1:
        m = re.match(r"^\s*([0-9]{1,9})\s+([smhdw])\s*$", rest)
        if not m:
            return None
        unit = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}[m.group(2)]
        return (at + dt.timedelta(hours=6) - dt.timedelta(seconds=int(m.group(1)) * unit)).date()
    text = rest if re.fullmatch(r"[0-9]+", last) else f"{rest} {at.year}"
    try:
        return dt.datetime.strptime(text, "%d %B %Y").date()
    except ValueError:
        return None


def test_post_dates_on_real_labels(spark, data_dir):
    for folder in [f for f in ("sf0.01", "odd") if (data_dir / f).exists()]:
        root = str(data_dir / folder)
        got = posts.resolve_post_dates(spark, root).collect()
        assert got, folder
        for r in got:
            assert r.post_date_refined == _resolve(r.post_date, r.captured_at), (folder, r.post_date)
