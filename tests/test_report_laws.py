"""Change reports and the weekly log against the change rules run on independently chosen sides."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwatch.operators import changes, listings
from shelfwatch.plans import captured, common, reports
from shelfwatch.sources.tables import Tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_layout_reports_match_rules_on_chosen_sides(spark, sf001):
    pages = pq.read_table(f"{sf001}/shop_pages.parquet", columns=["retailer", "snapshot_date"]).to_pylist()
    stored = pq.read_table(f"{sf001}/stored_listings.parquet", columns=["retailer", "snapshot_date"]).to_pylist()
    present = {}
    for p in pages:
        present[p["retailer"]] = max(present.get(p["retailer"], p["snapshot_date"]), p["snapshot_date"])
    previous = {}
    for s in stored:
        if s["retailer"] in present and s["snapshot_date"] < present[s["retailer"]]:
            previous[s["retailer"]] = max(previous.get(s["retailer"], s["snapshot_date"]), s["snapshot_date"])
    t = Tables(spark, sf001)
    snap = common.capture_snapshot(spark, sf001)
    pres_dates = spark.createDataFrame(list(present.items()), "retailer string, snapshot_date date")
    prev_dates = spark.createDataFrame(list(previous.items()), "retailer string, snapshot_date date")
    pres = changes.with_dedupe_flag(snap.join(pres_dates, ["retailer", "snapshot_date"], "left_semi"), t.storefronts)
    rows = listings.distinct_by_layout(listings.comparable_rows(t.stored_listings, t.storefronts))
    prev = changes.with_dedupe_flag(rows.join(prev_dates, ["retailer", "snapshot_date"], "left_semi"))
    expected = changes.change_log(prev, pres, ["retailer"])
    layouts = dict((r.retailer, r.layout) for r in t.storefronts.collect())
    for job, layout in ((reports.grocery_change_report, "grocery"), (reports.marketplace_change_report, "marketplace"),
                        (reports.darkstore_change_report, "darkstore")):
        mine = [r for r, lay in layouts.items() if lay == layout]
        assert _bag(job(spark, sf001)) == _bag(expected.where(F.col("retailer").isin(*mine))), layout


def test_weekly_pair_equals_its_own_comparison(spark, sf0001):
    weekly = captured.weekly_change_log(spark, sf0001)
    pair = weekly.select("retailer", "from_date", "to_date").distinct().orderBy("retailer", "to_date").first()
    t = Tables(spark, sf0001)
    snap = common.capture_snapshot(spark, sf0001)
    side = lambda d: changes.with_dedupe_flag(
        snap.where((F.col("retailer") == pair.retailer) & (F.col("snapshot_date") == d)), t.storefronts)
    alone = changes.change_log(side(pair.from_date), side(pair.to_date), ["retailer"])
    one = weekly.where((F.col("retailer") == pair.retailer) & (F.col("to_date") == pair.to_date)) \
        .drop("from_date", "to_date")
    assert _bag(one) == _bag(alone)
    assert weekly.where(F.col("from_date") >= F.col("to_date")).count() == 0


def test_digest_counts_match_reports(spark, sf001):
    counts = Counter()
    for job in (reports.grocery_change_report, reports.marketplace_change_report, reports.darkstore_change_report):
        counts.update(r.retailer for r in job(spark, sf001).collect())
    digest = reports.change_digest(spark, sf001).collect()
    fronts = {r.retailer for r in Tables(spark, sf001).storefronts.collect()}
    assert {d.retailer for d in digest} == fronts
    for d in digest:
        assert d.item_count == counts.get(d.retailer, 0)
        assert d.subject == f"CI {d.retailer}: " + (d.as_of.strftime("%d-%b-%y") if d.as_of else "")
        assert d.body_html.startswith("<table>") and d.body_html.endswith("</table>")


def test_report_files_hold_every_retailers_changes(spark, sf0001):
    files = {r.retailer: r for r in reports.export_report_files(spark, sf0001).collect()}
    log = reports.sink_change_report(spark, sf0001).collect()
    assert set(files) == {r.retailer for r in Tables(spark, sf0001).storefronts.collect()}
    for retailer, row in files.items():
        own = [r for r in log if r.retailer == retailer]
        assert (row.n_detail, row.n_own, row.n_keywords) == (len(own), sum(r.brand is not None for r in own), len({r.keyword for r in own}))
