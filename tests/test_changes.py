"""Change rules, page cutoff and report laws on small hand-built snapshots."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import schemas
from shelfwatch.operators import captures, changes, reports

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)
T1 = dt.datetime(2024, 1, 8, 9, 0, 0)
D0, D1 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)


def snap(spark, rows, layout):
    """rows: (retailer, date, grammage, list, offer); one basepack and keyword throughout."""
    data = []
    for retailer, date, grammage, list_price, offer_price in rows:
        data.append((retailer, date, "soap", f"Soap {grammage}", "Soap", grammage,
                     None if list_price is None else Decimal(list_price),
                     None if offer_price is None else Decimal(offer_price), None,
                     T0 if date == D0 else T1, layout))
    schema = T.StructType(schemas.SNAPSHOT.fields + [T.StructField("layout", T.StringType())])
    return changes.with_dedupe_flag(spark.createDataFrame(data, schema))


CASES = {
    # name: (previous rows, present rows) as (grammage, list, offer) per layout profile
    "repriced": ([("100g", "50", None)], [("100g", "55", None)]),
    "offer starts": ([("100g", "50", None)], [("100g", "50", "45")]),
    "resized": ([("100g", "50", None)], [("90g", "50", None)]),
    "resized and repriced": ([("100g", "50", None)], [("90g", "55", None)]),
    "two sizes one price": ([("100g", "50", None), ("90g", "50", None)], [("100g", "50", None), ("90g", "50", None)]),
    "launch": ([], [("100g", "50", None)]),
    "delisting": ([("100g", "50", None)], []),
}

GROCERY_EXPECTED = {
    "repriced": [("price", "50.00", "55.00")],
    "offer starts": [("offer price", "", "45.00")],
    "resized": [("grammage", "100g", "90g"), ("new in results", "-", "-"), ("dropped from results", "-", "-")],
    "resized and repriced": [("new in results", "-", "-"), ("dropped from results", "-", "-")],
    "two sizes one price": [("grammage", "100g", "90g"), ("grammage", "90g", "100g")],
    "launch": [("new in results", "-", "-")],
    "delisting": [("dropped from results", "-", "-")],
}


def _marketplace(rows):
    # On the marketplace profile the list price falls back to the current price.
    return [(g, lp, off if off is not None else lp) for g, lp, off in rows]


MARKETPLACE_EXPECTED = {
    "repriced": [("price", "50.00", "55.00"), ("offer price", "50.00", "55.00")],
    "offer starts": [("offer price", "50.00", "45.00")],
    "resized": GROCERY_EXPECTED["resized"],
    "resized and repriced": GROCERY_EXPECTED["resized and repriced"],
    "two sizes one price": GROCERY_EXPECTED["two sizes one price"],
    "launch": GROCERY_EXPECTED["launch"],
    "delisting": GROCERY_EXPECTED["delisting"],
}


@pytest.mark.parametrize("layout,expected,shape", [("grocery", GROCERY_EXPECTED, lambda r: r),
                                                   ("marketplace", MARKETPLACE_EXPECTED, _marketplace)])
def test_rule_cases(spark, layout, expected, shape):
    prev_rows, pres_rows = [], []
    for i, (name, (before, after)) in enumerate(CASES.items()):
        prev_rows += [(f"r{i}", D0, *row) for row in shape(before)]
        pres_rows += [(f"r{i}", D1, *row) for row in shape(after)]
    prev, pres = snap(spark, prev_rows, layout), snap(spark, pres_rows, layout)
    log = changes.change_log(prev, pres, ["retailer"]).collect()
    for i, name in enumerate(CASES):
        got = Counter((r.attr_changed, r.attr_prev, r.attr_now) for r in log if r.retailer == f"r{i}")
        assert got == Counter(expected[name]), name
    launch = [r for r in log if r.retailer == "r5"][0]
    assert launch.report_time_from is None and launch.report_time_to == T1
    delisted = [r for r in log if r.retailer == "r6"][0]
    assert delisted.report_time_from == T0 and delisted.report_time_to is None
    resized = [r for r in log if r.retailer == "r2" and r.attr_changed == "grammage"][0]
    assert resized.grammage == "90g" and resized.report_time_from == T0


def test_repeated_rows_multiply_on_grocery_only(spark):
    before = [("r", D0, "100g", "50", None)] * 2
    after = [("r", D1, "100g", "55", None)] * 3
    for layout, want in (("grocery", 6), ("marketplace", 1)):
        prev, pres = snap(spark, before, layout), snap(spark, after, layout)
        assert changes.price_changes(prev, pres, ["retailer"]).count() == want


def test_null_keys_match_nothing_in_pair_rules_but_match_in_anti_rules(spark):
    before = [("r", D0, None, "50", None)]
    after = [("r", D1, None, "55", None)]
    prev, pres = snap(spark, before, "grocery"), snap(spark, after, "grocery")
    log = changes.change_log(prev, pres, ["retailer"]).collect()
    assert log == []


def test_swapping_snapshots_swaps_new_and_dropped(spark, sf001):
    from shelfwatch.plans import common
    prev, pres = common.stored_sides(spark, sf001)
    keys = ["retailer", "basepack", "grammage"]
    new = changes.new_listings(prev, pres, ["retailer"]).select(*keys).distinct()
    dropped_swapped = changes.dropped_listings(pres, prev, ["retailer"]).select(*keys).distinct()
    assert sorted(map(tuple, new.collect()), key=repr) == sorted(map(tuple, dropped_swapped.collect()), key=repr)


def test_summaries_add_up_to_the_log(spark, sf001):
    from shelfwatch.plans import common
    log = common.stored_change_log(spark, sf001)
    total = log.count()
    summary = reports.keyword_summary(log).agg(F.sum(F.col("changes_own") + F.col("changes_other"))).first()[0]
    by_type = reports.change_summary(log).agg(F.sum(F.col("changes_own") + F.col("changes_other"))).first()[0]
    assert total == summary == by_type
    sorted_log = reports.sort_changes(log)
    assert sorted_log.count() == total
    numbers = sorted_log.groupBy("retailer").agg(F.max("row_no").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.m == r.n for r in numbers)
    preview = reports.preview_changes(log).groupBy("retailer").count().collect()
    assert all(r["count"] <= 5 for r in preview)


def test_pivot_keeps_absent_pairs_null(spark):
    rows = [("r", "soap", "price", 1, 2), ("r", "soap", "new in results", 0, 3), ("r", "gel", "grammage", 4, 0)]
    summary = spark.createDataFrame(rows, "retailer string, keyword string, attr_changed string, "
                                          "changes_own bigint, changes_other bigint")
    got = {r.keyword: r for r in reports.keyword_pivot(summary).collect()}
    assert (got["soap"].own_price, got["soap"].other_price, got["soap"].own_new, got["soap"].own_offer) == (1, 2, 0, None)
    assert (got["gel"].own_grammage, got["gel"].other_grammage, got["gel"].own_price) == (4, 0, None)


def cards(spark, pages):
    """pages: {pg_no: [titles]}; keyword 'soap'; titles containing 'soap' are relevant."""
    rows = []
    for pg, titles in pages.items():
        for i, title in enumerate(titles, start=1):
            rows.append((100 + pg, i, "marketplace", "m", D1, "soap", pg, title))
    return spark.createDataFrame(rows, "capture_id bigint, card_idx int, layout string, retailer string, "
                                       "snapshot_date date, keyword string, pg_no int, title string")


@pytest.mark.parametrize("pages,kept", [
    ({1: ["soap a", "soap b"], 2: ["soap b", "soap c"], 3: ["soap a", "soap c"], 4: ["soap d"]}, {1, 2}),
    ({1: ["soap a"], 3: ["soap b"]}, {1}),
    ({1: ["gel", "cream"], 2: ["soap a"]}, set()),
    ({1: ["soap a", "gel"], 2: ["gel", "soap b"], 3: ["soap b"]}, {1, 2}),
    ({2: ["soap a"]}, set()),
])
def test_page_cutoff(spark, pages, kept):
    got = {r.pg_no for r in captures.novelty_cutoff(cards(spark, pages)).collect()}
    assert got == kept
    if kept:
        n_cards = sum(len(pages[p]) for p in kept)
        assert captures.novelty_cutoff(cards(spark, pages)).count() == n_cards


def test_running_position(spark):
    got = captures.running_position(cards(spark, {1: ["a", "b"], 2: ["c"], 3: ["d", "e"]})).collect()
    assert sorted((r.pg_no, r.card_idx, r.position) for r in got) == [(1, 1, 1), (1, 2, 2), (2, 1, 3), (3, 1, 4),
                                                                       (3, 2, 5)]


def test_chosen_capture_rule(spark):
    rows = [(1, "m", D1, "soap", 1, dt.datetime(2024, 1, 8, 9), "<html>a</html>"),
            (2, "m", D1, "soap", 1, dt.datetime(2024, 1, 8, 10), ""),
            (3, "m", D1, "soap", 1, dt.datetime(2024, 1, 8, 9), "<html>b</html>"),
            (4, "m", D1, "soap", 2, dt.datetime(2024, 1, 8, 9), None)]
    pages = spark.createDataFrame(rows, "capture_id bigint, retailer string, snapshot_date date, keyword string, "
                                        "pg_no int, captured_at timestamp_ntz, html string")
    assert [r.capture_id for r in captures.chosen_captures(pages).collect()] == [3]


def test_one_resized_product_at_two_prices_gives_one_row(spark):
    from decimal import Decimal

    def side(size, when):
        return [("m", "soap", "Bar", size, Decimal(p), Decimal(p), None, when, True) for p in (100, 120)]

    schema = ("retailer string, keyword string, basepack string, grammage string, list_price decimal(12,2), "
              "offer_price decimal(12,2), brand string, report_time timestamp_ntz, _dedupe boolean")
    import datetime as dt
    prev = spark.createDataFrame(side("100g", dt.datetime(2026, 1, 5)), schema)
    pres = spark.createDataFrame(side("90g", dt.datetime(2026, 1, 12)), schema)
    rows = changes.pack_size_changes(prev, pres, ["retailer"]).collect()
    assert [(r.attr_prev, r.attr_now) for r in rows] == [("100g", "90g")]
    many = changes._expand(spark.createDataFrame([(25_001,)], "n bigint"), changes.F.col("n"))
    assert many.count() == 25_001
