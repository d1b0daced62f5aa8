"""Products across shops and runs against plain versions; all listings are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import defaultdict
from decimal import Decimal as D

import pytest

from shelfwatch.functions.amounts import with_amount
from shelfwatch.operators import products

SNAPSHOT = ("retailer string, snapshot_date date, keyword string, basepack string, grammage string, "
            "list_price decimal(12,2), offer_price decimal(12,2), brand string")
SHOPS = {"r1": "alpha", "r2": "alpha", "r3": "beta", "r4": "gamma"}
RUNS = [dt.date(2026, 8, 3) + dt.timedelta(7 * k) for k in range(4)]

SIZES = {
    "1kg": (1000, "g"), "1 KG": (1000, "g"), "1000 gm": (1000, "g"), "১.৫ k.g": (1500, "g"), "0.5 oz": (D("14.175"), "g"), "0.00005g": (D("0.0001"), "g"),
    "2 Ltr.": (2000, "ml"), " 75\tml ": (75, "ml"), "1L": (1000, "ml"), "４ Sachets": (4, "pc"), "0 pcs": (0, "pc"), "99999999999999 g": (99999999999999, "g"),
    "99999999999999 kg": None, ".g": None, "500±5ml": None, "2+1pcs": None, "not found": None, "": None, "1.g": None, "5 rolls": None, "1kg\n1": None,
}


def test_pack_amounts(spark):
    rows = with_amount(spark.createDataFrame([(s,) for s in [*SIZES, None]], "grammage string")).collect()
    got = {r.grammage: (r.amount, r.unit) for r in rows}
    assert got == {s: want or (None, None) for s, want in [*SIZES.items(), (None, None)]}


@pytest.fixture(scope="module")
def listings():
    pick = random.Random(4)
    words = ["soap", "herbal", "lemon", "fresh", "soft", "care", "gold", "mild", "neem", "milk"]
    out = []
    for _ in range(1500):
        # One brand name opens most products.
        name = [pick.choices(["Glow", "Zest", "É-Clat"], [8, 1, 1])[0], *pick.sample(words, pick.choice([0, 1, 3, 5, 6]))]
        name = pick.choice([" ".join, " - ".join])([w.upper() if pick.random() < 0.2 else w for w in name])
        size = pick.choice(["100g", "100 GM", "0.1 kg", "90 g", "75 ml", "not found", None, "2+1 pcs"])
        price = pick.choice([None, D(pick.randrange(0, 90))])
        out.append((pick.choice(list(SHOPS)), pick.choice(RUNS), pick.choice(["soap", "Soap"]), pick.choice([name, name, "!!", None]), size,
                    D(pick.randrange(40, 120)), price, pick.choice([None, "Glow"])))
    return out + out[:40]


@pytest.fixture(scope="module")
def snapshot(spark, listings):
    return spark.createDataFrame(listings, SNAPSHOT)


@pytest.fixture(scope="module")
def storefronts(spark):
    return spark.createDataFrame(list(SHOPS.items()), "retailer string, shop string")


def size_of(text):
    return {"100g": (D(100), "g"), "100 GM": (D(100), "g"), "0.1 kg": (D(100), "g"), "90 g": (D(90), "g"), "75 ml": (D(75), "ml")}.get(text)


def test_match_products(snapshot, storefronts, listings):
    known = {(SHOPS[r[0]], r[3], r[4]) for r in listings if r[3] and size_of(r[4])}
    described = [(p, size_of(p[2]), re.findall(r"\w+", p[1].lower())) for p in known]
    want = {}
    for a, size_a, words_a in described:
        for b, size_b, words_b in described:
            if a[0] < b[0] and size_a == size_b and words_a[:1] == words_b[:1] != []:
                common, either = len({*words_a} & {*words_b}), len({*words_a} | {*words_b})
                if 10 * common >= 8 * either:
                    want[a + b] = common / either
    rows = products.match_products(snapshot, storefronts).collect()
    assert len(rows) == len(want) > 100
    assert {tuple(r)[:6]: r.similarity for r in rows} == pytest.approx(want)


def test_hidden_price_rises(spark):
    pick = random.Random(9)
    listings = [(pick.choice(["r1", "r2"]), pick.choice(RUNS), "soap", f"name {pick.randrange(25)}", pick.choice(["100g", "0.1 kg", "90 g", "75 ml", "2+1 pcs"]),
                 D(pick.randrange(40, 120)), pick.choice([None, D(pick.randrange(0, 90))]), None) for _ in range(350)]
    snapshot = spark.createDataFrame(listings, SNAPSHOT)
    runs, sold = defaultdict(set), defaultdict(dict)
    for retailer, day, _, name, size, listed, offer, _ in listings:
        runs[retailer].add(day)
        price = min(p for p in (listed, offer) if p is not None)
        if name and size_of(size) and price > 0:
            key = (name, *reversed(size_of(size)))
            sold[retailer, day][key] = min(price, sold[retailer, day].get(key, price))
    want = {}
    for retailer, days in runs.items():
        for before, day in zip(sorted(days), sorted(days)[1:]):
            old, new = sold[retailer, before], sold[retailer, day]
            for a in old.keys() - new.keys():
                for b in new.keys() - old.keys():
                    if a[:2] == b[:2] and b[2] < a[2] and new[b] / b[2] > old[a] / a[2]:
                        want[retailer, before, day, *a[:2], a[2], b[2], old[a], new[b]] = float(new[b] / b[2] / (old[a] / a[2]) - 1)
    rows = products.hidden_price_rises(snapshot).collect()
    assert len(rows) == len(want) > 3
    assert {tuple(r)[:9]: r.rise for r in rows} == pytest.approx(want)


def test_price_index(snapshot, storefronts, listings):
    prices = defaultdict(lambda: defaultdict(dict))
    for retailer, day, keyword, name, size, listed, offer, _ in listings:
        price = listed if offer is None else offer
        if price > 0:
            run, item = prices[SHOPS[retailer], keyword][day], (retailer, name, size)
            run[item] = min(price, run.get(item, price))
    want = {}
    for search, by_day in prices.items():
        index, before = 100.0, {}
        for day in sorted(by_day):
            ratios = [float(p / before[i]) for i, p in by_day[day].items() if i in before]
            link = math.prod(ratios) ** (1 / len(ratios)) if ratios else 1.0
            index, before = index * link, by_day[day]
            want[(*search, day)] = (len(ratios), pytest.approx(link), pytest.approx(index))
    rows = products.price_index(snapshot, storefronts).collect()
    assert len(rows) == len(want)
    assert all(want[tuple(r)[:3]] == tuple(r)[3:] for r in rows)


def test_doubled_prices_double_the_index(spark, storefronts):
    # Made-up items: one is there in both runs, the others in one only.
    rows = [("r1", RUNS[0], "soap", "a", None, D(10), None, None), ("r1", RUNS[1], "soap", "a", None, D(20), None, None),
            ("r1", RUNS[0], "soap", "b", None, D(1), None, None), ("r1", RUNS[1], "soap", "c", None, D(999), None, None)]
    got = products.price_index(spark.createDataFrame(rows, SNAPSHOT), storefronts).orderBy("snapshot_date").collect()
    assert [r.price_index for r in got] == pytest.approx([100, 200])


def test_offer_depth_trend(snapshot, listings):
    ratios = defaultdict(dict)
    for retailer, day, _, name, size, listed, offer, brand in listings:
        if brand:
            ratio = float(offer / listed) if offer is not None and offer < listed else 1.0
            own = ratios[retailer, brand, day]
            own[name, size] = min(ratio, own.get((name, size), 1.0))
    rows = products.offer_depth_trend(snapshot).collect()
    assert len(rows) == len(ratios)
    for r in rows:
        own = list(ratios[r.retailer, r.brand, r.snapshot_date].values())
        assert (r.n_products, r.n_on_offer) == (len(own), sum(x < 1 for x in own))
        assert (r.mean_ratio, r.deepest_ratio) == (pytest.approx(sum(own) / len(own)), pytest.approx(min(own)))


BRANDS = [(1, "Glow"), (2, "Zest"), (3, "Soft")]


def brand_of(title):
    named = [p for p, b in BRANDS if b.lower() + " " in title.lower()]
    return max(named, default=None)


def test_stock_outs(spark):
    pick = random.Random(2)
    buttons = ["Out of stock", " OUT of Stock ", "Add", None, ""]
    rows = [("r1", pick.choice(RUNS), pick.choice(["Glow bar", "Zest Soft bar", "bar", "", None]), pick.choice(["1 kg", None]), pick.choices(buttons, [5, 5, 1, 1, 1])[0]) for _ in range(60)]
    cards = spark.createDataFrame(rows, "retailer string, snapshot_date date, title string, quantity string, buy_text string")
    gone = defaultdict(list)
    for _, day, title, quantity, button in rows:
        if title:
            gone[day, title, quantity].append((button or "").strip().lower() == "out of stock")
    want = defaultdict(lambda: [0, 0])
    for (day, title, _), marks in gone.items():
        counts = want[day, dict(BRANDS).get(brand_of(title))]
        counts[0] += 1
        counts[1] += all(marks)
    got = products.stock_outs(cards, spark.createDataFrame(BRANDS, "priority int, brand string")).collect()
    assert {(r.snapshot_date, r.brand): [r.n_products, r.n_sold_out] for r in got} == want and sum(n for _, n in want.values()) > 0


def test_keyword_rank_changes(spark):
    pick = random.Random(5)
    rows = [("r1", pick.choice(["soap", "Soap"]), pick.choice(RUNS), pick.choice(["Glow bar", "Zest bar", "Zest Soft bar", "bar", "", None]), pick.choice(["bar", "big bar"]),
             pick.choice(["1 kg", None]), pick.randrange(1, 50)) for _ in range(70)]
    cards = spark.createDataFrame(rows, "retailer string, keyword string, snapshot_date date, title string, basepack string, grammage string, position int")
    places, named = defaultdict(lambda: defaultdict(dict)), {}
    for _, keyword, day, title, *product, position in rows:
        if title:
            product = tuple(product)
            places[keyword][day][product] = min(position, places[keyword][day].get(product, 99))
            named[keyword, day, product] = max(brand_of(title) or 0, named.get((keyword, day, product), 0))
    want = set()
    for keyword, days in places.items():
        for a, b in zip(sorted(days), sorted(days)[1:]):
            for product in days[a].keys() | days[b].keys():
                old, new = days[a].get(product), days[b].get(product)
                brand = max(named.get((keyword, day, product), 0) for day in (a, b))
                want.add(("r1", keyword, a, b, *product, dict(BRANDS).get(brand), old, new, new - old if old and new else None))
    got = list(map(tuple, products.keyword_rank_changes(cards, spark.createDataFrame(BRANDS, "priority int, brand string")).collect()))
    assert set(got) == want and len(got) == len(want)
    brands = [r[6] for r in got]
    assert None not in brands[:len(brands) - brands.count(None)]


def test_brand_price_gap(spark, snapshot, storefronts, listings):
    amounts = {r.grammage: (r.amount, r.unit) for r in with_amount(snapshot.select("grammage").distinct()).collect()}
    items = defaultdict(lambda: defaultdict(list))
    for retailer, day, keyword, basepack, size, full, offer, brand in listings:
        amount, unit = amounts[size]
        price = min(p for p in (full, offer) if p is not None)
        if amount and price > 0:
            items[SHOPS[retailer], day, keyword, unit, brand][retailer, basepack, amount].append(price)
    medians = {k: (len(v), statistics.median(float(min(p)) / float(item[2]) for item, p in v.items())) for k, v in items.items()}
    want = {k: (*m, *medians.get((*k[:4], None), (0, None))) for k, m in medians.items() if k[4]}
    got = products.brand_price_gap(snapshot, storefronts).collect()
    assert len(got) == len(want) > 20
    for r in got:
        n, price, n_rivals, rival = want[tuple(r[:5])]
        assert (r.n_items, r.n_rivals) == (n, n_rivals) and r.unit_price == pytest.approx(price)
        assert (r.rival_price, r.gap) == ((None, None) if rival is None else (pytest.approx(rival), pytest.approx(price / rival - 1)))
