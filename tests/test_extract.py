"""HTML record extraction: exact round trips and malformed markup.

All page content here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from event_parser import extract_by_events
from shelfwatch.functions.html import Field, RecordSpec, Selector, css, extract
from shelfwatch.operators import extract as ex

AT = dt.datetime(2026, 9, 21, 9, 30, 15, 123456)

# Made-up product rows: (title, size, list price text, discounted text).
GROCERY_ROWS = [
    ("Dove Soap", "100 gm", "৳ 1,050", "৳ 990"),
    ("Rose &amp; Milk Wash", "200 ml", "৳ 120.5", None),
    ("Tea", None, "৳ ১২০", None),
]


def _page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><script>var a = '<div class=\"product\">';</script>" \
           f"</head><body><main>{body}</main></body></html>"


def _grocery_card(title, size, price, discounted):
    parts = [f'<div class="product extra"><div class="name">{title}</div>']
    if size is not None:
        parts.append(f'<div class="subText">{size}</div>')
    if discounted is not None:
        parts.append(f'<div class="discountedPrice"><span>{discounted}</span></div>')
    parts.append(f'<div class="price"><span>{price}</span></div><p class="buyText">Add</p></div>')
    return "".join(parts)


def _captures(spark, rows):
    return spark.createDataFrame(rows, "capture_id bigint, retailer string, snapshot_date date, keyword string, "
                                       "pg_no int, page_url string, captured_at timestamp_ntz, html string")


def _fronts(spark):
    return spark.createDataFrame([("g1", "grocora", "grocery", "x", dt.date(2024, 1, 1)),
                                  ("m1", "marketvale", "marketplace", "x", dt.date(2024, 1, 1)),
                                  ("d1", "quikbin", "darkstore", "x", dt.date(2024, 1, 1))],
                                 "retailer string, shop string, layout string, city string, listed_since date")


def test_grocery_round_trip(spark):
    html = _page("".join(_grocery_card(*r) for r in GROCERY_ROWS))
    caps = _captures(spark, [(7, "g1", dt.date(2026, 9, 21), "soap", 1, "u", AT, html)])
    cards = ex.grocery_cards(ex.shop_records(caps, _fronts(spark))).orderBy("card_idx").collect()
    assert [(c.card_idx, c.title, c.quantity, c.list_price, c.offer_price) for c in cards] == [
        (1, "Dove Soap", "100 gm", Decimal("1050.00"), Decimal("990.00")),
        (2, "Rose & Milk Wash", "200 ml", Decimal("120.50"), None),
        (3, "Tea", None, None, None),
    ]
    assert cards[0].report_time == dt.datetime(2026, 9, 21, 9, 30, 15)
    assert cards[0].buy_text == "Add" and cards[0].price_text == "৳ 1,050"


def test_marketplace_fields_and_badges(spark):
    card = ('<div class="gridItem--Yd0sa"><div id="id-title">Soap 100g</div>'
            '<span class="currency--GVKjl">990</span><del class="currency--GVKjl">৳ 1,050</del>'
            '<div class="voucher-wrapper--vCNzH">Save 5%</div>'
            '<span class="ratig-num--KNake rating--pwPrV">4.5</span><span class="ratig-num--KNake">9</span>'
            '<span class="rating__review--ygkUy">(12)</span>'
            '<i style="background-image: url(&quot;https://img.example/badges/mall-108-54.png&quot;);"></i></div>')
    plain = '<div class="gridItem--Yd0sa"><div id="id-title">Gel</div><span class="currency--GVKjl">5</span></div>'
    caps = _captures(spark, [(8, "m1", dt.date(2026, 9, 21), "soap", 2, "u", AT, _page(card + plain))])
    records = ex.shop_records(caps, _fronts(spark))
    cards = ex.marketplace_cards(records).orderBy("card_idx").collect()
    assert [(c.title, c.current_text, c.original_text, c.voucher, c.rating, c.reviews, c.offer_price, c.list_price,
             c.pg_no) for c in cards] == [
        ("Soap 100g", "990", "1,050", "Save 5%", "4.5", "12", Decimal("990.00"), Decimal("1050.00"), 2),
        ("Gel", "5", None, None, None, None, Decimal("5.00"), Decimal("5.00"), 2),
    ]
    flags = ex.flag_badges(records).orderBy("card_idx").collect()
    assert [(f.in_mall, f.in_mart) for f in flags] == [(1, 0), (0, 0)]


def test_darkstore_class_or_testid(spark):
    card = ('<div class="box-flex product-card-attributes"><p data-testid="product-card-name">Jam 1 kg</p>'
            '<span class="product-card-price">Tk 1,250</span>'
            '<span data-testid="product-card-price-before-discount">Tk 1,300</span>'
            '<span class="bds-c-tag__label">4% off</span></div>'
            '<div class="box-flex product-card-attributes extra"><p class="product-card-name">Not a card</p></div>')
    caps = _captures(spark, [(9, "d1", dt.date(2026, 9, 21), "jam", 1, "u", AT, _page(card))])
    cards = ex.darkstore_cards(ex.shop_records(caps, _fronts(spark))).collect()
    assert [(c.card_idx, c.title, c.price_text, c.before_text, c.offer_tag, c.offer_price, c.list_price)
            for c in cards] == [(1, "Jam 1 kg", "Tk 1,250", "Tk 1,300", "4% off", Decimal("1250.00"),
                                 Decimal("1300.00"))]


def test_layout_of_retailer_decides(spark):
    # A grocery card on a marketplace retailer's page is not a record of that page.
    html = _page(_grocery_card("Dove Soap", "1 kg", "৳ 5", None))
    caps = _captures(spark, [(10, "m1", dt.date(2026, 9, 21), "soap", 1, "u", AT, html),
                             (11, "zz", dt.date(2026, 9, 21), "soap", 1, "u", AT, html),
                             (12, "g1", dt.date(2026, 9, 21), "soap", 1, "u", AT, None),
                             (13, "g1", dt.date(2026, 9, 21), "soap", 1, "u", AT, "")])
    assert ex.shop_records(caps, _fronts(spark)).count() == 0


SPECS = (RecordSpec("item", css("div", cls="item"), (
    Field("name", css("b")),
    Field("link", css("a"), attr="href"),
    Field("flag", css("i", cls="hot"), exists=True),
)),)


def test_nested_records_and_first_match():
    html = ('<div class="item"><b>outer</b><a href="/o?x=1&amp;y=2">o</a>'
            '<div class="item"><b>inner</b><i class="hot"></i></div><b>late</b></div>')
    got = extract(html, SPECS)
    assert [(idx, vals) for _, idx, vals in got] == [
        (1, ["outer", "/o?x=1&y=2", "1"]),
        (2, ["inner", None, "1"]),
    ]


def test_text_joins_descendants_without_trimming():
    html = '<div class="item"><b> A <span>b</span>&nbsp;c </b></div>'
    assert extract(html, SPECS)[0][2][0] == " A b\xa0c "


def test_unclosed_and_stray_tags():
    html = '<div class="item"><b>one</div></span><div class="item"><b>two<br>three</b><img src=x></div>'
    got = [vals[0] for _, _, vals in extract(html, SPECS)]
    assert got == ["one", "twothree"]


def test_truncated_document_keeps_what_was_read():
    html = '<div class="item"><b>kept</b></div><div class="item"><b>cut off'
    assert [vals[0] for _, _, vals in extract(html, SPECS)] == ["kept", "cut off"]


def test_class_with_spaces_must_equal_attribute():
    spec = (RecordSpec("r", css("span", cls="a b"), ()),)
    assert len(extract('<span class="a b"></span><span class="b a"></span><span class="a b c"></span>', spec)) == 1


def test_document_record_with_within_field():
    html = ('<img data-imgperflogname="profileCoverPhoto" src="c.jpg"><strong>not this</strong>'
            '<div role="article"><div><strong>Page A</strong></div></div>'
            '<div role="article"><strong>Page B</strong></div>')
    got = extract(html, ex.SOCIAL_SPECS)
    doc = [vals for spec, _, vals in got if spec == 1][0]
    assert doc == ["c.jpg", "Page A"]
    assert len([1 for spec, _, _ in got if spec == 0]) == 2


def test_posts_from_social_page(spark):
    # Made-up competitor page with a nested comment article and a post without link.
    html = ('<html><body><img data-imgperflogname="profileCoverPhoto" src="https://c.example/cover.jpg">'
            '<div role="article"><strong>Acme</strong>'
            '<a class="when" aria-label="5 h" href="https://social.example/p/1?x=1">5 h</a>'
            '<div class="caption">It&#39;s here</div><div class="tags">#new</div>'
            '<div role="article"><strong>Fan</strong><div class="caption">nice</div></div></div>'
            '<div role="article"><strong>Acme</strong><a class="when" href="https://social.example/p/2">3 d</a></div>'
            '<div role="article"><strong>Acme</strong><a class="when" aria-label="" href="">x</a></div>'
            '</body></html>')
    pages = spark.createDataFrame([(1, "https://social.example/acme", dt.datetime(2024, 1, 4, 20, 0), html)],
                                  "capture_id bigint, page_url string, captured_at timestamp_ntz, html string")
    records = ex.social_records(pages)
    posts = ex.extract_posts(records).orderBy("card_idx").collect()
    assert [(p.card_idx, p.page, p.post_date, p.post_url, p.post_text) for p in posts] == [
        (1, "Acme", "5 h", "https://social.example/p/1", "Its here\n#new"),
        (3, "Acme", "3 d", "https://social.example/p/2", "\n"),
    ]
    assert posts[0].report_time == dt.datetime(2024, 1, 4, 20, 0)
    texts = ex.article_texts(records).orderBy("card_idx").collect()
    assert [t.post_text for t in texts] == ["Its here\n#new", "nice\n", "\n", "\n"]
    prof = ex.page_profile(records).collect()
    assert [(p.cover_url, p.page) for p in prof] == [("https://c.example/cover.jpg", "Acme")]


def test_malformed_pages_table(spark, sf001):
    # The shared pages table has no product cards; it is malformed input for the parser.
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select(
        F.col("page_id").cast("bigint").alias("capture_id"), "html")
    spec = (RecordSpec("li", css("li"), ()),)
    assert ex.extract_records(pages, spec, ["capture_id"]).count() == 1413


def test_both_tokenizers_agree_on_every_page(data_dir):
    import pyarrow.parquet as pq
    for folder in [f for f in ("sf0.01", "odd") if (data_dir / f).exists()]:
        for table, specs in (("shop_pages", ex.SHOP_SPECS), ("social_pages", ex.SOCIAL_SPECS)):
            docs = pq.read_table(f"{data_dir / folder}/{table}.parquet", columns=["html"]).column(0).to_pylist()
            for doc in docs:
                if doc:
                    assert extract(doc, specs) == extract_by_events(doc, specs)
    spec = (RecordSpec("li", css("li"), (Field("text", css(None)),)),)
    for doc in pq.read_table(f"{data_dir / 'sf0.01'}/pages.parquet", columns=["html"]).column(0).to_pylist():
        if doc:
            assert extract(doc, spec) == extract_by_events(doc, spec)


def test_selectors_are_tested_once_for_equal_tags(monkeypatch):
    tested, matches = [], Selector.matches
    monkeypatch.setattr(Selector, "matches", lambda self, *args: tested.append(args[0]) or matches(self, *args))
    card = '<div class="product"><div class="name">Soap</div><p class="buyText">Add</p></div>'
    assert len(extract(card, (ex.GROCERY_SPEC,))) == 1
    once = len(tested)
    assert len(extract(card * 50, (ex.GROCERY_SPEC,))) == 50
    assert len(tested) == 2 * once


def test_pages_are_dealt_to_several_tasks_a_core_and_only_wanted_ones_parsed(spark):
    page = _page(_grocery_card("Dove Soap", None, "৳ 1", None))
    caps = _captures(spark, [(i, "g1", dt.date(2026, 9, 21), "soap", 1, "u", AT, page) for i in range(200)])
    parsed = ex.shop_records(caps, _fronts(spark), only=caps.select("capture_id").where("capture_id < 150"))
    tasks = [row[0] for row in parsed.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(tasks) == 150 and len(tasks) > 4 * spark.sparkContext.defaultParallelism


def test_chosen_pages_stay_dealt_with_many_shuffle_partitions(spark):
    pages = spark.createDataFrame([(i, "shop", dt.date(2026, 9, 21), "soap", 1, AT, _page(_grocery_card(*GROCERY_ROWS[0]))) for i in range(300)],
                                  "capture_id long, retailer string, snapshot_date date, keyword string, pg_no int, captured_at timestamp, html string")
    fronts = spark.createDataFrame([("shop", "grocery")], "retailer string, layout string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        parsed = ex.shop_records(pages, F.broadcast(fronts), only=pages.where("capture_id % 3 > 0").select("capture_id"))
        tasks = [row[0] for row in parsed.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(tasks) == 200 and len(tasks) > 60
