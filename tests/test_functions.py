"""Column expressions on hand-worked cases, including odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from event_parser import extract_by_events
from shelfwatch.functions import dates, text


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


PACK_SIZES = [
    ("Dove Soap 100g", "100g", "Dove Soap"),
    ("Shampoo 340 ml Free Soap 50gm", "50gm", "Shampoo 340 ml Free Soap"),
    ("Soap 100g + 100g Combo", "100g", "Soap + Combo"),
    ("Lotion 200±5 ML", "200±5 ML", "Lotion"),
    ("Soap Buy 1 Get 1", "not found", "Soap Buy 1 Get 1"),
    ("Vegetable Soup 4 sachets", "4 sachets", "Vegetable Soup"),
    ("Bar 2 Lemon", "2 L", "Bar emon"),
    ("Dr. Green Soap", ". G", "Drreen Soap"),
    ("Cleaner 1,000 ml", "000 ml", "Cleaner 1,"),
    ("Soap ১০০g", "১০০g", "Soap"),
    ("Uma\u00a0Herbals Shampoo 1.5 ltr", "1.5 ltr", "Uma\u00a0Herbals Shampoo"),
    ("TARGET 2 KG pack", "2 KG", "TARGET pack"),
    ("Glow\u00a0Soap\t  Bar   75g\u00a0 ", "75g", "Glow\u00a0Soap\t Bar"),
]


@pytest.mark.parametrize("title,grammage,basepack", PACK_SIZES)
def test_pack_size(spark, title, grammage, basepack):
    df = spark.createDataFrame([(title,)], "t string")
    g = text.grammage_of(F.col("t"))
    row = df.select(g.alias("g"), text.basepack_without(F.col("t"), g).alias("b")).first()
    assert (row["g"], row["b"]) == (grammage, basepack)


BRANDS = [(1, "Lux"), (2, "Dove"), (3, "Surf Excel"), (4, "Rin")]
BRAND_CASES = [
    ("DOVE Soap", "Dove"),
    ("Soap by Dove", None),
    ("Excel Matic Surf Powder", "Surf Excel"),
    ("Lux Glycerin Soap", "Rin"),
    ("Deluxe Soap", None),
    ("", None),
    ("nan", None),
    (None, None),
]


def test_brand_rule(spark):
    brands = spark.createDataFrame(BRANDS, "priority int, brand string")
    df = spark.createDataFrame(BRAND_CASES, "t string, want string")
    got = text.with_brand(df, F.col("t"), brands).select("t", "want", "brand").collect()
    assert [(r["t"], r["brand"]) for r in got] == [(t, w) for t, w in BRAND_CASES]


RELEVANCE = [
    ("soap", "Sandal Oil Lamp", "relevant"),
    ("soap", "Shampoo", "irrelevant"),
    ("hair oil", "HairOil", "relevant"),
    ("toothpaste", "Toth paste", "irrelevant"),
    ("Face Wash", "face wash", "irrelevant"),
    ("", "anything", "relevant"),
    ("soap", None, None),
    ("soap", "", None),
    ("aa", "a", "irrelevant"),
    ("aa", "bab a", "relevant"),
]


def test_relevance_rule(spark):
    df = spark.createDataFrame(RELEVANCE, "k string, t string, want string")
    got = df.select(text.relevance(F.col("k"), F.col("t")).alias("r"), "want").collect()
    assert [r["r"] for r in got] == [r["want"] for r in got]


POST_DATES = [
    ("1 h", dt.date(2024, 1, 5)),
    ("5 h", dt.date(2024, 1, 4)),
    ("3 d", dt.date(2024, 1, 2)),
    ("2 w", dt.date(2023, 12, 22)),
    ("30 m", dt.date(2024, 1, 5)),
    ("5 March 2023", dt.date(2023, 3, 5)),
    ("28 December at 10:15", dt.date(2024, 12, 28)),
    ("Yesterday at 10:15", None),
    ("5h", None),
    ("Just now", None),
    ("", None),
    (None, None),
    ("5 x", None),
    ("31 February 2023", None),
]


def test_post_dates(spark):
    now = dt.datetime(2024, 1, 4, 20, 0)
    df = spark.createDataFrame([(label, now) for label, _ in POST_DATES], "label string, at timestamp_ntz")
    got = [r[0] for r in df.select(dates.resolve_post_date(F.col("label"), F.col("at"))).collect()]
    assert got == [want for _, want in POST_DATES]


def test_headline_boundary(spark):
    values = ["a" * 64, "b" * 65, "c" * 70, "✨" * 66, ""]
    got = one_column(spark, values, lambda c: text.headline(c))
    assert got == ["a" * 64, "b" * 65 + " ...", "c" * 65 + " ...", "✨" * 65 + " ...", ""]


PRICES = [
    ("120.0", Decimal("120.00")), ("120", Decimal("120.00")), ("1,050", Decimal("1050.00")),
    (" 99.5 ", Decimal("99.50")), ("nan", None), ("", None), (None, None), ("NaN", None),
    ("১৯২", None), ("Tk 50", None), ("12.345", Decimal("12.35")), ("1.", None), (".5", None),
]


def test_stored_price_parse(spark):
    got = one_column(spark, [p for p, _ in PRICES], text.parse_money)
    assert got == [want for _, want in PRICES]


def test_token_price_parse(spark):
    values = ["৳ 1,050", "Tk 990", "৳ ৪৯৬", "990", "৳  12.5", None, "৳ 1 050"]
    got = one_column(spark, values, text.parse_token_money)
    assert got == [Decimal("1050.00"), Decimal("990.00"), None, None, Decimal("12.50"), None, Decimal("1.00")]


def test_missing_cells(spark):
    values = ["", "nan", "NaN", " nan", "x", None]
    assert one_column(spark, values, text.normalize_missing) == [None, None, "NaN", " nan", "x", None]


def test_first_digit_split(spark):
    df = spark.createDataFrame([("Soap 100g Soap 2",), ("Plain",), ("7 Up 250 ml",), ("A1A",)], "s string")
    p = text.first_digit_prefix(F.col("s"))
    got = [tuple(r) for r in df.select(p, text.after_prefix(F.col("s"), p)).collect()]
    assert got == [("Soap ", "100g "), ("Plain", ""), ("", ""), ("A", "1")]


def test_strip_quantity(spark):
    df = spark.createDataFrame([("Tea  200 ml ", "200 ml"), ("Tea 1 kg 1 kg", "1 kg"), (" Tea", None)],
                               "s string, q string")
    got = [r[0] for r in df.select(text.strip_quantity(F.col("s"), F.col("q"))).collect()]
    assert got == ["Tea", "Tea", "Tea"]


def test_post_text_and_links(spark):
    df = spark.createDataFrame([("It's new", "#a"), (None, None), ("x", None)], "c string, t string")
    assert [r[0] for r in df.select(text.post_text(F.col("c"), F.col("t"))).collect()] == ["Its new\n#a", "\n", "x\n"]
    links = spark.createDataFrame([("https://s.example/p/1?x=1&y=2",), ("https://s.example/p/2",)], "h string")
    assert [r[0] for r in links.select(text.canonical_link(F.col("h"))).collect()] == \
        ["https://s.example/p/1", "https://s.example/p/2"]


def test_edges_of_labels_prices_and_attributes(spark):
    import datetime as dt

    from shelfwatch.functions import dates, text
    from shelfwatch.functions.html import extract
    from shelfwatch.operators.extract import SOCIAL_SPECS

    row = spark.sql("select '1000000000 s' as label, timestamp_ntz'2026-09-01 00:00:00' as at, '120\\n' as price")
    got = row.select(dates.resolve_post_date(row["label"], row["at"]), text._money(row["price"])).first()
    assert tuple(got) == ((dt.datetime(2026, 9, 1, 6) - dt.timedelta(seconds=1_000_000_000)).date(), None)
    page = "<div role=article><strong>Acme</strong><a class=when href=http://x/>5 h</a></div>"
    assert extract(page, SOCIAL_SPECS) == extract_by_events(page, SOCIAL_SPECS)


@pytest.mark.parametrize("piece", ["<a ", "</a ", "<!x ", "<?x ", '<a b="', "<a b='c ", '<a b=">" ', "<a"])
def test_unclosed_tags_take_linear_time(piece):
    from time import perf_counter

    from shelfwatch.functions.html import extract
    from shelfwatch.operators.extract import SOCIAL_SPECS

    start = perf_counter()
    extract(piece * 100_000, SOCIAL_SPECS)
    assert perf_counter() - start < 3


def test_pages_cut_at_their_tags_give_the_records_of_the_event_parser():
    """Made-up pages: regular ones are read as arrays, the others tag by tag, all with the same records."""
    from shelfwatch.functions import html as h
    specs = (h.RecordSpec("card", h.css("div", cls="card"), (
        h.Field("name", h.css("b")), h.Field("link", h.css("a"), attr="href"), h.Field("image", h.css("img"), exists=True),
        h.Field("inner", h.css("i"), within=h.css("p")))),
        h.RecordSpec("page", None, (h.Field("first", h.css("b")), h.Field("head", h.css("div", cls="top")))))
    card = '<div class="card x"><b>A &amp; <u>B</u>&lt;</b><a href="?a=1&amp;b=2">go</a><i>no</i><p>t<br><i>yes</i></p></div>'
    regular = [
        card * 3, f"<section>{card}<img src=x></section>", f'<div class="card"><img>{card}</div><!-- note -->{card}',
        f'<script>if (a < b && "<div class=\'card\'>") {{}}</script>{card}<style>b > i {{}}</style>', '<div class="card"><p/><i>out</i></div>',
        "", "text only", '<DIV CLASS="card"><B>caps</b></Div>']
    irregular = [
        f"<li>open{card}", f"{card}</div>{card}", f'<div title="a > b">{card}</div>', f"<!-- {card} -->{card}", f"1 < 2 {card}",
        f'<p><div class="card"><b>cut</p>{card}', f"<style>{card}", '<div class="card"><b>to the end', f'<div class="top">a<script>b && "&lt;"</script></div>{card}']
    for page in regular + irregular:
        assert h.extract(page, specs) == extract_by_events(page, specs), page
    for pages, is_regular in ((regular, True), (irregular, False)):
        for page in pages:
            try:
                h._regular_records(page, specs, h._Tags(specs))
                assert is_regular, page
            except h._Irregular:
                assert not is_regular, page
