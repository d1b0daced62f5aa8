"""Column expressions for listing titles, prices and post texts.

All of these are built-in Spark expressions, so they stay in the JVM and
inside whole-stage code generation (the two higher-order functions run
interpreted, but still in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the stored sheets use for an empty cell.
MISSING_TEXTS = ("", "nan")

# Pack-size families, tried in this order; within a family the leftmost hit
# wins and units are tried in the order listed.  A size is digits, '.', '+' or
# '±', optional white space, then the unit, with no right word boundary.
MASS_UNITS = ["grams", "gram", "gm", "kg", "k.g", "g", "oz"]
VOLUME_UNITS = ["liters", "litres", "litre", "liter", "ltr.", "ltr", "L", "ml"]
PIECE_UNITS = ["pieces", "piece", "pcs", "pc", "ps", "pics", "pic", "pes"]
PACK_UNITS = ["packs", "pack", "pair", "ply", "boxes", "box", "sachets", "sachet", "ton", "inches", "inch",
              "sets", "set", "sheets", "sheet", "rolls", "roll"]
UNIT_FAMILIES = [MASS_UNITS, VOLUME_UNITS, PIECE_UNITS, PACK_UNITS]
NOT_FOUND = "not found"


def _unit_pattern(units: list[str]) -> str:
    # A '.' inside a unit stays a regex wildcard; (?s) lets it match any character.
    return r"(?iUs)[\d.+±]+\s*(?:" + "|".join(units) + ")"


UNIT_PATTERNS = [_unit_pattern(units) for units in UNIT_FAMILIES]


def present(c: Column) -> Column:
    """True when a text cell holds a value (not null, empty or 'nan')."""
    return c.isNotNull() & ~c.isin(*MISSING_TEXTS)


def normalize_missing(c: Column) -> Column:
    """Null for the empty string and exactly 'nan'; every other text unchanged."""
    return F.when(present(c), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _money(text: Column) -> Column:
    ok = text.rlike(r"^[0-9]+(\.[0-9]+)?\z")
    return F.when(ok, text.try_cast("decimal(12,2)"))


def parse_money(c: Column) -> Column:
    """A stored price text as decimal(12,2): commas removed, white space trimmed,
    ASCII digits with optional decimals, else null."""
    cleaned = strip_ws(F.replace(normalize_missing(c), F.lit(","), F.lit("")))
    return _money(cleaned)


def parse_plain_money(c: Column) -> Column:
    """A captured price text as decimal(12,2): commas removed, then ASCII digits with
    optional decimals, else null."""
    return _money(F.replace(c, F.lit(","), F.lit("")))


def second_token(c: Column) -> Column:
    """The second white-space separated token of a text, null when there is none."""
    return F.nullif(F.regexp_extract(c, r"(?U)^\s*\S+\s+(\S+)", 1), F.lit(""))


def parse_token_money(c: Column) -> Column:
    """Price from a text such as '৳ 1,050': the second token, commas removed."""
    return parse_plain_money(second_token(c))


def money_text(c: Column) -> Column:
    """A money value written with exactly two decimals and no grouping."""
    return c.cast("decimal(12,2)").cast("string")


def relevance(keyword: Column, title: Column) -> Column:
    """'relevant' when the keyword, spaces removed, is a subsequence of the lower-cased title.

    The keyword is not lower-cased, so one holding a capital never matches.
    Null when the title is missing.
    """
    wanted = F.replace(keyword, F.lit(" "), F.lit(""))
    # The keyword behind the title makes every character be found; the title alone holds them all if the last is found inside it.
    start = F.struct(F.lit(0).alias("at"), F.concat(F.lower(title), wanted).alias("text"))
    last = F.aggregate(F.split(wanted, ""), start, lambda found, ch: F.struct(
        F.call_function("locate", ch, found["text"], found["at"] + 1).alias("at"), found["text"].alias("text")), lambda found: found["at"])
    return F.when(present(title), F.when(last <= F.char_length(F.lower(title)), F.lit("relevant")).otherwise(F.lit("irrelevant")))


def brand_entries(brand_list) -> Column:
    """Scalar subquery: the brand dictionary as one sorted array of match rules.

    Each entry keeps the lower-cased first word and a space, the lower-cased second word
    (empty when there is none) and the brand as written, ordered by priority.
    The dictionary is small and fixed, so it travels to the executors as one
    value instead of being joined.
    """
    words = F.regexp_extract_all(F.col("brand"), F.lit(r"(?U)\S+"), 0)
    entry = F.struct(
        F.col("priority").alias("priority"),
        F.concat(F.lower(F.coalesce(F.get(words, 0), F.lit(""))), F.lit(" ")).alias("w1"),
        F.lower(F.coalesce(F.get(words, 1), F.lit(""))).alias("w2"),
        F.col("brand").alias("brand"))
    return brand_list.select(F.array_sort(F.collect_list(entry)).alias("entries")).scalar()


def brand_of(title: Column, entries: Column) -> Column:
    """The own brand a title names: first word plus a space, and the second word anywhere,
    case-insensitive, no left word boundary; the highest priority match wins."""
    def named(lowered: Column) -> Column:
        return F.try_element_at(F.filter(entries, lambda e: F.contains(lowered, e["w1"]) & F.contains(lowered, e["w2"])), F.lit(-1))["brand"]

    # As the value of an array, the title is lower-cased once and not for every entry.
    return F.when(present(title), F.get(F.transform(F.array(F.lower(title)), named), 0))


def with_brand(df, title: Column, brand_list, name: str = "brand"):
    """Add column ``name``: the own brand ``title`` names by the dictionary rule.

    The dictionary array is projected as a column first, since a subquery may
    not sit inside the higher-order function that scans it.
    """
    entries = "_brand_entries"
    return df.withColumn(entries, brand_entries(brand_list)) \
        .withColumn(name, brand_of(title, F.col(entries))).drop(entries)


def grammage_of(title: Column) -> Column:
    """Pack-size text found in a title, or 'not found'.  Every 'get' is ignored, so
    'Buy 1 Get 1' is not read as a size."""
    searched = F.regexp_replace(title, r"(?i)get", "")
    hits = [F.regexp_substr(searched, F.lit(p)) for p in UNIT_PATTERNS]
    return F.when(title.isNotNull(), F.coalesce(*hits, F.lit(NOT_FOUND)))


def basepack_without(title: Column, grammage: Column) -> Column:
    """The title with every copy of the pack-size text removed, runs of spaces made one
    and ends stripped.  Other white space inside, such as tabs and non-breaking spaces, stays."""
    removed = F.replace(title, grammage, F.lit(""))
    return strip_ws(F.regexp_replace(removed, " +", " "))


def strip_quantity(sku: Column, quantity: Column) -> Column:
    """Grocery basepack: the SKU with every copy of its quantity text removed
    (exact case), then stripped; inner white space stays."""
    removed = F.when(quantity.isNotNull(), F.replace(sku, quantity, F.lit(""))).otherwise(sku)
    return strip_ws(removed)


def first_digit_prefix(sku: Column) -> Column:
    """Text before the first Unicode decimal digit (the whole text when none)."""
    return F.regexp_extract(sku, r"(?U)^\D*", 0)


def after_prefix(sku: Column, prefix: Column) -> Column:
    """Text after the prefix up to its next occurrence; empty when the prefix is empty
    or the text has no digit."""
    rest = F.substring(sku, F.char_length(prefix) + 1, 2147483647)
    return F.when((prefix == "") | (prefix == sku), F.lit("")).otherwise(
        F.split_part(rest, prefix, F.lit(1)))


def post_text(caption: Column, tags: Column) -> Column:
    """Caption, a newline, then hashtags, with every apostrophe removed."""
    joined = F.concat(F.coalesce(caption, F.lit("")), F.lit("\n"), F.coalesce(tags, F.lit("")))
    return F.replace(joined, F.lit("'"), F.lit(""))


def canonical_link(href: Column) -> Column:
    """A post link up to, not including, its first '?'."""
    return F.substring_index(href, "?", 1)


def headline(text: Column, width: int = 65) -> Column:
    """Text shorter than ``width`` code points as is; otherwise its first ``width``
    code points and ' ...' (so a text of exactly ``width`` gets the marker too)."""
    return F.when(F.char_length(text) < width, text).otherwise(
        F.concat(F.substring(text, 1, width), F.lit(" ...")))


def html_escape(c: Column) -> Column:
    """Escape text for HTML element content and attribute values."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out
