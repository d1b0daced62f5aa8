"""Document fingerprints from closed syncmers of words.

A run of SPAN words is an anchor if, among the shorter runs of INNER words inside
it, the one with the smallest hash is the first or the last.  That depends on the
run alone, so a passage has the same anchors wherever it stands, and any stretch of
some length has one.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import bound

SPAN = 5
INNER = 2
SEPARATORS = r"[\x20\x09-\x0D]+"


def anchors(text: Column) -> Column:
    """The text's anchors in order: an array of structs of place, the number of its first word from 0, and hash.

    A text with words but no anchor, which has fewer than two spans of words, has
    its whole sequence of words as one.  A null text or one without words has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")

    def anchor(place: Column, value: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), value.alias("hash"))

    def chosen(inner: Column) -> Column:
        edge = SPAN - INNER

        def is_anchor(_: Column, i: Column) -> Column:
            ends = F.least(F.get(inner, i), F.get(inner, i + edge))
            return F.get(inner, i + edge).isNotNull() & (ends <= F.least(*(F.get(inner, i + k) for k in range(1, edge))))

        places = F.filter(F.transform(inner, lambda _, i: i), lambda i: is_anchor(i, i))
        return F.transform(places, lambda i: anchor(i, F.xxhash64(*(F.get(inner, i + k) for k in (0, 2, edge)))))

    def of_words(hashes: Column) -> Column:
        inner = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        found = bound(inner, chosen)
        return bound(found, lambda a: F.when((F.size(a) == 0) & (F.size(hashes) > 0), F.array(anchor(F.lit(0), F.xxhash64(hashes)))).otherwise(a))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all different hashes of two texts' anchors; 1 if neither has any."""
    a, b = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def written(found: Column) -> Column:
    """Anchors as text: place, a colon and the upper half of the hash in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(found, lambda a: F.concat(a["place"].cast("string"), F.lit(":"), F.lower(F.hex(F.shiftrightunsigned(a["hash"], 32))))), " ")


def fingerprinted(rows: DataFrame, texts: tuple[str, ...] = ("text",)) -> DataFrame:
    """Add the anchors of each text column, named like it with ``_anchors`` behind.

    Equal texts have equal anchors.  Anchors with equal hashes in two texts show where a
    passage of one stands in the other.
    """
    return rows.select("*", *(anchors(F.col(f"`{name}`")).alias(f"{name}_anchors") for name in texts))
