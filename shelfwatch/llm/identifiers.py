"""Personal data in texts: fixed formats, and identifiers found by bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their formats.
They, and values that look like credentials, are the seeds of a second search.  Its
patterns are the keys that texts put before a value, as in ``login: a7`` or
``password=x1``, and the one to three words before a seed, as in ``passport number
X1``.  Keys, which stands for both, and values form a graph:

* a key is as sure as the values it introduces, on average,
* a value is as sure as the surest key before it, and seeds are sure.

After a few rounds of scoring, whatever follows a sure key is an identifier too, in
any format.  Behind words it needs a digit or an at sign; other words there make the
pattern less sure.  Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import blocks, bound, states_before
from shelfwatch.llm.staging import staged

EMAIL, IP, CARD, PHONE, FOUND = "email", "ip", "card", "phone", "found"
KINDS = (EMAIL, IP, CARD, PHONE)

# The formats are written so that no long run is tried again from each of its
# characters: a match begins where its run begins or where the last match ended.
FORMATS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain to have a match.
NEEDS = {EMAIL: "@", IP: ".", CARD: None, PHONE: "+"}
PART_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: A key, an assignment mark and a value.
KEYED = r"(?<![\p{L}\p{N}_])[\p{L}_][\p{L}\p{N}_]++\x20?[=:]\x20?[\x22']?[^\s\x22',;]++"
KEY = r"^([\p{L}\p{N}_]+\x20?[=:])"
KEY_AND_QUOTE = r"^([\p{L}\p{N}_]+\x20?[=:]\x20?[\x22']?)"
#: A long value of both letters and digits, without words in it.
CREDENTIAL = r"^(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_-]{16,}=*$"

#: What running text consists of: numbers written with spaces, and words without the marks that open them.
BETWEEN = r"\s+[(\[<\x22']*+"
UNIT = r"(?:\+[0-9][\x20().0-9-]+[0-9]|[0-9](?:[\x20-]?[0-9]){12,}+|[^\s(\[<\x22']\S*)"
#: Marks that don't belong to the value they follow.
CLOSING = ".,;:!?)]>\"'"

ROUNDS = 3
#: Average certainty of a key's different values from which the key is trusted.
SURE = 0.8
#: Different values that a trusted key has at least.
MIN_VALUES = 5


def _matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches, leftmost first, as structs of kind, start, end and value.

    Spark gives the matches and the text between them; their lengths give the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern), lambda s: F.char_length(s))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(F.concat(state["spans"], F.array(span)).alias("spans"), end.alias("at"))

    def moved(span: Column, by: Column) -> Column:
        return F.struct(span["kind"].alias("kind"), (span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value"))

    def joined(found: Column) -> Column:
        starts = states_before(found, lambda at, block: at + block["at"])
        return bound(starts, lambda by: F.flatten(F.transform(found, lambda block, k: F.transform(block["spans"], lambda s: moved(s, F.get(by, k))))))

    # Places are counted within blocks first, and then from the start.
    pairs = F.filter(F.arrays_zip(whole.alias("value"), between.alias("gap")), lambda p: p["value"].isNotNull())
    start = F.struct(empty.alias("spans"), F.lit(0).alias("at"))
    return bound(pairs, lambda all_pairs: bound(F.transform(blocks(all_pairs), lambda block: F.aggregate(block, start, add)), joined))


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum, every second one from the right doubled, ends in 0."""
    def weighted(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)

    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), weighted)
    return F.aggregate(values, F.lit(0), lambda total, n: total + n) % 10 == 0


def _is_valid(span: Column, kind: str) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == IP:
        return value.rlike(rf"^{PART_TO_255}(?:\.{PART_TO_255}){{3}}$")
    if kind == CARD:
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == PHONE:
        return F.length(digits).between(9, 15)
    return F.lit(True)


def format_spans(text: Column, kind: str) -> Column:
    """Spans of one kind by its format.  Matches that fail the kind's check are dropped."""
    found = F.filter(_matches(text, FORMATS[kind], kind), lambda s: _is_valid(s, kind))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(text.contains(NEEDS[kind]) if NEEDS[kind] else text.rlike("[0-9]"), found).otherwise(none)


def keyed_values(text: Column) -> Column:
    """Values behind a key, as spans whose kind is the key with its assignment mark."""
    def value_of(span: Column) -> Column:
        lead = F.regexp_extract(span["value"], KEY_AND_QUOTE, 1)
        key = F.lower(F.regexp_replace(F.regexp_extract(span["value"], KEY, 1), " ", ""))
        # Marks at the end of a sentence don't belong to the value.
        value = F.regexp_replace(F.substring(span["value"], F.char_length(lead) + 1, F.char_length(span["value"])), r"[.!?)]+$", "")
        start = span["start"] + F.char_length(lead)
        return F.struct(key.alias("kind"), start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"))

    found = F.filter(F.transform(_matches(text, KEYED, FOUND), value_of), lambda s: s["value"] != "")
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(text.contains("=") | text.contains(":"), found).otherwise(none)


def worded_values(text: Column, patterns: Column) -> Column:
    """Values with a digit or an at sign behind any of the patterns of words, as spans."""
    escaped = F.transform(patterns, lambda p: F.regexp_replace(
        F.regexp_replace(F.trim(p), r"([^\p{L}\p{N}\s])", r"\\$1"), " ", BETWEEN.replace("\\", r"\\")))
    lead = F.concat(F.lit(r"(?<![^\s(\[<\x22'])(?iu:"), F.array_join(escaped, "|"), F.lit(")" + BETWEEN))

    def value_of(span: Column) -> Column:
        value = F.regexp_replace(span["value"], F.concat(F.lit("^"), lead), F.lit(""))
        start = span["end"] - F.char_length(value)
        value = F.rtrim(value, F.lit(CLOSING))
        return F.struct(F.lit(FOUND).alias("kind"), start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"))

    return F.filter(F.transform(_matches(text, F.concat(lead, F.lit(UNIT)), FOUND), value_of), lambda s: s["value"].rlike("[0-9@]"))


def _is_seed(value: Column) -> Column:
    return value.rlike(CREDENTIAL) | F.exists(
        F.concat(*(format_spans(value, k) for k in KINDS)), lambda s: (s["start"] == 0) & (s["end"] == F.char_length(value)))


def _scored(edges: DataFrame) -> DataFrame:
    """Trusted keys among edges with key, value, seed (1 or 0) and plain, the number of other words behind the key."""
    values = edges.withColumn("score", F.col("seed"))

    def keys() -> DataFrame:
        return values.groupBy("key").agg(F.sum("score").alias("total"), (F.count("*") + F.max("plain")).alias("n"))

    for _ in range(ROUNDS):
        # A key with few values says little, so its certainty counts less.
        best = edges.join(keys().select("key", (F.col("total") / (F.col("n") + 1)).alias("certainty")), "key") \
            .groupBy("value").agg(F.max("certainty").alias("certainty"))
        values = staged(edges.join(best, "value").select("key", "value", "plain", F.greatest("seed", "certainty").alias("score")), "value_scores")
    return keys().where(F.col("total") >= SURE * F.col("n")).select("key")


def _behind_words(documents: DataFrame) -> DataFrame:
    """Each word or number of running text with the three words before it, as text_hash, before_1 to before_3 and value."""
    units = documents.select(F.xxhash64("text").alias("text_hash"), F.regexp_extract_all("text", F.lit(UNIT), F.lit(0)).alias("value"))
    before = [F.concat(F.array(*[F.lit(None).cast("string")] * n), "value").alias(f"before_{n}") for n in (1, 2, 3)]
    return units.select("text_hash", F.inline(F.arrays_zip("value", *before))).where("before_1 is not null and value is not null")


def _by_words(values: DataFrame) -> DataFrame:
    """The values once for each key of one to three words before them.  Such a key begins with a space."""
    words = [F.lower(F.concat(*(part for k in range(n, 0, -1) for part in (F.lit(" "), F.col(f"before_{k}"))))) for n in (1, 2, 3)]
    return values.select("text_hash", F.explode(F.array(*words)).alias("key"), F.rtrim("value", F.lit(CLOSING)).alias("value")) \
        .where("key is not null and value <> ''")


def _plain_words(words: DataFrame, keys: DataFrame) -> DataFrame:
    """About how many different words without a digit or an at sign stand behind each key of words."""
    # Most words are left out by the one word before them, before longer keys are built.
    last = staged(keys.where(F.col("key").startswith(" ")).select(F.substring_index("key", " ", -1).alias("last")).distinct(), "last_words")
    behind = words.where(~F.col("value").rlike("[0-9@]")).join(last, F.lower("before_1") == last["last"], "left_semi")
    return _by_words(behind).join(keys, "key").groupBy("key").agg(F.approx_count_distinct("value").alias("plain"))


def _trusted_by_text(documents: DataFrame) -> DataFrame:
    """The trusted keys of each text that has any, by the text's hash.

    Texts with equal hashes share their keys, which is harmless: all are trusted.
    """
    words = _behind_words(documents)
    marked = staged(documents.where(F.col("text").contains("=") | F.col("text").contains(":"))
                    .select(F.xxhash64("text").alias("text_hash"), F.explode(keyed_values(F.col("text"))).alias("s"))
                    .select("text_hash", F.col("s.kind").alias("key"), F.col("s.value").alias("value")), "keyed_texts")
    keyed = marked.unionByName(_by_words(staged(words.where(F.col("value").rlike("[0-9@]")), "worded_texts")))
    edges = keyed.groupBy("key", "value").count()
    known = staged(edges.groupBy("key").count().where(F.col("count") >= MIN_VALUES).select("key"), "known_keys")
    edges = staged(edges.join(known, "key").select("key", "value", F.when(_is_seed(F.col("value")), 1.0).otherwise(0.0).alias("seed")), "keyed_values")
    # Other words behind a key only make it less sure, so they are counted only for keys that are sure without them.
    likely = staged(_scored(edges.withColumn("plain", F.lit(0))), "likely_keys")
    plain = staged(likely.join(_plain_words(words, likely), "key", "left").na.fill(0, ["plain"]), "plain_words")
    # Once written, small tables are known to be small, and joins to them move no texts.
    keys = staged(_scored(edges.join(plain, "key")), "sure_keys")
    return staged(keyed.join(keys, "key").groupBy("text_hash").agg(F.collect_set("key").alias("trusted")), "trusted_keys")


def find_identifiers(documents: DataFrame) -> DataFrame:
    """Add ``base`` and ``found``: arrays of spans (kind, start, end, value) in ``text``.

    Places count characters from 0, the end is exclusive.  ``base`` has the spans by
    format, ordered by kind as in KINDS and then by start; spans of different kinds may
    overlap.  ``found`` has values behind trusted keys and words that overlap no base span.  A null
    or empty text has none.  Repeated rows get equal spans.
    """
    by_text = _trusted_by_text(documents)
    text = F.coalesce("text", F.lit(""))
    base = documents.withColumn("base", F.concat(*(format_spans(text, k) for k in KINDS)))
    joined = base.join(by_text, F.xxhash64(base["text"]) == by_text["text_hash"], "left")

    def apart(spans: Column, others: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(others, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    trusted = by_text["trusted"]
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    keyed = F.transform(F.filter(keyed_values(text), lambda s: F.array_contains(trusted, s["kind"])),
                        lambda s: F.struct(F.lit(FOUND).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    keyed = F.when(trusted.isNotNull(), apart(keyed, F.col("base"))).otherwise(none)
    patterns = F.filter(trusted, lambda k: k.startswith(" "))
    worded = F.when(F.size(patterns) > 0, apart(worded_values(text, patterns), F.concat(F.col("base"), keyed))).otherwise(none)
    return joined.select(base["*"], F.array_sort(F.concat(keyed, worded)).alias("found"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named by the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def block_text(block: Column, first: Column, last: Column) -> Column:
        """The masked text from ``first``, where the blocks before have ended, to ``last``."""
        def replaced(own: Column) -> Column:
            def add(state: Column, s: Column) -> Column:
                kept = F.substring(own, state["at"] - first + 1, s["start"] - state["at"])
                part = F.concat(kept, F.lit("<"), s["kind"], F.lit(">"))
                return F.struct(F.when(s["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(part))).alias("parts"),
                                F.greatest(state["at"], s["end"]).alias("at"))

            start = F.struct(F.array().cast("array<string>").alias("parts"), first.alias("at"))
            return F.aggregate(block, start, add, lambda state: F.array_join(state["parts"], ""))

        return bound(F.substring(text, first + 1, last - first), replaced)

    def joined(parts: Column) -> Column:
        ends = states_before(parts, lambda at, block: F.greatest(at, F.array_max(block["end"])))
        return bound(ends, lambda at: F.concat(
            F.array_join(F.transform(parts, lambda block, k: block_text(block, F.get(at, k), F.get(at, k + 1))), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.char_length(text))))

    return F.when(F.size(spans) > 0, bound(ordered, lambda spans: bound(blocks(spans), joined))).otherwise(text)
