"""Repetition rules, near duplicates, fingerprints and identifiers against plain versions on made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwatch.llm import fingerprints, identifiers, jaccard, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "Two words", "a b c", "A B C", "x y z " * 60, "long " * 3000, "é😀 ß\x1cq  r\n\nx", "same text here again", "same text here again"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(5)
    out = list(ODD_TEXTS)
    for _ in range(12):
        words = [pick.choice("abcdefghijklmnopqrst") + str(pick.randrange(40)) for _ in range(pick.randrange(30, 200))]
        for _ in range(6):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = "edit" + str(pick.randrange(1000))
            out.append(" ".join(copy))
    out += [" ".join(pick.choice("ab") for _ in range(pick.randrange(40))) for _ in range(60)]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_repetition_counts(documents, texts):
    got = {r.doc_id: r for r in repetition.repetition_rules(documents).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, places = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k:k + 5])].append(k)
        covered, longest = set(), 0
        for found in (p[:60] for p in places.values() if len(p) > 1):
            covered.update(x for k in places[tuple(words[found[0]:found[0] + 5])] for x in range(k, k + 5))
            for a, b in zip(found, found[1:]):
                n = 0
                while b + n < len(words) and words[a + n] == words[b + n]:
                    n += 1
                longest = max(longest, n)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), text
        assert got[i].longest_repeat >= longest
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (got[i].base_failed and got[i].kept)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates(documents, texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = jaccard.near_duplicate_groups(documents, width, percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def plain_anchors(text: str) -> list[tuple[int, int]]:
    """Closed syncmers of five words, chosen by runs of two, with the hash functions of the operator."""
    def chain(values):
        out = 42
        for v in values:
            out = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else v.to_bytes(8, "little"), out)
        return out

    hashes = [chain([w.encode()]) for w in WORD.findall(text)]
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    inner = [chain(pair) for pair in zip(hashes, hashes[1:])]
    found = []
    for i in range(len(hashes) - 4):
        window = [signed(v) for v in inner[i:i + 4]]
        if min(window) in (window[0], window[-1]):
            found.append((i, signed(chain((inner[i], inner[i + 2], inner[i + 3])))))
    return found


def test_fingerprints(documents, texts):
    rows = fingerprints.fingerprinted(documents.withColumn("other", F.lower("text")), ("text", "other"))
    like = fingerprints.likeness(F.col("text_anchors"), F.col("other_anchors")).alias("like")
    for r in rows.select("*", like).collect():
        want, other = plain_anchors(r.text or ""), plain_anchors((r.text or "").lower())
        if want:
            assert [tuple(a) for a in r.text_anchors] == want
            a, b = {h for _, h in want}, {h for _, h in other}
            assert r.like == pytest.approx(len(a & b) / len(a | b))
        else:
            assert len(r.text_anchors) == bool(WORD.search(r.text or ""))


def test_anchors_locate_a_shared_passage(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = spark.createDataFrame([(f"{a} {passage} {b}",) for a, b in (("x", "y"), ("some other words before", "and behind it"))], "text string")
    first, second = ({a["hash"]: a["place"] for a in r[0]} for r in rows.select(fingerprints.anchors(rows["text"])).collect())
    shared = first.keys() & second.keys()
    assert len(shared) >= 20 and {second[h] - first[h] for h in shared} == {3}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_identifiers(spark):
    # Addresses, numbers and passwords here are made up for the test.
    texts = [None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.0255", "é😀 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (988) 555-2485) +44 20 7946 0958 +1+2 333 4444 555",
             "1 " * 2000, "a" * 40000 + "@x.y", "....@a..b@c.d+-1.1.1.1"]
    texts += [f"then login=ab{k}c9d8e7f6a5b4c3{k} was used" for k in range(30)] + ["now login=short7 and note: nothing"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in identifiers.find_identifiers(rows).withColumn("masked", identifiers.masked(rows["text"], identifiers.F.concat("base", "found"))).collect():
        want = [(kind, m.start(), m.end(), m[0]) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, row.text or "") if _passes(kind, m[0])]
        assert [tuple(s) for s in row.base] == want
        if row.doc_id == len(texts) - 1:
            assert row.masked == "now login=<found> and note: nothing"
    assert sha256(b"").hexdigest() == spark.range(1).select(identifiers.F.sha2(identifiers.written(identifiers.F.array().cast("array<struct<kind:string,start:int,end:int>>")), 256)).first()[0]


def test_a_sure_key_is_trusted_however_common_other_keys_are(spark):
    # Passwords and addresses here are made up for the test.
    links = spark.range(100_000).selectExpr("concat('see https://site/', id) as text")
    secrets = spark.createDataFrame([(f"login=ab{k}c9d8e7f6a5b4c3{k}",) for k in range(6)] + [("login=short7",)], "text string")
    found = identifiers.find_identifiers(links.union(secrets)).where("size(found) > 0").collect()
    assert sorted(s.value for r in found for s in r.found) == sorted(r.text[6:] for r in secrets.collect())


def test_a_key_may_have_any_length(spark):
    # Keys and values here are made up for the test.
    key = "secret_" * 20
    rows = spark.createDataFrame([(f"{key}=ab{k}c9d8e7f6a5b4c3{k}",) for k in range(6)] + [(f"{key}=short7",)], "text string")
    assert sum(len(r.found) for r in identifiers.find_identifiers(rows).collect()) == 7


def test_words_before_seeds_find_other_identifiers(spark):
    # Document numbers and addresses here are made up for the test.
    texts = [f"Their passport number AB{k}CD34EF56GH78{k}, was noted" for k in range(8)] + [f"write  to (name{k}@site.org) now" for k in range(8)]
    texts += [f"a number {word} and write {word} 7{word}" for word in "of the in that was for with one two three four five six seven eight nine ten".split()]
    texts += ["é😀 my Passport  number (X1234567). Passport number unknown, number 12"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = identifiers.find_identifiers(rows).withColumn("masked", identifiers.masked(rows["text"], identifiers.F.concat("base", "found"))).collect()
    masked = {r.text: r.masked for r in found}
    assert masked[texts[-1]] == "é😀 my Passport  number (<found>). Passport number unknown, number 12"
    assert masked[texts[0]] == "Their passport number <found>, was noted"
    assert all(masked[t] == t for t in texts[16:-1])


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for job in (repetition.repetition_rules, jaccard.near_duplicate_groups, fingerprints.fingerprinted, identifiers.find_identifiers):
        assert job(none).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, None), (None, None)], "doc_id long, text string")
    for job in (repetition.repetition_rules, jaccard.near_duplicate_groups, fingerprints.fingerprinted, identifiers.find_identifiers):
        assert job(rows).count() == 4
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in jaccard.near_duplicate_groups(rows).collect()) == [(0, 0, 0), (0, 2, 7), (7, 0, 7), (7, 2, 7)]


def test_many_identifiers_in_one_text(spark):
    # A made-up log with an address in every line.
    lines = [f"line {i} from 10.{i % 256}.{i // 256 % 256}.7 é" for i in range(60_000)]
    rows = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    found = rows.withColumn("spans", identifiers.format_spans(F.col("text"), "ip")).withColumn("masked", identifiers.masked(F.col("text"), F.col("spans")))
    row = found.select("spans", "masked").first()
    want = [(m.start(), m.end()) for m in re.finditer(r"10[.][0-9.]+", "\n".join(lines))]
    assert [(s.start, s.end) for s in row.spans] == want
    assert row.masked == re.sub(r"10[.][0-9.]+", "<ip>", "\n".join(lines))


def test_near_duplicate_memory_does_not_grow_with_the_batch():
    rarity = SimpleNamespace(value=np.zeros(1 << jaccard.RARITY_BITS, np.uint8))
    shared = SimpleNamespace(value=np.full(1 << (jaccard.SLOT_BITS - 6), 2**64 - 1, np.uint64))

    def peak(n: int) -> tuple[int, int]:
        """Prefix rows of a batch of so many made-up texts, and the most bytes held in between."""
        batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}x{k}" for k in range(150)) for i in range(n)]})
        tracemalloc.start()
        try:
            rows = sum(b.num_rows for b in jaccard.prefix_rows(iter([batch]), 5, 80, rarity, shared))
            return rows, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(10)
    (few, small), (many, large) = peak(1000), peak(8000)
    assert many == 8 * few and large < 1.5 * small
