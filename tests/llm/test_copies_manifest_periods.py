"""Exact copies, the dataset manifest and periodic runs against plain versions on made-up rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import exact_copies, manifest, periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Copies of a few texts, some rows repeated, with nulls; one source has most rows.  All made up."""
    pick = random.Random(8)
    out = []
    for i in range(900):
        text = pick.choice([None, "", "copy", "copy ", f"own text {i} é", "Long text " * 500])
        source = pick.choices(["big", "small", "", None, "zé", f"only{i}"], [600, 30, 20, 17, 3, 5])[0]
        out.append((i * 3, source, pick.choice(["en", None]), pick.choice([None, i]), text, "clash"))
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1)], ids=["sha256", "colliding"])
def test_exact_copies(documents, rows, digest):
    result = exact_copies.exact_copies(documents, digest) if digest else exact_copies.exact_copies(documents)
    groups: dict[str, list[int]] = {}
    for doc_id, *_, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in result.collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    if not digest:
        assert {r.doc_id: r.digest for r in result.collect()} == {r[0]: H(r[4] or "") for r in rows}


def test_exact_copies_of_odd_rows(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True)]
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def leaf(row, text):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, level by level."""
    proofs, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, groups = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a:a + 16]
            for k, ids in enumerate(members[a:a + 16]):
                for i in ids:
                    proofs[i].append("".join(run[:k] + run[k + 1:]))
            above.append(H(*run))
            groups.append([i for ids in members[a:a + 16] for i in ids])
        nodes, members = above, groups
    return nodes[0], proofs


def test_manifest(documents, rows):
    changed = documents.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))).where("doc_id <> 9")
    got = {r.doc_id: r for r in manifest.merkle_manifest(documents, changed).collect()}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [[r for r in rows if r[1] == s] for s in sources]
    trees = [tree([leaf(r, r[4]) for r in own]) for own in members]
    root, beyond = tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for own, (subroot, proofs), top in zip(members, trees, beyond):
        for row, proof in zip(own, proofs):
            r = got[row[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf(row, row[4]), subroot, root)
            assert [level["left"] + level["right"] for level in r["proof"]] == proof + top
            same = row[0] != 9 and (row[0] % 5 or (row[4] or "").upper() == (row[4] or ""))
            assert r["verified"] == bool(same) and (r["folded_root"] == root) == bool(same)
            assert (r["folded_root"] is None) == (row[0] == 9)


def test_manifest_of_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.merkle_manifest(empty, empty).count() == 0
    rows = [(None, None, None, None, None, "x"), (1, "s", "en", 1, "a", "x"), (1, "s", "en", 1, "a", "x"), (1, "s", "en", 1, "b", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = manifest.merkle_manifest(table, table).collect()
    assert len(got) == 4 and len({r["root"] for r in got}) == 1 and sum(r["verified"] for r in got) in (2, 3)
    one = spark.createDataFrame(rows[1:2], SCHEMA)
    only = manifest.merkle_manifest(one, one).first()
    assert only["leaf"] == only["root"] == leaf(rows[1], "a") and only["proof"] == [] and only["verified"]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda run: (run[0], run[2]))


def periodic_text(pick: random.Random) -> str:
    words: list[str] = []
    for _ in range(pick.randrange(6)):
        few = pick.choice([1, 2, 3, 5, 30, 1000])
        part = [f"w{pick.randrange(few)}" for _ in range(pick.randrange(1, pick.choice([4, 12, 90])))]
        if pick.random() < 0.3:
            part = part[:4] * pick.randrange(1, 12) + part[:9]
        words += (part * 8)[:pick.randrange(1, 8 * len(part))] if pick.random() < 0.7 else part
    return pick.choice(["", " \n"]) + pick.choice([" ", "\t", " \r\n"]).join(words)


def test_periodic_runs(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "é x " * 9, "long line of words " * 9000, *(periodic_text(pick) for _ in range(400))]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start long").repartition(3)
    got = {r.doc_id: r for r in periods.periodic_runs(table, ("doc_id", "start")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 9000 else [(0, 36000, 4)]
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
        assert got[i].n_words == len(words) and got[i].start == i
    assert periods.periodic_runs(table.limit(0)).count() == 0
