"""Tokenizers, packing, page text, archives, models and the pipeline."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwatch.llm import bpe, language, main_text, packing, toxicity, warc
from shelfwatch.llm.staging import fresh_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
pick = random.Random(9)
TEXTS = ["", "  a  b\n\n c\t", "it's they'll 's", "x\x1c y\x85z q", "<|endoftext|> hi", "a" * 500, "日本語 テキスト 123 ١٢٣", "é ß İstanbul ΣΑΣ Élan, ÉLAN",
         *("".join(pick.choice("ab c'\n\téÉß1,.日") for _ in range(pick.randrange(60))) for _ in range(300))]


def _ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_bpe_equals_the_library(spark):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_vocabulary(RANKS).ranks, special_tokens={})
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    for row in bpe.decode_column(bpe.encode_column(rows, RANKS), RANKS).collect():
        assert (row.text is None) == (row.ids is None) == (row.decoded is None)
        if row.text is not None:
            assert _ids(row.ids) == library.encode_ordinary(row.text)
            assert bytes(row.decoded) == row.text.encode()


def test_edits_give_the_same_ids_as_encoding_anew():
    vocabulary = bpe.load_vocabulary(RANKS)
    for _ in range(300):
        data = "".join(pick.choice("etaoin") for _ in range(pick.randrange(90))).encode()
        start = pick.randrange(len(data) + 1)
        stop, new = pick.randrange(start, len(data) + 1), b"then"[:pick.randrange(5)]
        table = bpe.PrefixTable(vocabulary, data)
        table.replace(start, stop, new)
        table.append(b"ion")
        assert table.ids() == bpe.PrefixTable(vocabulary, data[:start] + new + data[stop:] + b"ion").ids()


def test_packing_places_every_piece_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 40)
    texts = [None, *TEXTS, "word " * 500, "same", "same"]
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = packing.pack_documents(rows, WORDS, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sorted(pieces[i]) == [(k, a, len(ids[a:a + 64]), crc32(ids[a:a + 64].tobytes())) for k, a in enumerate(range(0, len(ids), 64))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 64 + 1
    assert packing.pack_documents(rows.limit(0), WORDS).count() == 0


def test_no_task_packs_all_sequences_that_cannot_be_merged(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 40)
    most, staged = [], packing.staged

    def watched(df, name):
        rows = staged(df, name)
        if name == "packed":
            # Each task writes one file, with a row for each item as none fit together.
            most.append(max(r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()))
        return rows

    monkeypatch.setattr(packing, "staged", watched)
    rows = spark.range(400).selectExpr("id as doc_id", "repeat('word ', 40) as text")
    found = packing.pack_documents(rows, WORDS, capacity=64).collect()
    assert len({r.sequence_id for r in found}) == len({r.doc_id for r in found}) == len(found) == 400
    assert max(most) < 100


PAGE = ('<head><title>t</title></head><body><header><h1>Site</h1></header><script>if (a</p>b) x("<p>")</script><div class="sidebar">x</div><p>{}&nbsp;<b>wor</b>ld</p>'
        '<p>Common line</p><div id="comments"><p>nice</p></div><p>End &amp; {}</p></body>')


def test_page_text(spark):
    rows = [(1, "http://a/b", PAGE.format("Hello", "out")), (2, "http://a/c", PAGE.format("Quite another text", "that is longer")), (3, "http://b/c", None), (None, None, ""),
            (4, "http://a/d", "<nav>m</nav><article><h1>Title</h1><p>Common line<br>and more<p>cut <a href='x"), (5, "http://c/1", PAGE.format("copy", "it")), (6, "http://c/2", PAGE.format("copy", "it"))]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Hello world End & out", 2: "Quite another text world End & that is longer", 3: "", None: "", 4: "Title Common line and more cut",
                   5: "copy world Common line End & it", 6: "copy world Common line End & it"}


def test_pages_are_compared_with_the_nearest_different_page(spark):
    page = "<div>Home and offers</div><div>{}</div>{}<div>All rights reserved</div>"
    article = "<article><p>{} is told at length here.</p><p>They said: wait.</p></article>"
    copied = "A copied story without an article element"
    rows = [(1, "http://a/01", page.format("First day", article.format("One"))), *((k, f"http://a/0{k}", page.format(copied, "")) for k in (2, 3, 4)), (5, "http://a/05", page.format("Next day", article.format("Two"))),
            (6, "http://a/06", page.format("Last day", article.format("Three"))),
            *((k, f"http://a/{k}", page.format(f"Story {k} is another one", "")) for k in range(10, 40)), (50, "http://b/1", page.format("Alone", article.format("It")))]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert got == {1: "First day One is told at length here. They said: wait.", 2: copied, 3: copied, 4: copied,
                   5: "Next day Two is told at length here. They said: wait.", 6: "Last day Three is told at length here. They said: wait.",
                   **{k: f"Story {k} is another one" for k in range(10, 40)}, 50: "It is told at length here. They said: wait."}


def test_archives_give_back_every_page(spark, monkeypatch):
    urls = [None, "", "http://www.a.com/x y", "https://b.org:80/p?q=1#f", "http://www.a.com/", "not a url"]
    rows = [(k, urls[k % 6], pick.choice(["", "<p>é</p>", f"<p>{k}</p>"])) for k in range(200)] + [(None, "http://a/", "<p>é</p>"), (500, "http://a/", None)]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_dir(spark, "test")
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    first = {html: min(i for i, _, h in rows if (h or "") == html and i is not None) for html in {h or "" for *_, h in rows}}
    want = Counter((i, len((h or "").encode()), i if i is None or i == first[h or ""] else first[h or ""]) for i, _, h in rows)
    got = warc.read_captures(pages, folder, index).collect()
    assert Counter((r.page_id, r.payload_bytes, r.page_id if r.refers_to is None else r.refers_to) for r in got) == want
    of_url = warc.read_captures(spark.createDataFrame([("http://www.a.com/",), ("http://no.where/",)], "url string"), folder, index)
    assert sorted(r.page_id for r in of_url.collect()) == [i for i, u, _ in rows if u == "http://www.a.com/"]


def test_models_on_held_out_rows(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = documents.where("doc_id % 4 = 2")
    model = language.fit_languages(documents.where("doc_id % 4 <> 2"))
    found = language.identify_languages(held_out, model, ("lang",)).where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.identify_languages(odd, model, ()).collect()} == {"und"}
    assert {r.lang_pred for r in language.identify_languages(odd, language.fit_languages(documents.limit(0)), ()).collect()} == {"und"}

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scorer = toxicity.fit_toxicity(documents.where("doc_id % 4 <> 2"), labels)
    scored = toxicity.score_toxicity(held_out.join(labels, "doc_id"), scorer, ("toxic",)).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in scored) >= 0.93 * len(scored)
    assert toxicity.fit_toxicity(documents.limit(0), labels).weights == {}


def test_lexicon_matching():
    automaton = toxicity.matcher({" tras": 2.0, " scum ": 3.0})
    assert toxicity.lexicon_score("TR4SHY sсum", automaton) > toxicity.lexicon_score("trash " + "fine " * 90, automaton) > 0
    assert toxicity.lexicon_score("Take the trash bin out, scums", automaton) == 0


def test_pipeline_stages_keep_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "1 as row", "2 as score", "3 as size")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf0001), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "score", "size"]
        assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_predictions_do_not_depend_on_other_texts(spark):
    import math
    from collections import defaultdict

    # Made-up texts in two made-up languages.
    rows = [("ab ba abba", "x"), ("zq qz zzq", "z"), ("ab!", "x"), ("q", "z")]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["xy", "ab", "zq", "a", "ba zq q", "q" * 50, "É"]
    alone = [tuple(x[0] for x in language.predict_texts([t], model)) for t in texts]
    for order in (texts, texts[::-1]):
        assert dict(zip(order, zip(*language.predict_texts(order, model)))) == dict(zip(texts, alone))

    def grams(text):
        # Hashes tell n-grams apart as well as the n-grams themselves do, so few texts suffice.
        text = "  " + "".join(c if c.isalpha() else " " for c in text.lower())
        return [text[i - n + 1:i + 1] for i in range(2, len(text)) for n in (2, 3)]

    counts = {lang: defaultdict(int) for lang in "xz"}
    for text, lang in rows:
        for g in grams(text):
            counts[lang][g] += 1
    for text, (name, score) in zip(texts, alone):
        sums = {lang: sum(math.log((c[g] + 0.5) / (sum(c.values()) + 0.5 * 2**language.FEATURE_BITS)) for g in grams(text)) for lang, c in counts.items()}
        assert score == pytest.approx(1 / sum(math.exp(v - max(sums.values())) for v in sums.values()), rel=1e-3)
        assert len(set(sums.values())) == 1 or name == max(sums, key=sums.get)


def test_article_text_stays_whatever_its_class_names_contain():
    page = ('<body><div class="share-buttons">Share</div><article><p class="market-share">Half of it.</p><div class="notice-period">Two weeks.</div>'
            '<div class="comments">First!</div></article></body>')
    assert main_text.page_lines(page) == (["Share", "Half of it.", "Two weeks.", "First!"], "fmmf")
