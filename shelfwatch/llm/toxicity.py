"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters that look alike, and digits or signs
that stand for letters.  One Aho-Corasick automaton then finds all entries and
exception phrases in a single pass.  Entries inside an exception phrase don't count.
The weights found are added, divided by a slowly growing function of the length, and
turned into a probability.

Entries are whole words or beginnings of words.  They and their weights are learned
from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sampling import bounded_sample
from shelfwatch.llm.staging import staged

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
#: Phrases in which an entry is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "circus clown", "pond scum", "soap scum", "sore loser")
PREFIX_LENGTHS = range(4, 9)
#: Different words that must stand before an entry in toxic training texts: so many, and this share of the texts.
MIN_CONTEXTS = 5
MIN_SHARE = 0.02
#: The least weight, a natural logarithm of odds.
MIN_WEIGHT = 2.5
MAX_ENTRIES = 5_000
#: Pairs of an entry and a word before it that a task collects before it hands them on.
MOST_HELD = 100_000


class ToxicityModel(NamedTuple):
    """Weights by entry, with a space before each and one after whole words, and the logistic curve."""

    weights: dict[str, float]
    slope: float
    intercept: float


class _Fold(dict):
    """Translation table: known replacements, letters as they are, anything else a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else 32
        return self[code]


_fold = _Fold({ord(a): ord(b) for a, b in LOOKALIKES.items()})


def fold(text: str) -> str:
    """The text's folded words between single spaces, with one at either end."""
    return f" {' '.join(text.lower().translate(_fold).split())} "


def _features(words: set[str]) -> Iterator[str]:
    for word in words:
        yield f" {word} "
        for n in PREFIX_LENGTHS:
            if len(word) > n:
                yield f" {word[:n]}"


def _count_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each entry, and the words that stand before it; what has been found is handed on now and then."""
    counts: Counter[str] = Counter()
    contexts: set[tuple[str, str]] = set()

    def found() -> Iterator[pa.RecordBatch]:
        for rows in ([(entry, None, n) for entry, n in counts.items()], [(entry, before, 0) for entry, before in contexts]):
            names, before, n = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(before, pa.string()), pa.array(n, pa.int64())], names=["entry", "before", "n"])
        counts.clear()
        contexts.clear()

    for batch in batches:
        for text in batch.column("text").to_pylist():
            words = fold(text).split()
            entries = {word: list(_features({word})) for word in set(words)}
            counts.update({entry for found in entries.values() for entry in found})
            contexts.update((entry, before) for before, word in set(zip(["", *words], words)) for entry in entries[word])
            if len(contexts) > MOST_HELD:
                yield from found()
    yield from found()


def _count_wanted(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(wanted.value.intersection(_features(set(fold(text).split()))))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["entry", "n"])


def matcher(weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
    """An automaton over entries, with their weights, and exception phrases, with their lengths."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in weights.items():
        automaton.add_word(entry, (len(entry), weight))
    for phrase in map(fold, exceptions):
        automaton.add_word(phrase, (len(phrase), None))
    automaton.make_automaton()
    return automaton


def lexicon_score(text: str, automaton) -> float:
    """Sum of the weights found, over the logarithm of the length in words."""
    folded = fold(text)
    hits, excused = [], []
    for end, (length, weight) in automaton.iter(folded):
        (hits if weight is not None else excused).append((end + 1 - length, end + 1, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in excused)) if excused else sum(w for _, _, w in hits)
    return total / log(8 + folded.count(" ")) if total else 0.0


def _probability(x: float, model: ToxicityModel) -> float:
    return 1 / (1 + exp(-max(-500.0, min(500.0, model.slope * x + model.intercept))))


def _score(batches: Iterator[pa.RecordBatch], kept: list[str], model, raw: bool) -> Iterator[pa.RecordBatch]:
    automaton = matcher(model.value.weights)
    for batch in batches:
        values = [lexicon_score(t or "", automaton) for t in batch.column("text").to_pylist()]
        scores = values if raw else [_probability(x, model.value) for x in values]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep_columns: tuple[str, ...] = ("doc_id",), raw: bool = False) -> DataFrame:
    """Add score: the probability that the text is toxic, or the lexicon score itself if ``raw``.

    A null or empty text has no entries and gets the lowest score there is.
    """
    names = list(keep_columns)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema), "score double"])
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(*dict.fromkeys([*names, "text"])).mapInArrow(partial(_score, kept=names, model=shared, raw=raw), schema)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, held finite by a small penalty."""
    design, w = np.column_stack((x, np.ones_like(x))), np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        w = np.clip(w, -50, 50)
    return float(w[0]), float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = 16_000) -> ToxicityModel:
    """Learn from the texts of about ``most`` labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows with
    nulls are left out.  Half of the sample gives the lexicon, the other half the curve
    from its score to a probability.  Without toxic rows the lexicon is empty and all
    scores are low.
    """
    spark = documents.sparkSession
    # The sample's size bounds what is broadcast.
    chosen = F.broadcast(bounded_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna(), "doc_id", most))
    rows = staged(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").dropna(), "labelled_texts")
    half = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2))
    learning, curve = rows.where(half == 0), rows.where(half == 1)
    sizes = {r["toxic"]: r["count"] for r in learning.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    # Copies of a text repeat an entry behind the same word, so entries are supported by different words before them.
    support = max(MIN_CONTEXTS, MIN_SHARE * n_toxic)
    toxic = dict(learning.where("toxic = 1").select("text").mapInArrow(_count_toxic, "entry string, before string, n long").groupBy("entry")
                 .agg(F.sum("n").alias("n"), F.countDistinct("before").alias("contexts")).where(F.col("contexts") >= support)
                 .select("entry", "n").toPandas().itertuples(index=False, name=None))
    clean = dict(learning.where("toxic = 0").select("text").mapInArrow(partial(_count_wanted, wanted=spark.sparkContext.broadcast(frozenset(toxic))), "entry string, n long")
                 .groupBy("entry").agg(F.sum("n").alias("n")).toPandas().itertuples(index=False, name=None))
    weights: dict[str, float] = {}
    for entry in sorted(toxic, key=lambda e: (len(e.strip()), e)):
        weight = log((toxic[entry] + 0.5) / (n_toxic + 1)) - log((clean.get(entry, 0) + 0.5) / (n_clean + 1))
        # A longer entry is left out if a shorter one already finds all its places.
        if weight >= MIN_WEIGHT and not any(entry[:n] in weights for n in range(5, len(entry))):
            weights[entry] = weight
    weights = dict(sorted(weights.items(), key=lambda x: -x[1])[:MAX_ENTRIES])
    scored = score_toxicity(curve, ToxicityModel(weights, 1.0, 0.0), ("toxic",), raw=True).toPandas()
    slope, intercept = _logistic(scored["score"].to_numpy(), scored["toxic"].to_numpy(float)) if len(scored) else (1.0, -3.0)
    return ToxicityModel(weights, slope, intercept)
