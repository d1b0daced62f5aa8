"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sampling import bounded_sample

#: n-grams are hashed to so many bits.
FEATURE_BITS = 16
#: Characters handled at a time; a longer text is taken alone.
SLICE_CHARS = 500_000
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probs: np.ndarray  # n-gram x language, and zeros past the last n-gram
    log_priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed two- and three-grams that end at each character, and where each text begins.

    Letters are in lower case; all else counts as one kind of gap.  Two gaps precede each
    text.  What ends there would reach into the text before, so it has the number past all
    n-grams, which counts for nothing.
    """
    lowered = [f"  {t.lower()}" for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) for t in lowered[:-1]])
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint32)
    two = codes.copy()
    two[1:] += codes[:-1] * np.uint32(0x9E3779B1)
    three = two.copy()
    three[1:] = codes[1:] + two[:-1] * np.uint32(0x85EBCA77)
    shift = np.uint32(32 - FEATURE_BITS)
    found = (two * np.uint32(0xC2B2AE3D)) >> shift, (three * np.uint32(0x27D4EB2F)) >> shift
    for grams in found:
        grams[starts] = grams[starts + 1] = 1 << FEATURE_BITS
    return *found, starts


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > SLICE_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts_of: dict[str, int] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            by_language.setdefault(lang, []).append(text)
        for lang, texts in by_language.items():
            total = counts.setdefault(lang, np.zeros(1 << FEATURE_BITS, np.int64))
            texts_of[lang] = texts_of.get(lang, 0) + len(texts)
            for first, last in _slices(texts):
                for grams in _grams(texts[first:last])[:2]:
                    total += np.bincount(grams, minlength=(1 << FEATURE_BITS) + 1)[:-1]
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts_of[lang]))],
                                         names=["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, most: int = 20_000) -> LanguageModel:
    """Learn from text and lang of about ``most`` labelled rows; rows with a null in either are left out.

    The driver receives at most one count for each language and hashed n-gram.
    """
    rows = labelled.select("text", "lang").dropna()
    counts = bounded_sample(rows, "text", most).mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    totals, texts = np.zeros((1 << FEATURE_BITS, len(languages))), np.ones(len(languages))
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        grams = own[own["gram"] >= 0]
        totals[grams["gram"], k] = grams["n"]
        texts[k] = own["n"][own["gram"] < 0].sum()
    smoothed = totals + 0.5
    log_probs = np.vstack((np.log(smoothed / smoothed.sum(axis=0)), np.zeros(len(languages))))
    return LanguageModel(languages, log_probs.astype(np.float32), np.log(texts / texts.sum()))


def predict_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability."""
    names, scores = [], []
    for first, last in _slices([t or "" for t in texts]):
        part = [t or "" for t in texts[first:last]]
        two, three, starts = _grams(part)
        sums = np.add.reduceat(model.log_probs[two] + model.log_probs[three], starts, axis=0, dtype=np.float64) + model.log_priors
        best = sums.argmax(axis=1)
        certain = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        for text, k, score in zip(part, best.tolist(), certain.tolist()):
            known = any(map(str.isalpha, text))
            names.append(model.languages[k] if known else UNDETERMINED)
            scores.append(score if known else 0.0)
    return names, scores


def _predict(batches: Iterator[pa.RecordBatch], kept: list[str], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = predict_texts(batch.column("text").to_pylist(), model.value)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"])


def identify_languages(documents: DataFrame, model: LanguageModel, keep_columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add lang_pred, a language of the model, and score, its probability from 0 to 1.

    A null text or one without a letter gets ``und`` and 0, and so does every text
    if the model was fitted on no rows.
    """
    names = list(keep_columns)
    if not model.languages:
        return documents.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema), "lang_pred string, score double"])
    return documents.select(*dict.fromkeys([*names, "text"])).mapInArrow(partial(_predict, kept=names, model=documents.sparkSession.sparkContext.broadcast(model)), schema)
