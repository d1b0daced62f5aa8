"""Periodic runs: stretches of words that repeat themselves back to back.

A run is a stretch whose words equal those one period earlier, as long as it can be,
with at least LEAST_REPEATS periods.  Short periods are found by comparing each word with
the one so many places before it.  Longer periods are searched at several scales, each for
periods from ``scale`` to twice as many words:

* Passages of half the scale are hashed, and those that stand only once are left out.
* Minimizers, the smallest hashes in any window, are anchors.  They depend on the words
  around them alone, so inside a run they come again one period later.
* Equal anchors at a distance of the scale's periods are seeds.  Comparing words from
  there on in both directions gives the run.

Passages that recur within half their length are no anchors.  They belong to a run of a
much shorter period, and would make too many pairs; every run of the scale has others.
Many texts are searched together, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import Words, find_words, mix, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: The shortest period that is searched with minimizers.
FIRST_SCALE = 8
_LAST = np.uint64(2**64 - 1)

RUNS = "array<struct<start:long,length:long,period:long>>"


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= least
    return starts[long_enough], ends[long_enough]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values, in doubling steps."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _anchors(hashes: np.ndarray, scale: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers among passages that recur, ordered by hash and place, and all places that recur, ascending.

    ``places`` are those of passages that may recur.
    """
    # Most passages stand alone in a table by part of their hash, and needn't be sorted.
    slots = (hashes[places] & np.uint64((1 << max(10, len(places).bit_length() + 2)) - 1)).astype(np.int64)
    places = places[np.bincount(slots)[slots] > 1] if len(places) else places
    order = places[np.argsort(hashes[places], kind="stable")]
    gaps, equal = np.diff(order), np.diff(hashes[order]) == 0
    recurs, crowded = np.zeros(len(order), bool), np.zeros(len(order), bool)
    for side in (slice(1, None), slice(None, -1)):
        recurs[side] |= equal
        crowded[side] |= equal & (gaps <= scale // 4)
    values = np.full(len(hashes), _LAST)
    chosen = order[recurs & ~crowded]
    values[chosen] = mix(hashes[chosen], scale)
    window = min(len(values), 2 * scale - scale // 4 + 1)
    # A place is a minimizer if the smallest value of some window around it is its own.
    smallest = _sliding(values, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    highest = _sliding(np.concatenate((edge, smallest, edge)), window, np.maximum)
    return chosen[values[chosen] == highest[chosen]], np.sort(order[recurs])


def _seeds(codes: np.ndarray, hashes: np.ndarray, anchors: np.ndarray, scale: int) -> np.ndarray:
    """Period and place of pairs of equal anchors that a run may lie around."""
    found = [np.zeros((0, 2), np.int64)]
    # Anchors with equal hashes are more than a quarter of the scale apart.
    for step in range(1, 9):
        a, b = anchors[:-step], anchors[step:]
        periods = b - a
        near = (hashes[a] == hashes[b]) & (periods >= scale) & (periods < 2 * scale)
        a, periods = a[near], periods[near]
        # In a run, the words one period further on, or one period back, are equal too.
        ahead, behind = np.minimum(a + 2 * periods, len(codes) - 1), np.maximum(a - periods, 0)
        likely = (codes[a + periods] == codes[ahead]) & (ahead > a + periods) | (codes[behind] == codes[a]) & (behind < a)
        found.append(np.column_stack((periods[likely], a[likely])))
    return np.unique(np.concatenate(found), axis=0)


def _extent(codes: np.ndarray, place: int, period: int, step: int) -> int:
    """How many words from ``place`` on, in the direction of ``step``, equal those one period later."""
    count, chunk = 0, 64
    limit = len(codes) - period - place if step > 0 else place + 1
    while count < limit:
        size = min(chunk, limit - count)
        first = place + count if step > 0 else place - count - size + 1
        same = codes[first:first + size] == codes[first + period:first + period + size]
        if not same.all():
            return count + int(np.argmin(same if step > 0 else same[::-1]))
        count, chunk = count + size, chunk * 2
    return count


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of word codes as rows of start, length and period, ordered by start and period.

    Codes of different texts must differ; ``longest`` is the greatest number of words of a text.
    """
    found = []
    for period in range(1, min(FIRST_SCALE, longest // LEAST_REPEATS + 1)):
        least = max(LEAST_WORDS, LEAST_REPEATS * period) - period
        starts, ends = _stretches(codes[period:] == codes[:-period], least)
        found.append(np.column_stack((starts, ends + period - starts, np.full(len(starts), period))))
    scale, width, hashes, places = FIRST_SCALE, 1, codes, np.arange(len(codes))
    while LEAST_REPEATS * scale <= longest:
        while width < scale // 2:
            hashes = mix(hashes[:-width] + mix(hashes[width:], 3), 4)
            width *= 2
        places = places[places < len(hashes)]
        anchors, places = _anchors(hashes, scale, places)
        if not len(places):
            break
        runs, last = [], (0, 0)
        for period, place in _seeds(codes, hashes, anchors, scale).tolist():
            if period == last[0] and place < last[1]:
                continue
            start = place - _extent(codes, place - 1, period, -1) if place else 0
            end = place + _extent(codes, place, period, 1)
            last = (period, end)
            if end - start >= (LEAST_REPEATS - 1) * period:
                runs.append((start, end + period - start, period))
        found.append(np.array(runs, np.int64).reshape(-1, 3))
        # A passage of twice the length recurs only if both of its halves do.
        recurs = np.zeros(len(codes) + width, bool)
        recurs[places] = True
        places = places[recurs[places + width]]
        scale *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has all multiples of its smallest period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Each text's words without repeats of periods, joined by single spaces."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    # Every word is followed by a separator, which becomes the space.
    marks = np.zeros(len(words.data) + 2, np.int8)
    marks[words.starts[kept]] = 1
    marks[words.ends[kept] + 1] -= 1
    inside = np.cumsum(marks[:-2], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.ends] = 32
    places = np.concatenate(([0], np.cumsum(inside)))[offsets].tolist()
    out = data[inside].tobytes()
    return [out[a:max(a, b - 1)] for a, b in zip(places[:-1], places[1:])]


def text_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Words of each text, runs with places inside their texts, where each text's runs begin, and collapsed texts."""
    words = find_words(texts)
    sizes = np.diff(words.bounds)
    # With its text mixed in, a word never equals one of another text.
    codes = mix(words.codes + mix(np.repeat(np.arange(len(texts), dtype=np.uint64), sizes), 1), 2)
    runs = find_runs(codes, int(sizes.max(initial=0)))
    collapsed = _collapsed(words, runs, np.cumsum([0] + [len(t) + 1 for t in texts]))
    bounds = np.searchsorted(runs[:, 0], words.bounds)
    runs[:, 0] -= np.repeat(words.bounds[:-1], np.diff(bounds))
    return sizes, runs, bounds, collapsed


def _find(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("_text").cast(pa.binary()).to_pylist()]
        for first, last in slices(texts):
            sizes, runs, bounds, collapsed = text_runs(texts[first:last])
            structs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=["start", "length", "period"])
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[*kept, "n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, keep_columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find stretches of words that repeat with a fixed period.

    ``documents`` has text and the columns to keep.  Added columns:

    * n_words,
    * runs: start (the first word's number, from 0), length and smallest period of each run, by start and then period,
    * collapsed: the text's words joined by single spaces, without those that a run repeats after its first period.

    A null text, or one without words, has no runs and an empty collapsed text.  Kept columns that are named
    like an added one raise an error; rename them first.
    """
    names = list(keep_columns)
    if clash := {"n_words", "runs", "collapsed", "_text"}.intersection(names):
        raise ValueError(f"kept columns clash with results: {sorted(clash)}")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema), f"n_words long, runs {RUNS}, collapsed string"])
    return documents.select(*names, F.col("text").alias("_text")).mapInArrow(partial(_find, kept=names), schema)
