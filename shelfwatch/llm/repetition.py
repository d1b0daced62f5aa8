"""Quality rules on repetition inside a text, found with suffix arrays.

Each text's suffixes are sorted by their words.  Neighbours in that order share
the longest common prefixes, and these prefixes are the text's repeated passages.
The rules limit the share of words that repeated passages cover, each word counted
once, and the length of the longest one.

Many texts are sorted together.  The sort doubles the compared length in each pass
and goes on only with suffixes that still tie, so unique text costs few passes and a
text of one repeated line some more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.words import Words, find_words, mix, slices

#: Shortest repeated passage, in words.
WINDOW = 5
#: Most words, in percent, that repeated passages may cover.
MAX_REPEATED_PERCENT = 20
#: Longest repeated passage that a kept text may have, in words.
MAX_LONGEST_REPEAT = 100
MIN_WORDS = 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def repeated_suffixes(codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that begin with a passage found elsewhere in their text, and its greatest length.

    ``codes`` are the words of consecutive texts and ``text_of`` the text of each.
    The result has the suffixes' first words, ascending, and for each the longest
    prefix, of WINDOW words or more, that it shares with another suffix of its text.
    """
    n = len(codes)
    # With its text mixed in, a word never equals one of another text.
    keys = mix(codes + mix(text_of.astype(np.uint64), 1), 2)
    order = np.argsort(keys)
    new = np.ones(n, bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.full(n + 1, -1, np.int64)  # place of the first suffix with the same beginning
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    active = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(active):
        at = order[active]
        pairs = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        by = np.argsort(pairs)
        order[active], pairs = at[by], pairs[by]
        new = np.ones(len(active), bool)
        new[1:] = pairs[1:] != pairs[:-1]
        rank = rank.copy()
        rank[order[active]] = np.maximum.accumulate(np.where(new, active, 0))
        levels.append(rank)
        active = active[~(new & np.append(new[1:], True))]
        width *= 2

    # Common prefixes of neighbours, put together from the compared lengths, the greatest first.
    shared = levels[min(2, len(levels) - 1)][order]
    places = np.flatnonzero(shared[1:] == shared[:-1])
    a, b, common = order[places], order[places + 1], np.zeros(len(places), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        step = np.where((ranks[a] == ranks[b]) & (ranks[a] >= 0), 1 << level, 0)
        a, b, common = np.minimum(a + step, n), np.minimum(b + step, n), common + step
    longest = np.zeros(n + 1, np.int64)
    np.maximum.at(longest, order[places], common)
    np.maximum.at(longest, order[places + 1], common)
    starts = np.flatnonzero(longest >= WINDOW)
    return starts, longest[starts]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text."""
    words: Words = find_words(texts)
    n_words = np.diff(words.bounds)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    characters = np.concatenate(([0], np.cumsum(~_IS_CONTINUATION[words.data], dtype=np.int64)))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, longest = repeated_suffixes(words.codes, text_of)
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest, -1)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text_of[starts], longest)
    return dict(zip(COUNTS, (
        n_words,
        _sums(characters[words.ends] - characters[words.starts], words.bounds),
        _sums(_IS_SYMBOL[words.data], offsets),
        np.array([_duplicate_lines(t) for t in texts], np.int64),
        _sums(np.cumsum(change[:-1]) > 0, words.bounds),
        most,
    )))


def _count_rows(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        for first, last in slices(texts):
            counts = text_counts(texts[first:last])
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(counts[c]) for c in COUNTS)], names=[*kept, *COUNTS])


def repetition_rules(documents: DataFrame, keep_columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict of each document.

    ``documents`` has text and the columns to keep.  Added columns:

    * n_words, word_chars: words and the characters in them,
    * n_symbols: characters of ``#*$%&|<>``,
    * n_dup_lines: lines with a word that equal an earlier line,
    * n_repeat_words: words inside passages of WINDOW or more words found twice or more, the first place included,
    * longest_repeat: words of the longest passage found twice,
    * base_failed: fewer than MIN_WORDS words, or repeats cover over MAX_REPEATED_PERCENT percent,
    * kept: false if base_failed or if the longest repeat exceeds MAX_LONGEST_REPEAT.

    A null or empty text has no words and is rejected.  Repeated rows get equal results.
    """
    names = list(keep_columns)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema), *(f"{c} long" for c in COUNTS)])
    rows = documents.select(*dict.fromkeys([*names, "text"])).mapInArrow(partial(_count_rows, kept=names), schema)
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return rows.selectExpr("*", f"{failed} as base_failed", f"not ({failed}) and longest_repeat <= {MAX_LONGEST_REPEAT} as kept")
