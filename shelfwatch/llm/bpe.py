"""Byte-level BPE by dynamic programming over prefixes.

For each prefix of a piece of text exactly one token can end its encoding: the one
that may follow the last token of the prefix before it.  With that token stored for
every prefix, the encoding is read off by walking back from the end.  Appended bytes
only add prefixes, and an edit leaves all prefixes before it as they are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfwatch.llm.packing import WHITE_SPACE

#: How a text is split before each part is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches that the pattern never splits across: words with the space before them, and other white space.
_stretches = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall
#: Stretches whose ids a task remembers.
REMEMBERED = 1_000_000


_split = regex.compile(SPLIT_PATTERN).findall


class Follows(dict):
    """Answers of ``Vocabulary.may_follow``, remembered for as many pairs as ``most``."""

    def __init__(self, ask, most: int = 2_000_000):
        super().__init__()
        self.ask, self.most = ask, most

    def __missing__(self, pair: tuple[int, int]) -> bool:
        answer = self.ask(*pair)
        if len(self) < self.most:
            self[pair] = answer
        return answer


class Vocabulary:
    """Tokens by their bytes, and the merge that makes each of them.

    ``ranks`` maps bytes to ids in merge order, single bytes first.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.longest = max(map(len, self.tokens))
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for number, token in enumerate(self.tokens):
            for cut in range(len(token) - 1, 0, -1):
                a, b = ranks.get(token[:cut], number), ranks.get(token[cut:], number)
                if a < number and b < number and self.may_follow(a, b):
                    self.parts[number] = a, b
                    self.merges[a, b] = number
                    break
        self.follows = Follows(self.may_follow)

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token b stays apart from token a when both stand side by side.

        Going back in time, the newer of the two is taken apart again.  If the
        tokens at the border would have merged before that, the pair can't occur.
        """
        before = len(self.tokens)
        while True:
            if self.merges.get((a, b), before) < before:
                return False
            newer = max(a, b)
            if newer not in self.parts:
                return True
            if a > b:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]


class PrefixTable:
    """The last token of every prefix of some bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, end: int) -> None:
        """Find the last tokens of further prefixes, up to ``end`` bytes."""
        find, longest, follows = self.vocabulary.ranks.get, self.vocabulary.longest, self.vocabulary.follows
        data, last = self.data, self.last
        for stop in range(len(last), end + 1):
            for start in range(max(0, stop - longest), stop):
                token = find(data[start:stop])
                if token is not None and (not start or follows[last[start], token]):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``.

        Later prefixes are found anew until as many in a row as the longest token
        has bytes end as they did; from there on nothing can change.
        """
        old = self.last[stop + 1:]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start + 1:]
        self._extend(start + len(data))
        same = 0
        for k, token in enumerate(old):
            if same >= self.vocabulary.longest:
                self.last.extend(old[k:])
                return
            self._extend(len(self.last))
            same = same + 1 if self.last[-1] == token else 0

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@cache
def _known(path: str) -> dict[str, bytes]:
    return {}


def _encode_stretch(vocabulary: Vocabulary, stretch: str, known: dict[str, bytes]) -> bytes:
    """Encode each part of the stretch by itself; words that differ by a mark after them share the work."""
    out = []
    for part in _split(stretch):
        if (ids := known.get(part)) is None:
            data = part.encode()
            whole = vocabulary.ranks.get(data)
            ids = np.array(PrefixTable(vocabulary, data).ids() if whole is None else [whole], "<u4").tobytes()
            if len(known) < REMEMBERED:
                known[part] = ids
        out.append(ids)
    return b"".join(out)


def encode_text(text: str, path: str) -> bytes:
    """The text's ids as little-endian unsigned 32-bit integers."""
    known, stretches = _known(path), _stretches(text)
    try:
        return b"".join([known[s] for s in stretches])
    except KeyError:
        vocabulary, out = load_vocabulary(path), []
        for stretch in stretches:
            if (ids := known.get(stretch)) is None:
                ids = _encode_stretch(vocabulary, stretch, known)
                if len(known) < REMEMBERED:
                    known[stretch] = ids
            out.append(ids)
        return b"".join(out)


def decode_ids(ids: bytes, path: str) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(load_vocabulary(path).tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _mapped(batches: Iterator[pa.RecordBatch], source: str, target: str, function, path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.num_rows
        for first in range(0, rows, 500):
            part = batch.slice(first, 500)
            values = [None if v is None else function(v, path) for v in part.column(source).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.binary())], names=[*part.schema.names, target])


def _with(df: DataFrame, source: str, target: str, function, path: str) -> DataFrame:
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), f"{target} binary"])
    return df.mapInArrow(partial(_mapped, source=source, target=target, function=function, path=path), schema)


def encode_column(df: DataFrame, ranks: str, column: str = "text") -> DataFrame:
    """Add ``ids``: the column's text encoded by the rank file at ``ranks``, which every task can open.

    The ids are little-endian unsigned 32-bit integers.  A null text has null ids,
    an empty one empty ids.  Special tokens are ordinary text.
    """
    return _with(df, column, "ids", encode_text, ranks)


def decode_column(df: DataFrame, ranks: str, column: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes of the column's ids; null for null."""
    return _with(df, column, "decoded", decode_ids, ranks)
