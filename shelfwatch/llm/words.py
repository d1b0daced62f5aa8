"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of characters other than space and the control characters tab
to carriage return.  In UTF-8 these separators are single bytes that occur in no
other character, so words are found on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEPARATORS = bytes([9, 10, 11, 12, 13, 32])
#: Bytes of text turned into arrays at a time; a longer text is taken alone.
SLICE_BYTES = 250_000

_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, SLICE_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that each seed gives an unrelated order of them."""
    out = values ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % 2**64)
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


class Words(NamedTuple):
    """Words of consecutive texts: 64-bit codes, byte ranges in ``data``, and where each text's words begin."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i]:bounds[i + 1]
    data: np.ndarray


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about SLICE_BYTES each."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def find_words(texts: list[bytes]) -> Words:
    """The words of each text, in order; equal words have equal codes."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    separator = _IS_SEPARATOR[data]
    before = np.concatenate(([True], separator[:-1]))
    starts = np.flatnonzero(before & ~separator)
    ends = np.flatnonzero(~before & separator)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(codes, starts, ends, np.searchsorted(starts, offsets), data)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for each window of ``width`` consecutive words."""
    count = max(0, len(codes) - width + 1)
    out = mix(codes[:count], width)
    for k in range(1, width):
        out = mix(out + codes[k:k + count], width)
    return out


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle codes.

    A text with fewer than ``width`` words has its whole sequence as one
    shingle; a text without words has none.
    """
    for first, last in slices(texts):
        words = find_words(texts[first:last])
        windows = window_codes(words.codes, width)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(windows[a:b - width + 1])
            else:
                yield window_codes(words.codes[a:b], b - a) if b > a else windows[:0]
