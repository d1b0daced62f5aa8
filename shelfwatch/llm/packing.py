"""Packing of tokenized documents into training sequences of fixed length.

Hierarchical best fit: every partition packs its pieces by best fit.  Sequences
that are nearly full are final.  The others become items for the next round, in as
many partitions as their number needs, until one partition has packed them all or
another round would hardly merge any.  An item carries the list of its pieces, which
the sequence length bounds, so nothing has to be joined back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged

#: Free tokens that a final sequence may have before the last round.
NEARLY_FULL = 8
#: Items that one task packs, on average.
ITEMS_PER_TASK = 50_000
#: The last round is the one that leaves more than this share of its items unfinished.
STUCK = 0.95
#: Stretches of text whose ids a task remembers.
REMEMBERED = 1_000_000

#: White space as the tokenizer's patterns read it; Python's own set is larger.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_chunks = re.compile(f"[^{WHITE_SPACE}]+").findall
#: Letters of Latin-1, which lower case keeps single, and perhaps one mark after them.
_plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@]?)").fullmatch


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space and never joins what it separates.

    Each stretch between white space is encoded once and remembered.  New plain
    words are encoded together, as one text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[n for token, n in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of plain words, each of which ends with the only end-of-word token it has."""
        if not words:
            return {}
        ids = self._encode(" ".join(words))
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        return {word: data[a:b] for word, a, b in zip(words, [0, *ends[:-1]], ends, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The texts' ids as little-endian unsigned 32-bit integers."""
        split = [_chunks(t) for t in texts]
        known = self.known
        new = {part for parts in split for part in parts if part not in known}
        plain = {part: (m[1].lower(), m[2]) for part in new if (m := _plain(part))}
        words = {word for word, _ in plain.values()}
        found = self._encode_words([w for w in words if w not in known])
        stops = {stop: self._encode(stop).tobytes() for _, stop in set(plain.values()) if stop}
        for part in new:
            if part in plain:
                word, stop = plain[part]
                found[part] = (found.get(word) or known[word]) + stops.get(stop, b"")
            else:
                found[part] = self._encode(part).tobytes()
        if len(known) < REMEMBERED:
            known.update(found)
            found = known
        return [b"".join([found.get(p) or known[p] for p in parts]) for parts in split]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


PIECE = ("piece", "start", "length", "ids_crc32")


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = word_tokenizer(tokenizer).encode
    end = np.array([end_id], "<u4").tobytes()
    for batch in _small(batches):
        rows, owner = [], []
        for i, ids in enumerate(encode([t or "" for t in batch.column("text").to_pylist()])):
            ids += end
            for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((k, at // 4, len(part) // 4, crc32(part)))
                owner.append(i)
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["doc_id", *PIECE])


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items, given from long to short, each into the fullest bin that still takes it.

    Bins are found by their free space; a bit for each free space that some bin has
    makes the search one integer operation.
    """
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for item, length in enumerate(lengths):
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            k = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, k = capacity, len(bins)
            bins.append([])
        bins[k].append(item)
        by_space[space - length].append(k)
        spaces |= 1 << (space - length)
    return bins


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, number: int) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    table = table.sort_by([("size", "descending"), ("item_id", "ascending")])
    bins = best_fit(table["size"].to_pylist(), capacity)
    sizes = table["size"].to_numpy()
    names = table["item_id"].to_pylist()
    members = table["members"].combine_chunks()
    counts = np.diff(members.offsets.to_numpy())
    order = np.fromiter(chain.from_iterable(bins), np.int64, len(sizes))
    taken = members.take(pa.array(order))
    ends = np.cumsum([len(b) for b in bins])
    offsets = np.concatenate(([0], np.cumsum(counts[order])))[np.concatenate(([0], ends))]
    filled = np.add.reduceat(sizes[order], np.concatenate(([0], ends[:-1])))
    yield pa.RecordBatch.from_arrays([
        pa.array([names[b[0]] for b in bins], pa.string()), pa.array(filled, pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), taken.flatten()),
        pa.array(filled >= capacity - NEARLY_FULL), pa.array(np.full(len(bins), number, np.int32))],
        names=["item_id", "size", "members", "done", "round"])


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Assign every document to training sequences of at most ``capacity`` tokens.

    ``documents`` has doc_id and text; ``tokenizer`` is the path of a word-level
    tokenizer file that every task can open.  A document is its ids and ``end_id``;
    a null or empty text is ``end_id`` alone.  Only longer documents are cut, into
    pieces of ``capacity`` tokens and a rest.  The result has one row per piece:

    * doc_id, piece (from 0), start (the document's ids before it), length,
    * ids_crc32: CRC-32 of the ids as little-endian unsigned 32-bit integers,
    * sequence_id, offset: the sequence and the piece's place in it, without gaps.

    Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = staged(documents.select("doc_id", "text").mapInArrow(
        partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"), "pieces")
    member = F.struct("doc_id", *PIECE)
    whole = pieces.where(F.col("length") == capacity).select(F.array(member).alias("members"))
    # Equal rows get one name here; either order of them gives the same packing.
    items = pieces.where(F.col("length") < capacity).select(
        F.concat_ws(":", "doc_id", "piece", "ids_crc32").alias("item_id"), F.col("length").alias("size"), F.array(member).alias("members"))
    left, finished, number = items.count(), [], 0
    schema = f"item_id string, size long, members array<struct<doc_id: {kind}, piece: int, start: bigint, length: bigint, ids_crc32: bigint>>, done boolean, round int"
    while left:
        tasks = -(-left // ITEMS_PER_TASK)
        # The name decides the partition, so a repeated task packs the same items the same way.
        dealt = items.repartition(tasks, F.xxhash64("item_id", F.lit(number)))
        packed = staged(dealt.mapInArrow(partial(_pack, capacity=capacity, number=number), schema), "packed")
        unfinished = packed.where("not done").count()
        if tasks == 1 or unfinished > STUCK * left:
            finished.append(packed.select("members"))
            break
        finished.append(packed.where("done").select("members"))
        items, number = packed.where("not done").select("item_id", "size", "members"), number + 1
        left = unfinished
    sequences = whole
    for part in finished:
        sequences = sequences.unionByName(part)
    sequences = staged(sequences.withColumn("sequence_id", F.monotonically_increasing_id()), "sequences")
    placed = sequences.select("sequence_id", F.posexplode("members").alias("place", "m"))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("m.doc_id", *(f"m.{c}" for c in PIECE), "sequence_id", F.coalesce(F.sum("m.length").over(before), F.lit(0)).alias("offset"))
