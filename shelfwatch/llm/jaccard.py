"""Near-duplicate groups by exact Jaccard similarity of word shingles.

Two texts link when the share of common shingles reaches a threshold.  Texts with
equal shingle sets are one class and are compared once.  If two sets are that
similar, then under any order of all shingles the first few of one set (its
prefix) hold one of the other's first few.  A pair is compared only if this holds
under several different orders:

1. Shingles that are rare in the corpus come first.  Classes meet at their common
   prefix shingles.
2. The same rarity with ties broken differently.
3. An order that ignores rarity.

Before a pair's texts are read again, counts of both sets' shingles in a few hashed
bins must allow enough common shingles.  Where one set has more in a bin than the
other, the surplus can't be common.

Rarity comes from a table of counts of fixed size over hashed shingles.  It shapes
the orders only, so shared counters can cost time but no link.

A large group of near copies meets at the same shingles.  Each meeting first
compares its members with one pivot.  Only members that these links leave in
different groups are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import mix, shingle_sets

#: Counters of the rarity table: one byte each when broadcast, 16 MB in all.
RARITY_BITS = 24
#: Parts in which tasks hand on their counters.
PART_BITS = 10
#: Tables of so many bits, hashed, say which shingles several texts have and which texts
#: take part in a comparison.  What they let through wrongly is sorted out by the joins.
SLOT_BITS = 24
ORDERS = (1, 2, 3)
#: Bins of a set's sketch, one byte each.
SKETCH_BITS = 7
#: Texts turned into Python objects at a time, and whose rows are handed on together.
#: A batch of Arrow rows can hold many times as many.
PIECE_ROWS = 500

SIGNATURE = "doc_id {id}, n_shingles long, set_key binary, sketch binary, part int, counts binary"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, PIECE_ROWS):
        yield batch.slice(first, PIECE_ROWS)


def _shingle_sets(piece: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    texts = [(t or b"").translate(LOWER) for t in piece.column("text").cast(pa.binary()).to_pylist()]
    return shingle_sets(texts, width)


def _set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """Shingles in each hashed bin; larger counts stay at 255, which can only hide a surplus."""
    bins = (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=1 << SKETCH_BITS), 255).astype(np.uint8).tobytes()


def signatures(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each text's set size, key and sketch, then the partition's shingle counts, compressed in parts."""
    counts = np.zeros(1 << RARITY_BITS, np.uint32)
    for piece in (p for batch in batches for p in _pieces(batch)):
        sizes, keys, sketches = [], [], []
        for shingles in _shingle_sets(piece, width):
            sizes.append(len(shingles))
            keys.append(_set_key(shingles) if len(shingles) else None)
            sketches.append(_sketch(shingles) if len(shingles) else None)
            np.add.at(counts, _bins(shingles), 1)
        none = [pa.nulls(len(sizes), schema.field(name).type) for name in ("part", "counts")]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()), *none], schema=schema)
    parts = counts.reshape(1 << PART_BITS, -1)
    used = np.flatnonzero(parts.any(axis=1))
    none = [pa.nulls(len(used), schema.field(name).type) for name in ("doc_id", "n_shingles", "set_key", "sketch")]
    # The first bytes of all counters come first, then the second ones: most of the rest is zero.
    packed = pa.array([compress(parts[k].view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for k in used], pa.binary())
    yield pa.RecordBatch.from_arrays([*none, pa.array(used.astype(np.int32)), packed], schema=schema)


def merged_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Magnitudes, in quarters of a doubling, of the sums of all tasks' counts for each part in the partition."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(decompress(packed.as_py()), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
            totals[part] = totals.get(part, 0) + counts.astype(np.int64)
    magnitudes = [np.round(4 * np.log2(total + 1)).astype(np.uint8).tobytes() for total in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(magnitudes, pa.binary())], names=["part", "counts"])


def prefix(shingles: np.ndarray, rarity: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The set's first shingles in one of the global orders, as many as the threshold needs."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    rank = mix(shingles, order)
    if order != ORDERS[-1]:
        rank = (rarity[_bins(shingles)].astype(np.uint64) << np.uint64(56)) | (rank >> np.uint64(8))
    if length < len(shingles):
        first = np.argpartition(rank, length - 1)[:length]
        return shingles[first[np.argsort(rank[first])]]
    return shingles[np.argsort(rank)]


def _prefixes(batch: pa.RecordBatch, width: int, percent: int, rarity) -> Iterator[list[tuple[bytes, int, np.ndarray]]]:
    """Key, size and first prefix of each set in the batch, piece by piece; copies in the batch give it once."""
    seen = set()
    for piece in _pieces(batch):
        found = []
        for shingles in _shingle_sets(piece, width):
            if len(shingles) and (key := _set_key(shingles)) not in seen:
                seen.add(key)
                found.append((key, len(shingles), prefix(shingles, rarity.value, ORDERS[0], percent)))
        if found:
            yield found


def prefix_tokens(batches: Iterator[pa.RecordBatch], width: int, percent: int, rarity) -> Iterator[pa.RecordBatch]:
    """The prefix shingles alone, to find those that several texts have."""
    for batch in batches:
        for found in _prefixes(batch, width, percent, rarity):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([tokens for *_, tokens in found]).view(np.int64))], names=["token"])


def _has_bit(slots: np.ndarray, bits) -> np.ndarray:
    return (bits.value[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


def prefix_rows(batches: Iterator[pa.RecordBatch], width: int, percent: int, rarity, shared) -> Iterator[pa.RecordBatch]:
    """One row for each prefix shingle that several texts may have."""
    for batch in batches:
        for found in _prefixes(batch, width, percent, rarity):
            columns = [[], [], [], []]
            for key, size, tokens in found:
                places = np.flatnonzero(_has_bit((tokens & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64), shared))
                for column, values in zip(columns, (tokens[places], [key] * len(places), np.full(len(places), size), places)):
                    column.append(values)
            tokens, keys, sizes, places = columns
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(tokens).view(np.int64)), pa.array([k for part in keys for k in part], pa.binary()),
                pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(np.concatenate(places).astype(np.int32))],
                names=["token", "set_key", "size", "place"])


def member_sets(batches: Iterator[pa.RecordBatch], width: int, percent: int, rarity, members) -> Iterator[pa.RecordBatch]:
    """Shingles, and prefixes under the further orders, of texts that take part in a comparison.

    Prefixes have half of each shingle's 64 bits.  They only need to show common ones, and
    equal shingles have equal halves.
    """
    for batch in batches:
        wanted = np.array(batch.column("slot").to_pylist(), np.int64)
        for piece in _pieces(batch.filter(pa.array(_has_bit(wanted, members)))):
            part = [s for s in _shingle_sets(piece, width) if len(s)]
            prefixes = [[prefix(s, rarity.value, order, percent).astype(np.uint32).view(np.int32) for s in part] for order in ORDERS[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in part], pa.binary()), pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64())), *(pa.array(x, pa.list_(pa.int32())) for x in prefixes)],
                names=["set_key", "shingles", "second", "third"])


def sketched_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches allow as many common shingles as the pair needs."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 1 << SKETCH_BITS).astype(np.int16) for c in ("sketch_a", "sketch_b"))
        size_a, size_b, need = (batch.column(c).to_numpy() for c in ("size_a", "size_b", "need"))
        possible = np.minimum(size_a - np.maximum(a - b, 0).sum(1), size_b - np.maximum(b - a, 0).sum(1))
        yield batch.filter(pa.array(possible >= need)).select(["a", "b", "need"])


def _pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([column.to_numpy().tobytes()], pa.binary()) for column in batch.columns], names=["places", "values"])


def _collected(table: DataFrame, size: int, kind: type) -> np.ndarray:
    """An array of ``size`` values from rows of a place and a value, both long; they reach the driver packed."""
    out = np.zeros(size, kind)
    for places, values in table.mapInArrow(_pack_pairs, "places binary, values binary").toLocalIterator():
        out[np.frombuffer(places, np.int64)] = np.frombuffer(values, np.int64).astype(kind)
    return out


def _rarity(rows: DataFrame) -> np.ndarray:
    """Magnitude of the count in each of the table's fixed number of counters."""
    table = np.zeros((1 << PART_BITS, 1 << (RARITY_BITS - PART_BITS)), np.uint8)
    counts = rows.where("part is not null").select("part", "counts").repartition("part").mapInArrow(merged_counts, "part int, counts binary")
    for part, magnitudes in counts.toLocalIterator():
        table[part] = np.frombuffer(magnitudes, np.uint8)
    return table.reshape(-1)


def _slot(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << SLOT_BITS))


def _bit_table(slots: DataFrame) -> np.ndarray:
    """A table of 2**SLOT_BITS bits with those of the given slots set."""
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    return _collected(words, 1 << (SLOT_BITS - 6), np.uint64)


def _enough(common: str, percent: int) -> F.Column:
    """Whether so many common shingles can make, or make, a link of sets a and b."""
    return F.expr(f"({common}) * {100 + percent} >= {percent} * (a.size + b.size)")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b, need) that share a prefix shingle under every order and then enough shingles."""
    short = sets.select("set_key", "second", "third")
    for side in "ab":
        pairs = pairs.join(short.select(F.col("set_key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("second", "third"))), side)
    pairs = pairs.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b", "need")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.where(F.size(F.array_intersect("shingles_a", "shingles_b")) >= F.col("need")).select("a", "b")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets.

    ``documents`` has doc_id and text.  The result has one row per input row:

    * doc_id,
    * n_shingles: distinct shingles of ``width`` words, letters A-Z in lower case.
      A text with fewer words has its whole sequence as one shingle.
    * component_id: the smallest doc_id reachable over links, its own included.

    A null text, or one without words, has no shingles and links with nothing.
    Repeated rows stay and are copies of each other.  Rows with a null doc_id are
    grouped too, but never name a group that has another id.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    schema = spark.createDataFrame([], SIGNATURE.format(id=texts.schema["doc_id"].dataType.simpleString())).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = staged(texts.mapInArrow(partial(signatures, width=width, schema=to_arrow_schema(schema)), schema), "signatures")
    rarity = spark.sparkContext.broadcast(_rarity(rows))
    signed = rows.where("part is null").select("doc_id", "n_shingles", "set_key")
    classes = staged(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")), "classes")

    several = texts.select("text").mapInArrow(partial(prefix_tokens, width=width, percent=percent, rarity=rarity), "token long").groupBy("token").count().where("count > 1")
    shared = spark.sparkContext.broadcast(_bit_table(several.select(F.expr(f"token & {(1 << SLOT_BITS) - 1}L").alias("slot"))))
    tokens = texts.select("text").mapInArrow(partial(prefix_rows, width=width, percent=percent, rarity=rarity, shared=shared), "token long, set_key binary, size int, place int") \
        .groupBy("token", "set_key").agg(F.first("size").alias("size"), F.first("place").alias("place"))
    tokens = staged(tokens, "prefixes")
    pivots = tokens.groupBy("token").agg(F.min(F.struct("place", "size", "set_key")).alias("b"), F.count("*").alias("n")).where("n > 1")
    meetings = staged(tokens.alias("a").join(pivots, "token").select("token", F.struct("a.place", "a.size", "a.set_key").alias("a"), "b", "n"), "meetings")

    # Sizes and places bound the common shingles: those before the first common one don't count.
    possible = _enough("least(a.size - a.place, b.size - b.place)", percent) & _enough("least(a.size, b.size)", percent)
    need = F.expr(f"cast(({percent} * (a.size + b.size) + {99 + percent}) div {100 + percent} as int)").alias("need")
    pair = [F.least("a.set_key", "b.set_key").alias("a"), F.greatest("a.set_key", "b.set_key").alias("b"), need]
    first = staged(meetings.where(F.col("a.set_key") != F.col("b.set_key")).where(possible).select(*pair).distinct(), "pivot_pairs")

    def compared(pairs: DataFrame) -> DataFrame:
        """Links among the pairs; only texts of pairs with fitting sketches are read in full again."""
        for side in "ab":
            pairs = pairs.join(classes.select(F.col("set_key").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
        pairs = staged(pairs.mapInArrow(sketched_pairs, "a binary, b binary, need int"), "sketched_pairs")
        members = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        slots = classes.join(members, "set_key", "left_semi").select(_slot("first_id").alias("slot"))
        bits = spark.sparkContext.broadcast(_bit_table(slots))
        sets = texts.select("text", _slot("doc_id").alias("slot")).mapInArrow(
            partial(member_sets, width=width, percent=percent, rarity=rarity, members=bits),
            "set_key binary, shingles array<long>, second array<int>, third array<int>")
        return staged(_links(pairs, staged(sets.dropDuplicates(["set_key"]), "member_sets")), "pair_links")

    pivot_links = compared(first)
    groups = connected_components(pivot_links)
    # Where only two sets meet, one is the pivot and the pair is done.
    grouped = meetings.where("n > 2").select("token", "a", F.col("a.set_key").alias("node")).join(groups, "node", "left") \
        .select("token", "a", F.coalesce("component", "node").alias("part"))
    open_tokens = grouped.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("token")
    grouped = staged(grouped.join(open_tokens, "token", "left_semi"), "open_meetings")
    other = grouped.select("token", F.col("a").alias("b"), F.col("part").alias("part_b"))
    rest = grouped.join(other, "token").where(F.col("part") < F.col("part_b")).where(possible).select(*pair).distinct().join(first, ["a", "b"], "left_anti")
    links = pivot_links.unionByName(compared(staged(rest, "other_pairs")))

    named = classes.join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left") \
        .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    return signed.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
