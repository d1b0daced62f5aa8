"""A Merkle manifest of a dataset: one digest that vouches for every document.

Each source has a tree.  Its leaves are digests of documents in the order of their ids,
and every run of FAN consecutive nodes has a parent.  The roots of all sources, in the
order of their names, are the leaves of one more tree, whose root vouches for everything.
A document's proof holds the siblings on its way to that root.

A level of a tree is a table of nodes.  Lag and lead columns at fixed offsets hold the
nodes around each node.  Those outside its run are masked, and what is left are its
siblings.  The first child of a run has the whole run beside it and computes the parent.
Windows span blocks of whole runs, so that a large source is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.operators.reports import number_rows

#: Children of a node.
FAN = 16
#: Nodes in a window: a multiple of FAN.
BLOCK = FAN * 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def document_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row's fields: each ``-`` if null, else its length in bytes, a colon and its value."""
    values = [F.col(f"`{name}`").cast("string") for name in fields]
    return _digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, the digests of the siblings on either side, and whether the node is ``alone`` in its tree.

    ``nodes`` has tree, place (from 0 without gaps) and digest.
    """
    block = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK))
    ordered, slot = block.orderBy("place"), F.col("place") % FAN
    in_block = F.count("*").over(block)
    run_length = F.least(F.lit(FAN), in_block - F.col("place") % BLOCK + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(ordered)).otherwise("") for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < run_length, F.lead("digest", k).over(ordered)).otherwise("") for k in range(1, FAN)]
    return nodes.select("*", F.concat(*before).alias("left"), F.concat(*after).alias("right"), ((F.col("place") == 0) & (in_block == 1)).alias("alone"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees above the given leaves, these included, and the root of each tree."""
    levels, roots = [nodes], []
    while True:
        first = with_siblings(levels[-1]).where(F.col("place") % FAN == 0)
        above = F.when(F.col("alone"), F.col("digest")).otherwise(_digest(F.col("digest"), F.col("right")))
        parents = staged(first.select("tree", F.floor(F.col("place") / FAN).alias("place"), above.alias("digest"), "alone"), "manifest_level")
        roots.append(parents.where("alone").select("tree", F.col("digest").alias("root")))
        if parents.where("not alone").isEmpty():
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(parents.where("not alone").drop("alone"))


def _with_proofs(levels: list[DataFrame], beyond: DataFrame) -> DataFrame:
    """The leaves with their proofs, from the top level down.

    ``beyond`` has each tree and the proof of its root, with other columns that all
    leaves of the tree get.  A proof lists the siblings of each level, left and right.
    """
    extra = [c for c in beyond.columns if c not in ("tree", "proof")]
    above = None
    for nodes in reversed(levels):
        rows = with_siblings(nodes).withColumn("above", F.floor(F.col("place") / FAN))
        kept = [*nodes.columns, *extra]
        found = rows.where("alone").join(beyond, "tree").select(*kept, "proof")
        if above is not None:
            step = F.array(F.struct("left", "right"))
            proofs = above.select("tree", F.col("place").alias("above"), F.col("proof").alias("rest"), *extra)
            found = found.unionByName(rows.where("not alone").join(proofs, ["tree", "above"]).select(*kept, F.concat(step, "rest").alias("proof")))
        above = found
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: _digest(level["left"], digest, level["right"]))


def merkle_manifest(documents: DataFrame, received: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest of ``documents``, with a check of the copy in ``received``.

    Both tables have the columns of ``fields``, doc_id and source among them.  The result
    has one row per document:

    * doc_id, leaf, subroot (of its source) and root,
    * proof: per level from the leaf up, the digests of its siblings, joined, on the left and on the right,
    * folded_root: the root by the proof and the received copy; null if no copy was received,
    * verified: whether that is the root.

    Rows without a source form a source of their own, before all others.  Rows that repeat
    an id are leaves of their own, in the order of their digests.  If the copy repeats an
    id with different contents, the smallest digest counts.  An empty table has no root
    and no rows.
    """
    # A null source sorts before all others and differs from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    leaves = documents.select("doc_id", tree, document_digest(fields).alias("digest"))
    copies = received.select("doc_id", document_digest(fields).alias("copy")).groupBy("doc_id").agg(F.min("copy").alias("copy"))
    leaves = leaves.join(copies, leaves["doc_id"].eqNullSafe(copies["doc_id"]), "left").select(leaves["*"], "copy")
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]
    leaves = staged(number_rows(leaves, "tree", order, "place").withColumn("place", F.col("place") - 1), "manifest_leaves")

    levels, subroots = _grow(leaves)
    tops = subroots.select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    tops = number_rows(tops, "all", [F.col("name").asc()], "place").select(F.col("all").alias("tree"), F.col("place") - 1, "name", "digest")
    tops = staged(tops.toDF("tree", "place", "name", "digest"), "manifest_sources")
    top_levels, roots = _grow(tops)
    none = F.array().cast("array<struct<left:string,right:string>>")
    sources = _with_proofs(top_levels, roots.withColumn("proof", none))
    sources = staged(sources.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "source_proofs")
    again = folded(F.col("copy"), F.col("proof"))
    return _with_proofs(levels, sources).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", again.alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
