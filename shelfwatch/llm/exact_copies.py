"""Groups of identical texts.

Copies are combined in three stages, and each compares the whole texts, not digests
alone:

1. Every task keeps one row per text among its own rows.
2. The rows left meet by digest and salt, where the salt is the task they come from.
   So a text that is found everywhere is combined by many tasks.
3. The winners of all salts meet by digest.

Rows then look up their group by digest.  That step is salted too, since one group may
hold a large share of all rows.  Everything here is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged


def _winners(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_copies(documents: DataFrame, digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of each group stays.

    ``documents`` has doc_id and text; a null text counts as empty.  The result has one
    row per input row: doc_id, keep_id (the doc_id that stays), group_size, kept and
    digest.  Rows that repeat the doc_id that stays are all kept, as nothing tells them
    apart.  Rows without a doc_id stay only if no row with the same text has one.
    Texts with equal digests but different contents are different groups.
    """
    salts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.select("doc_id", digest(F.col("text")).alias("digest"), "text")

    # The first aggregation runs inside each task before anything is shuffled, as the task's number is part of its key.
    salted = signed.select("digest", "text", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
                           F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = _winners(_winners(salted, "digest", "salt", "text").repartition("digest"), "digest", "text")
    # Only texts that share their digest with another text are needed again.
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = staged(groups.select("digest", "keep_id", "group_size", F.when(shared, F.col("text")).alias("text")), "copy_groups")

    members = staged(signed.select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")), "copy_members")
    places = members.select("digest", "salt").distinct().join(groups.where("text is null").drop("text"), "digest")
    found = members.join(places, ["digest", "salt"]).select("doc_id", "keep_id", "group_size", "digest")
    different = groups.where("text is not null")
    if not different.isEmpty():
        found = found.unionByName(signed.join(different, ["digest", "text"]).select("doc_id", "keep_id", "group_size", "digest"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
