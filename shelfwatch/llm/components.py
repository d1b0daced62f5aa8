"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node onto the smallest node among them and itself.

    The large star moves neighbours above the node, the small star those below it.
    The smallest neighbour is aggregated first and joined back, so that a node with
    very many links is spread over tasks.
    """
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large \
        else links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.join(smallest, "u")
    if large:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smallest.select("u", F.col("m").alias("v"))) \
        .where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type.  Links to oneself, repeated
    and reversed links change nothing.  The result has node and component, and no
    row for nodes without links.
    """
    a, b = links.columns
    links = staged(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    state = None
    while True:
        links = staged(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
