"""Access to the next and previous row in a global order, without one task for all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class OrderedBlocks:
    """Rows dealt into blocks by ranges of an orderable key.

    The outermost rows of each block are copied to the neighbouring blocks, so a
    window inside a block sees the right neighbour of each of its own rows.  Keys
    should be nearly unique, because equal keys stay in one block.  Null keys come
    first.  ``keys`` may give the key column by a cheaper way than ``rows``.
    """

    def __init__(self, rows: DataFrame, key: str, ties: tuple[str, ...] = (), keys: DataFrame | None = None):
        spark = rows.sparkSession
        keys = rows.select(key) if keys is None else keys
        count = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        # One row per range comes to the driver.
        ranges = keys.select(F.col(key).alias("k")).where("k is not null").repartitionByRange(count, "k") \
            .groupBy(F.spark_partition_id()).agg(F.min("k").alias("low"), F.max("k").alias("high")).orderBy("low").collect()
        lows, highs = [r["low"] for r in ranges], [r["high"] for r in ranges]
        self.size = len(ranges)
        kind = rows.schema[key].dataType
        self.order = [F.col("_lap"), F.col(key).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in ties)]
        steps = [1 << k for k in range(max(0, self.size.bit_length()) - 1, -1, -1)]
        bounds = F.lit(lows).cast(f"array<{kind.simpleString()}>") if lows else F.array().cast(f"array<{kind.simpleString()}>")

        def further(place: F.Column, step: F.Column) -> F.Column:
            return F.when(F.coalesce(F.get(bounds, place + step - 1) <= F.col(key), F.lit(False)), place + step).otherwise(place)

        # Binary search: how many ranges begin at or below the key.
        found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further) if steps else F.lit(0)
        block = F.greatest(found - 1, F.lit(0))
        own = F.struct(block.alias("block"), F.lit(0).alias("lap"), F.lit(True).alias("own"))
        copies = [own]
        if self.size:
            low, high = F.get(bounds, block), F.get(F.lit(highs).cast(f"array<{kind.simpleString()}>"), block)
            first = F.coalesce(F.col(key) == low, F.lit(False)) if not _has_nulls(keys, key) else \
                F.when(block == 0, F.col(key).isNull()).otherwise(F.coalesce(F.col(key) == low, F.lit(False)))
            last = F.coalesce(F.col(key) == high, F.lit(False))
            # The order is a ring: the first row also follows the last one.
            copies.append(F.when(first, F.struct(F.pmod(block - 1, F.lit(self.size)).alias("block"), F.when(block == 0, 1).otherwise(0).alias("lap"), F.lit(False).alias("own"))))
            copies.append(F.when(last, F.struct(F.pmod(block + 1, F.lit(self.size)).alias("block"), F.when(block == self.size - 1, -1).otherwise(0).alias("lap"), F.lit(False).alias("own"))))
        placed = rows.withColumn("_copy", F.explode(F.filter(F.array(*copies), lambda c: c.isNotNull())))
        self.rows = placed.select(*rows.columns, F.col("_copy.block").alias("_block"), F.col("_copy.lap").alias("_lap"), F.col("_copy.own").alias("_own")) \
            .repartition("_block").sortWithinPartitions("_block", *self.order)
        self.window = Window.partitionBy("_block").orderBy(*self.order)
        #: The same rows from last to first.
        self.reversed_window = Window.partitionBy("_block").orderBy(
            F.col("_lap").desc(), F.col(key).desc_nulls_last(), *(F.col(c).desc_nulls_last() for c in ties))


def _has_nulls(rows: DataFrame, key: str) -> bool:
    return bool(rows.where(F.col(key).isNull()).limit(1).count())
