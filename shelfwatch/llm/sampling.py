"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``column``.

    The choice depends on the rows alone, so repeated tasks make it again.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
