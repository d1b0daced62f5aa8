"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items of a block.
BLOCK = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def blocks(items: Column) -> Column:
    """The array cut into arrays of BLOCK items; one empty array if it has none.

    An aggregate that appends to an array copies it each time.  Within blocks, that
    stays cheap for arrays of any length.
    """
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))


def states_before(steps: Column, advance: Callable[[Column, Column], Column]) -> Column:
    """For each step, the number that ``advance(number, step)`` gave for all steps before it, from 0 on; then the last one."""
    start = F.struct(F.array().cast("array<int>").alias("seen"), F.lit(0).alias("now"))
    return F.aggregate(steps, start, lambda s, step: F.struct(F.concat(s["seen"], F.array(s["now"])).alias("seen"), advance(s["now"], step).alias("now")),
                       lambda s: F.concat(s["seen"], F.array(s["now"])))
