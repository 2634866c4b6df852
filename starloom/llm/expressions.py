"""Column expressions shared by the corpus jobs that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters between blanks; an empty array if there are none or the text is NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def total(values: Column) -> Column:
    """Sum of an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def xor(values: Column) -> Column:
    """All numbers of an array combined by exclusive or; 0 for none."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def xor_before(values: Column) -> Column:
    """For each element, the exclusive or of all elements before it.

    Works in blocks of about the square root of the length, so that long arrays stay feasible.
    """
    def within(v: Column, width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / width).cast("int")), lambda b: xor(F.slice(v, b * width + 1, width)))
        return let(blocks, lambda own: let(
            F.transform(own, lambda _, b: xor(F.slice(own, F.lit(1), b))),
            lambda before: F.transform(v, lambda _, i: F.get(before, F.floor(i / width).cast("int")).bitwiseXOR(
                xor(F.slice(v, i - i % width + 1, i % width))))))

    return F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(
        let(values, lambda v: let(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda width: within(v, width))))
