"""Column expressions over arrays that several operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a string and as a regular expression.
SPACE = " \t\n\x0b\f\r"
SPACES = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def row_name(*values: Column | str) -> Column:
    """128 bits of hash that name a row by its values, so that no two of many billions share a name."""
    return F.struct(F.xxhash64(*values).alias("one"), F.xxhash64(F.lit(1), *values).alias("two"))


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return let(
        F.btrim(text, F.lit(SPACE)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACES)),
    )


def before_each(numbers: Column, combine: Callable[[Column, Column], Column], depth: int = 2) -> Column:
    """For each number of an array what ``combine`` makes of 0 and all numbers before it.

    ``combine`` is a sum or a maximum. Blocks of 64 numbers are combined first, and blocks of blocks in turn,
    so that the time hardly grows faster than the array.
    """
    size, zero = 64, F.lit(0).cast("long")

    def combined(own: Column, depth: int) -> Column:
        if depth == 0:
            return F.transform(own, lambda _, i: F.aggregate(F.slice(own, F.lit(1), i), zero, combine))
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(own) / size).cast("int")),
            lambda b: F.aggregate(F.slice(own, b * size + 1, F.lit(size)), zero, combine),
        )
        return let(let(blocks, lambda b: combined(b, depth - 1)), lambda b: F.transform(own, lambda _, i: F.aggregate(
            F.slice(own, F.floor(i / size).cast("int") * size + 1, i % size), F.get(b, F.floor(i / size).cast("int")), combine
        )))

    return let(numbers.cast("array<long>"), lambda own: combined(own, depth))


def totals_before(numbers: Column) -> Column:
    """For each number of an array the sum of those before it."""
    return before_each(numbers, lambda a, b: a + b)
