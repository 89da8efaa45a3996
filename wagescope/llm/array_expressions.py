"""Native expressions for work on the arrays within one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array of integers, under an associative operation that leaves them as they are with 0.

    Appending to an array copies it, so long arrays are worked on in short runs, whose totals are then carried over.
    """

    def totals(items: Column) -> Column:
        def append(so_far: Column, item: Column) -> Column:
            return concat(so_far, array(combine(element_at(so_far, -1), item)))

        return aggregate(items, array(lit(0)), append)

    def in_runs(items: Column) -> Column:
        firsts = sequence(lit(1), greatest(size(items), lit(1)), lit(_CHUNK_SIZE))
        return transform(
            firsts, lambda first: totals(F.slice(items, first, _CHUNK_SIZE))
        )

    def carried_over(runs: Column) -> Column:
        def shifted(earlier: Column) -> Column:
            def shift(run: Column, number: Column) -> Column:
                return transform(
                    F.slice(run, 2, _CHUNK_SIZE),
                    lambda total: combine(earlier[number], total),
                )

            return flatten(transform(runs, shift))

        return let(totals(transform(runs, lambda run: element_at(run, -1))), shifted)

    return let(let(values, in_runs), carried_over)
