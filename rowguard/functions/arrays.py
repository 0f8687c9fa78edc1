"""General-purpose expressions over arrays and sorted values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def step_lookup(
    value: Column, bounds: Sequence[int], results: Sequence[Column]
) -> Column:
    """Binary search for the greatest bound <= `value` and return its result, or null if there is none.

    `bounds` must be sorted in ascending order.
    """

    def binary_search(low: int, high: int) -> Column:
        if high - low == 1:
            return results[low]
        mid = (low + high) // 2
        return F.when(value < bounds[mid], binary_search(low, mid)).otherwise(
            binary_search(mid, high)
        )

    return (
        F.when(value >= bounds[0], binary_search(0, len(bounds)))
        if bounds
        else F.lit(None)
    )


def count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of length `size` using binary search. Null input gives 0."""
    steps = F.lit([1 << bit for bit in reversed(range(max(size, 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    # In a join key, Spark can miss a column that is referenced only inside a lambda.
    return bind(value, binary_search)
