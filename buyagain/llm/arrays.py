"""Array expressions in time linear in the array, from built-in column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def before_each(x: Column, merge: Callable[[Column, Column], Column], zero: Column, levels: int = 2) -> Column:
    """For each element the merge of all elements before it, such as a running sum.

    Elements are merged in blocks, and blocks in larger ones, so no element looks at all earlier ones.
    """

    def built(x: Column, levels: int) -> Column:
        stretch = lambda start, n: F.aggregate(F.slice(x, start + 1, n), zero, merge)
        if not levels:
            return F.transform(x, lambda _, i: stretch(F.lit(0), i))
        last = F.floor((F.size(x) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda b: stretch(b * _BLOCK, F.lit(_BLOCK)))
        ahead = let(blocks, lambda b: built(b, levels - 1))
        return let(
            ahead, lambda a: F.transform(x, lambda _, i: merge(F.get(a, F.floor(i / _BLOCK).cast("int")), stretch(i - i % _BLOCK, i % _BLOCK)))
        )

    return let(x, lambda x: built(x, levels))
