"""Order-independent card hands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_pairs(pairs: list[tuple[str, str]]) -> list[tuple[Column, Column]]:
    """Sort (first, second) column pairs by the integer made of the first value's digits
    followed by the second's, so (4, 9) -> 49 sorts before (1, 10) -> 110.

    Returns the sorted pairs as (first, second) column expressions, one per input position.
    The sort is one ``array_sort`` over structs inside the row: no shuffle, no Python.
    """
    def packed(a: str, b: str) -> Column:
        return F.concat(F.col(a).cast("string"), F.col(b).cast("string")).cast("bigint")

    cards = F.array_sort(F.array(*[
        F.struct(packed(a, b).alias("packed"), F.col(a).alias("first"), F.col(b).alias("second"))
        for a, b in pairs]))
    return [(F.get(cards, i)["first"], F.get(cards, i)["second"]) for i in range(len(pairs))]
