"""Null-preserving numeric helpers.

Spark's ``least`` and ``greatest`` skip null arguments, so ``least(x, 10)`` is 10 when ``x``
is null. Clamping and capping must keep a missing value missing, so they go through here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clamp(col: str | Column, lo: float | Column | None = None, hi: float | Column | None = None) -> Column:
    """``col`` limited to ``[lo, hi]``; null stays null. Either bound may be omitted."""
    x = _c(col)
    out = x
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(x.isNotNull(), out)
