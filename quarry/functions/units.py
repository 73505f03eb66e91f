"""Parsing numbers out of text: quantities with units, formatted numbers, positional tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" in raw listings.
MISSING_MARKERS = ["", "null", "N/A"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def leading_number(col: str | Column) -> Column:
    """The number before the first space of a text value; null if absent or not a number."""
    c = _c(col)
    head = F.substring_index(c, " ", 1)
    return F.when(c.isNull() | c.isin(*MISSING_MARKERS), F.lit(None).cast("double")) \
        .otherwise(head.try_cast("double"))


def unit_after_number(col: str | Column) -> Column:
    """The text after the first space, or null when there is none."""
    return F.get(F.split(_c(col), " ", 2), 1)


def parse_quantity(col: str | Column, factors: dict[str, float] | None = None) -> Column:
    """``"<number> <unit>"`` to a number, multiplied by ``factors[unit]`` when the unit is listed."""
    value = leading_number(col)
    if not factors:
        return value
    unit = unit_after_number(col)
    out = value
    for unit_name, factor in factors.items():
        out = F.when(unit == F.lit(unit_name), value * F.lit(float(factor))).otherwise(out)
    return out


def coerce_numeric(col: str | Column, default: float | None = None, to: str = "double") -> Column:
    """Strip thousands separators and cast; bad text becomes null (or ``default``)."""
    parsed = F.regexp_replace(_c(col), ",", "").try_cast(to)
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast(to))


def token_at(col: str | Column, position: int, sep: str = " ") -> Column:
    """Token ``position`` (zero-based) of the text split on ``sep``; null when absent."""
    return F.get(F.split(_c(col), sep), position)
