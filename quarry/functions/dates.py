"""Calendar columns derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season of each calendar quarter: Q1 Winter, Q2 Spring, Q3 Summer, Q4 Autumn.
QUARTER_SEASONS = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Autumn"}


def parse_date(col: str | Column, fmt: str) -> Column:
    """Parse text with a pattern such as ``dd-MM-yyyy``; text that does not parse gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, fmt)


def season_of_quarter(quarter: Column) -> Column:
    out = None
    for q, name in QUARTER_SEASONS.items():
        out = F.when(quarter == q, F.lit(name)) if out is None else out.when(quarter == q, F.lit(name))
    return out


def calendar_columns(d: Column) -> dict[str, Column]:
    """Year, quarter, month, English month name, ISO week, English day name and season of a date."""
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "iso_week": F.weekofyear(d),
        "day_name": F.date_format(d, "EEEE"),
        "season": season_of_quarter(F.quarter(d)),
    }
