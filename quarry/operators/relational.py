"""Relational building blocks: projection, predicates, recoding, joins, set operations, duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                   kind: str | None = None, rename: Mapping[str, str] | None = None,
                   lower: bool = False) -> DataFrame:
    """Keep or drop columns by name or by kind ('numeric', 'string'); rename; lower-case names."""
    names = list(keep) if keep is not None else df.columns
    if kind == "numeric":
        names = [n for n in names if isinstance(df.schema[n].dataType, NUMERIC_TYPES)]
    elif kind == "string":
        names = [n for n in names if isinstance(df.schema[n].dataType, T.StringType)]
    names = [n for n in names if n not in set(drop)]
    rename = dict(rename or {})
    out = []
    for n in names:
        target = rename.get(n, n)
        out.append(F.col(n).alias(target.lower() if lower else target))
    return df.select(*out)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true (null counts as false, as in SQL)."""
    return df.where(predicate)


def not_equal_keep_missing(col: str, value) -> Column:
    """``col != value`` that keeps rows where ``col`` is null, as pandas does."""
    return ~F.col(col).eqNullSafe(F.lit(value))


def patch_values(df: DataFrame, col: str, rules: Sequence[tuple[Column, object]]) -> DataFrame:
    """Overwrite ``col`` in the rows matching each condition, later rules winning."""
    expr = F.col(col)
    for cond, value in rules:
        expr = F.when(cond, F.lit(value) if not isinstance(value, Column) else value).otherwise(expr)
    return df.withColumn(col, expr)


def recode(df: DataFrame, col: str, mapping: Mapping, unmatched: str = "keep",
           out: str | None = None) -> DataFrame:
    """Map categories to codes; unmatched values are kept, set to null or set to 0."""
    mapped = F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), F.col(col))
    if unmatched == "keep":
        expr = F.coalesce(mapped, F.col(col))
    elif unmatched == "zero":
        expr = F.coalesce(mapped, F.lit(0))
    else:
        expr = mapped
    return df.withColumn(out or col, expr)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN in floating columns) in any of ``cols``."""
    cols = list(cols or df.columns)
    cond = F.lit(True)
    for c in cols:
        test = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            test = test & ~F.isnan(F.col(c))
        cond = cond & test
    return df.where(cond)


def derive_features(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns from expressions in one projection."""
    return df.withColumns(dict(exprs))


def bucketize(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed labelled bins ``(a, b]``; values at or below the lowest edge or above the
    highest give null. The last edge may be ``float('inf')``."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((c > F.lit(lo)) & (c <= F.lit(hi)), F.lit(label)).otherwise(out)
    return out


def bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a dimension table for broadcast only after checking its row count."""
    return F.broadcast(df) if bounded(df, max_rows) else df


def enrich_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Chained inner equi-joins of a fact table with dimension tables.

    Each dimension is broadcast only when its size is checked to be small; otherwise Spark
    shuffles both sides, and adaptive execution splits skewed key partitions.
    """
    out = fact
    for dim, on in dims:
        out = out.join(broadcast_if_small(dim, max_broadcast_rows), on=on, how="inner")
    return out


def frequency_filter(df: DataFrame, steps: Sequence[tuple[str, int]]) -> DataFrame:
    """Apply ``(key, threshold)`` steps once each, in order: keep rows whose key has more than
    ``threshold`` rows among the rows left by the previous steps."""
    out = df
    for key, threshold in steps:
        keep = out.groupBy(key).count().where(F.col("count") > threshold).select(key)
        out = out.join(keep, on=key, how="left_semi")
    return out


def set_difference(r: DataFrame, s: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``r[col]`` that do not occur in ``s[col]`` (null-safe)."""
    left = r.select(col).distinct()
    right = s.select(col).distinct()
    return left.join(right, on=left[col].eqNullSafe(right[col]), how="left_anti")


def union_rows(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct() if distinct else out


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Total rows minus distinct rows over ``cols``, as a one-row frame ``n_duplicates``.

    Distinct rows are counted through a grouped aggregate with map-side combining; nulls
    compare equal.
    """
    cols = list(cols or df.columns)
    grouped = df.groupBy(*cols).count()
    return grouped.agg((F.sum("count") - F.count(F.lit(1))).alias("n_duplicates"))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One row per key: the payload of the row that is largest under ``order``.

    Uses ``max(struct(order..., payload...))`` so the choice is a hash aggregate with map-side
    combining; no window sorts a hot key in one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    aggs = [F.max(F.struct(*fields)).alias("_best")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*key).agg(*aggs)
    cols = [*key, *[F.col(f"_best.{p}").alias(p) for p in payload]]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)
