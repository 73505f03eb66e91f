"""Feature preparation: scaling, encoding, expansion, seeded splits and samples.

Fitting returns a small parameter table (one row per column or level); applying is a
projection, so training statistics can be reused on new rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import rank_within, with_global_index


def stable_hash(seed: int, *cols: str | Column) -> Column:
    """A non-negative 63-bit hash of ``cols`` and ``seed``; identical on every run and
    partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols]) \
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def fit_scaler(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> DataFrame:
    """Parameter table (column_name, mean, sd) over non-null values; sd with divisor n - ddof."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    agg = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[sd(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("sd")) for i, c in enumerate(cols)])
    return agg.select(F.inline(rows))


def apply_scaler(df: DataFrame, params: DataFrame | dict, keep: Sequence[str] = ()) -> DataFrame:
    """z = (x - mean) / sd per fitted column; null stays null and a zero or null sd gives null.

    The parameter table has one row per column, so it is read once on the driver.
    """
    p = params if isinstance(params, dict) else {r["column_name"]: (r["mean"], r["sd"])
                                                  for r in params.collect()}
    out = []
    for c, (mean, sd) in p.items():
        if mean is None or sd is None or sd == 0:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*keep, *out)


def fit_minmax(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group: min and max of each column (non-null values)."""
    return df.groupBy(*by).agg(*[F.min(F.col(c).cast("double")).alias(f"{c}_min") for c in cols],
                               *[F.max(F.col(c).cast("double")).alias(f"{c}_max") for c in cols])


def minmax_scale(col: str, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); null when max = min."""
    return F.when(hi > lo, (F.col(col).cast("double") - lo) / (hi - lo))


def minmax_inverse(scaled: Column, lo: Column, hi: Column) -> Column:
    return lo + scaled * (hi - lo)


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Indicator rows (key, feature, value) for the sorted distinct levels of each column,
    without the first level when ``drop_first``. Null values give 0 for every level.

    Levels are distinct values, a small set collected once; the expansion is a projection.
    """
    pieces = []
    for c in cols:
        levels = sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect())
        if drop_first:
            levels = levels[1:]
        if not levels:
            continue
        arr = F.array(*[F.struct(F.lit(f"{c}={lv}").alias("feature"),
                                 F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias("value"))
                        for lv in levels])
        pieces.append(df.select(key, F.inline(arr)))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def label_encode(df: DataFrame, col: str, by_frequency: bool = True, name: str = "index") -> DataFrame:
    """Dense ids from 0 for the distinct values of ``col``: by falling frequency then value,
    or by value. Returns (value, n, index); the distributed global index assigns ids."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(col).asc()] if by_frequency else [F.col(col).asc()]
    return with_global_index(counts, order, name)


def polynomial_terms(cols: Sequence[str], degree: int) -> list[tuple[str, Column]]:
    """All monomials up to ``degree`` with a constant term, named like ``a^2`` and ``a*b``."""
    terms = [("1", F.lit(1.0))]
    for d in range(1, degree + 1):
        for combo in combinations_with_replacement(cols, d):
            parts = {}
            for c in combo:
                parts[c] = parts.get(c, 0) + 1
            name = "*".join(c if k == 1 else f"{c}^{k}" for c, k in parts.items())
            expr = F.lit(1.0)
            for c in combo:
                expr = expr * F.col(c).cast("double")
            terms.append((name, expr))
    return terms


def random_split(df: DataFrame, key: str, test_size: float, seed: int, exact: bool = False,
                 name: str = "is_test") -> DataFrame:
    """Seeded disjoint split on a stable hash of the key. With ``exact``, the
    ``ceil(test_size * n)`` rows of smallest hash are test (ranked by the global index)."""
    h = stable_hash(seed, key)
    if not exact:
        return df.withColumn(name, (h % F.lit(1_000_000)) < F.lit(int(round(test_size * 1_000_000))))
    n = df.count()
    n_test = math.ceil(test_size * n)
    ranked = with_global_index(df.withColumn("_h", h), [F.col("_h"), F.col(key)], "_pos")
    return ranked.withColumn(name, F.col("_pos") < n_test).drop("_h", "_pos")


def stratified_sample(df: DataFrame, key: str, strata: str, fraction: float, seed: int) -> DataFrame:
    """Exactly round-half-up(fraction * n_s) rows per stratum, the rows of smallest stable
    hash. Ranks come from the distributed index, so a large stratum is never sorted in one
    task."""
    h = stable_hash(seed, key)
    sizes = df.groupBy(strata).agg(F.count(F.lit(1)).alias("_ns"))
    ranked = rank_within(df.withColumn("_h", h), [strata], [F.col("_h"), F.col(key)], "_r")
    take = F.floor(F.lit(fraction) * F.col("_ns") + F.lit(0.5))
    return ranked.join(sizes, on=strata).where(F.col("_r") < take).drop("_h", "_r", "_ns")


def stratified_folds(df: DataFrame, key: str, strata: str, folds: int, seed: int,
                     name: str = "fold") -> DataFrame:
    """Fold 1..k from the rank within each stratum, so per label every fold holds the same
    number of rows give or take one."""
    h = stable_hash(seed, key)
    ranked = rank_within(df.withColumn("_h", h), [strata], [F.col("_h"), F.col(key)], "_r")
    return ranked.withColumn(name, (F.col("_r") % folds + 1).cast("int")).drop("_h", "_r")


def as_parameter_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)
