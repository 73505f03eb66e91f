"""Tables behind distribution charts: histograms, kernel densities, box plots, letter values,
normal Q-Q points and two-dimensional bin counts. Drawing is left to the caller."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.special import norm_ppf, normal_pdf
from quarry.operators.ordering import with_global_index
from quarry.operators.quantiles import exact_quantiles
from quarry.functions.numeric import clamp


def _bounds(df: DataFrame, col: str):
    """Overall minimum and maximum as a one-row frame (min, max)."""
    return df.agg(F.min(col).cast("double").alias("_min"), F.max(col).cast("double").alias("_max"))


def histogram(df: DataFrame, col: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bins from the overall minimum to maximum, ``[lower, upper)`` with the last
    bin closed. Per group and bin: n, density = n / (group count * width) and cumulative share.
    Every bin appears for every group. Equal values all fall in bin 1 with a null density."""
    spark = df.sparkSession
    vals = df.where(F.col(col).isNotNull()).select(
        (F.col(by) if by else F.lit(0)).alias("_grp"), F.col(col).cast("double").alias("_v"))
    lo, hi = _bounds(vals, "_v").first()
    if lo is None:
        return spark.createDataFrame([], f"{by or 'grp'} bigint, bin int, lower double, upper double, "
                                         "n bigint, density double, cum_share double")
    width = (hi - lo) / bins
    bin_expr = (F.lit(1) if width == 0 else
                F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins)))
    counts = vals.groupBy("_grp", bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = vals.groupBy("_grp").agg(F.count(F.lit(1)).alias("_total"))
    grid = groups.select("_grp", "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, on=["_grp", "bin"], how="left").fillna(0, ["n"])
    w = Window.partitionBy("_grp").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    out = (out.withColumn("lower", F.lit(lo) + (F.col("bin") - 1) * F.lit(width))
           .withColumn("upper", F.when(F.col("bin") == bins, F.lit(hi))
                       .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)))
           .withColumn("density", F.col("n") / (F.col("_total") * F.lit(width)) if width > 0
                       else F.lit(None).cast("double"))
           .withColumn("cum_share", F.sum("n").over(w) / F.col("_total")))
    return out.select(F.col("_grp").alias(by) if by else F.col("_grp").alias("grp"), "bin", "lower",
                      "upper", F.col("n").cast("bigint").alias("n"), "density", "cum_share")


def kde(df: DataFrame, col: str, grid_size: int, by: str) -> DataFrame:
    """Gaussian kernel density per group on a shared grid of ``grid_size`` points from the
    overall minimum to maximum; bandwidth ``sd * n^(-1/5)`` (Scott).

    Each value is expanded over the grid inside the scan and summed by a hash aggregate with
    map-side combining, so only (group, grid point) partial sums are shuffled.
    """
    vals = df.where(F.col(col).isNotNull() & F.col(by).isNotNull()) \
        .select(F.col(by).alias("_grp"), F.col(col).cast("double").alias("_v"))
    lo, hi = _bounds(vals, "_v").first()
    step = (hi - lo) / (grid_size - 1) if grid_size > 1 and lo is not None else 0.0
    moments = vals.groupBy("_grp").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"))
    moments = moments.withColumn("bandwidth", F.when((F.col("_n") >= 2) & (F.col("_sd") > 0),
                                                     F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2))))
    sized = vals.join(F.broadcast(moments), on="_grp")  # one row per group
    grid = F.sequence(F.lit(0), F.lit(grid_size - 1))
    expanded = sized.select("_grp", "_n", "bandwidth", "_v", F.explode(grid).alias("grid_index"))
    x = F.lit(lo) + F.col("grid_index") * F.lit(step)
    kern = normal_pdf((x - F.col("_v")) / F.col("bandwidth"))
    sums = expanded.groupBy("_grp", "grid_index").agg(F.sum(kern).alias("_k"))
    out = sums.join(F.broadcast(moments), on="_grp")
    return out.select(F.col("_grp").alias(by), F.col("grid_index").cast("int").alias("grid_index"),
                      (F.lit(lo) + F.col("grid_index") * F.lit(step)).alias("x"), "bandwidth",
                      (F.col("_k") / (F.col("_n") * F.col("bandwidth"))).alias("density"))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box, outlier count."""
    vals = df.where(F.col(col).isNotNull() & F.col(by).isNotNull()) \
        .select(F.col(by), F.col(col).cast("double").alias("_v"))
    q = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], by=[by])
    q = q.select(by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = q.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = vals.join(F.broadcast(fences.select(by, "_lf", "_uf")), on=by)  # one row per group
    v = F.col("_v")
    whisk = joined.groupBy(by).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("n_outliers"))
    return q.join(whisk, on=by).select(by, "n", "q1", "median", "q3", "lower_whisker",
                                       "upper_whisker", "n_outliers")


def letter_values(df: DataFrame, col: str, depth: int) -> DataFrame:
    """Quantile pairs at tail shares 2^-(d+1) for d = 1..depth (linear interpolation)."""
    shares = [2.0 ** -(d + 1) for d in range(1, depth + 1)]
    probs = [*shares, *[1.0 - s for s in shares]]
    q = exact_quantiles(df, col, probs)
    rows = F.array(*[F.struct(F.lit(d + 1).alias("depth"), F.lit(s).alias("tail_share"),
                              F.col(f"q{d}").alias("lower"), F.col(f"q{d + depth}").alias("upper"))
                     for d, s in enumerate(shares)])
    return q.select(F.inline(rows))


def qq_points(df: DataFrame, col: str, tiebreak: str) -> DataFrame:
    """Sorted values against normal quantiles at i / (n + 1), with the line mean + sd * q."""
    vals = df.where(F.col(col).isNotNull()).select(col, tiebreak)
    stats = vals.agg(F.count(F.lit(1)).alias("_n"), F.avg(col).alias("_mean"),
                     F.stddev_samp(col).alias("_sd")).first()
    n, mean, sd = stats
    idx = with_global_index(vals, [col, tiebreak], "_pos")
    pos = F.col("_pos") + 1
    theo = norm_ppf(pos / F.lit(float(n + 1)))
    return idx.select(pos.cast("bigint").alias("position"), F.col(col).alias("value"),
                      theo.alias("theoretical"),
                      (F.lit(mean) + F.lit(sd) * theo).alias("line") if sd is not None
                      else F.lit(None).cast("double").alias("line"))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Two-dimensional equal-width bin counts for every unordered column pair; non-empty cells."""
    b = df.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
               *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols]).first()

    def bin_of(c):
        lo, hi = b[f"lo_{c}"], b[f"hi_{c}"]
        if lo is None:
            return F.lit(None).cast("int")
        if hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(1))
        return clamp(F.floor((F.col(c) - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1, hi=F.lit(bins))

    binned = df.select(*[bin_of(c).alias(c) for c in cols])
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(c2).alias("col_b"),
                               F.col(a).alias("bin_a"), F.col(c2).alias("bin_b"))
                      for a, c2 in combinations(cols, 2)])
    exploded = binned.select(F.inline(cells)).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return exploded.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


