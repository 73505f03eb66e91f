"""Correlation, covariance and hypothesis tests.

Spark reduces the data to a few sums per column or group in one pass; closed-form statistics
are column expressions over those sums, and tail probabilities that need special functions
run as vectorised UDFs over the aggregated rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.special import f_sf, norm_ppf, norm_sf, student_t_sf2
from quarry.operators.ordering import rank_within
from quarry.operators.profile import to_long
from quarry.functions.numeric import clamp


def _pairs(cols: Sequence[str], ordered: bool, diagonal: bool):
    if ordered:
        return [(a, b) for a in cols for b in cols if diagonal or a != b]
    return list(combinations(cols, 2))


def _pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Co-moments of each column pair over the rows where both values are present:
    ``(col_a, col_b, n, sxy, sxx, syy)``, with x = col_a and y = col_b.

    Every row is expanded to one small struct per pair and grouped by the pair. The grouping
    key has as many values as there are pairs, so map-side partial aggregation reduces each
    task's rows to one buffer per pair before anything is shuffled, and the generated code
    stays small however many pairs there are.
    """
    base = df.select(*[F.col(c).cast("double").alias(c) for c in {c for p in pairs for c in p}])
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])
    long = base.select(F.inline(cells))
    return long.groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))


def correlation_pairs(df: DataFrame, cols: Sequence[str], ordered: bool = False) -> DataFrame:
    """Pearson r for column pairs over rows where both are present, from one aggregate.

    r = Sxy / sqrt(Sxx * Syy); null with fewer than two complete rows or a constant column.
    Rows: (col_a, col_b, n, r).
    """
    spark = df.sparkSession
    upper = list(combinations(cols, 2))
    m = _pair_moments(df, upper)
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = clamp(F.when((F.col("n") >= 2) & (denom > 0), F.col("sxy") / denom), -1.0, 1.0)
    stats = m.select("col_a", "col_b", F.col("n").cast("bigint").alias("n"), r.alias("r"))
    if not ordered:
        return stats
    # Both orders of each pair: the per-pair table is tiny (one row per pair).
    swapped = stats.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "r")
    wanted = spark.createDataFrame(_pairs(cols, True, diagonal=False), "col_a string, col_b string")
    return wanted.join(stats.unionByName(swapped), on=["col_a", "col_b"], how="left")


def covariance_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered pair, diagonal included, over rows
    where both values are present. Rows: (col_a, col_b, n, cov)."""
    spark = df.sparkSession
    upper = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    m = _pair_moments(df, upper)
    n = F.col("n")
    stats = m.select("col_a", "col_b", n.cast("bigint").alias("n"),
                     F.when(n >= 2, F.col("sxy") / (n - 1)).alias("cov"))
    swapped = stats.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "cov")
    wanted = spark.createDataFrame([(a, b) for a in cols for b in cols], "col_a string, col_b string")
    return wanted.join(stats.unionByName(swapped), on=["col_a", "col_b"], how="left")


def t_tests(df: DataFrame, cols: Sequence[str], group: str, positive=1, negative=0) -> DataFrame:
    """Two-sided two-sample Student t tests with pooled variance, one row per column."""
    long = to_long(df.where(F.col(group).isin(positive, negative)), cols, [group]) \
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    g1 = F.col(group) == F.lit(positive)
    g0 = F.col(group) == F.lit(negative)
    stats = long.groupBy("column_name").agg(
        F.count_if(g1).alias("n1"), F.count_if(g0).alias("n0"),
        F.avg(F.when(g1, F.col("value"))).alias("mean1"), F.avg(F.when(g0, F.col("value"))).alias("mean0"),
        F.var_samp(F.when(g1, F.col("value"))).alias("var1"), F.var_samp(F.when(g0, F.col("value"))).alias("var0"))
    n1, n0 = F.col("n1"), F.col("n0")
    dof = n1 + n0 - 2
    sp2 = ((n1 - 1) * F.col("var1") + (n0 - 1) * F.col("var0")) / dof
    ok = (n1 >= 2) & (n0 >= 2) & (sp2 > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean0")) / F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0)))
    out = stats.select("column_name", "n1", "n0", "mean1", "mean0", t.alias("t"),
                       F.when(ok, dof).cast("bigint").alias("df"))
    out = out.withColumn("p_value", student_t_sf2(F.col("t"), F.col("df")))
    return out.withColumn("reject_05", F.col("p_value") < 0.05).withColumn("reject_01", F.col("p_value") < 0.01)


def anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance: k, n, SSB, SSW, F and its upper-tail p-value.

    Group moments come from one aggregate; SSW = sum over groups of (n_g - 1) * var_g.
    """
    base = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    groups = base.groupBy(group).agg(F.count(F.lit(1)).alias("ng"), F.avg(value).alias("mg"),
                                     F.coalesce(F.var_samp(value), F.lit(0.0)).alias("vg"))
    # SSB = sum n_g * m_g^2 - (sum n_g * m_g)^2 / n, over the (small) group table.
    total = groups.agg(F.count(F.lit(1)).alias("k"), F.sum("ng").alias("n"),
                       F.sum(F.col("ng") * F.col("mg")).alias("s1"),
                       F.sum(F.col("ng") * F.col("mg") * F.col("mg")).alias("s2"),
                       F.sum((F.col("ng") - 1) * F.col("vg")).alias("ssw"))
    ssb = F.greatest(F.lit(0.0), F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"))
    out = total.select(F.col("k").cast("bigint").alias("k"), F.col("n").cast("bigint").alias("n"),
                       ssb.alias("ssb"), "ssw")
    f = F.try_divide(F.col("ssb") / (F.col("k") - 1), F.col("ssw") / (F.col("n") - F.col("k")))
    out = out.withColumn("f", F.when(F.col("k") > 1, f))
    out = out.withColumn("p_value", f_sf(F.col("f"), F.col("k") - 1, F.col("n") - F.col("k")))
    return out.withColumn("reject_05", F.col("p_value") < 0.05)


def _skew_kurt_z(n, g1, b2):
    """D'Agostino (1990) z-scores of sample skewness ``g1`` and Pearson kurtosis ``b2``."""
    y = g1 * F.sqrt(((n + 1) * (n + 3)) / (F.lit(6.0) * (n - 2)))
    beta2 = (F.lit(3.0) * (n * n + 27 * n - 70) * (n + 1) * (n + 3)) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.lit(-1.0) + F.sqrt(F.lit(2.0) * (beta2 - 1))
    delta = F.lit(1.0) / F.sqrt(F.lit(0.5) * F.log(w2))
    alpha = F.sqrt(F.lit(2.0) / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    z_skew = delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1))

    e = F.lit(3.0) * (n - 1) / (n + 1)
    varb2 = F.lit(24.0) * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = (F.lit(6.0) * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                 * F.sqrt(F.lit(6.0) * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = F.lit(6.0) + F.lit(8.0) / sqrtbeta1 * (F.lit(2.0) / sqrtbeta1 + F.sqrt(1 + F.lit(4.0) / (sqrtbeta1 * sqrtbeta1)))
    term1 = F.lit(1.0) - F.lit(2.0) / (F.lit(9.0) * a)
    denom = F.lit(1.0) + x * F.sqrt(F.lit(2.0) / (a - 4.0))
    term2 = F.signum(denom) * F.pow((F.lit(1.0) - F.lit(2.0) / a) / F.abs(denom), F.lit(1.0 / 3.0))
    z_kurt = F.when(denom != 0, (term1 - term2) / F.sqrt(F.lit(2.0) / (F.lit(9.0) * a)))
    return z_skew, z_kurt


def normality_k2(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """D'Agostino-Pearson omnibus test per column from central moments of one aggregate.

    Skewness and excess kurtosis are the population moment ratios; p = exp(-K2 / 2).
    Columns with fewer than 8 values get null statistics.
    """
    long = to_long(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    m = long.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                        F.skewness("value").alias("skewness"),
                                        F.kurtosis("value").alias("kurtosis"))
    n = F.col("n")
    z_skew, z_kurt = _skew_kurt_z(n, F.col("skewness"), F.col("kurtosis") + 3.0)
    ok = n >= 8
    k2 = F.when(ok, z_skew * z_skew + z_kurt * z_kurt)
    return (m.select("column_name", n.cast("bigint").alias("n"),
                     F.when(ok, F.col("skewness")).alias("skewness"),
                     F.when(ok, F.col("kurtosis")).alias("kurtosis"), k2.alias("k2"))
            .withColumn("p_value", F.exp(-F.col("k2") / 2.0))
            .withColumn("is_normal", F.col("p_value") > 0.05))


def shapiro_wilk(df: DataFrame, value: str, by: str, tiebreak: str) -> DataFrame:
    """Shapiro-Wilk W per group with Royston's (1992) coefficients and p-value.

    Ranks come from the distributed global index (no group is sorted in one task); the
    coefficients are expressions of the rank and the group size, combined in two aggregates.
    """
    # In a struct a null group equals itself, so it isn't lost in the joins below.
    base = df.select(F.struct(F.col(by).alias("of")).alias("_grp"), F.col(value).cast("double").alias("_x"),
                     F.col(tiebreak)) \
        .where(F.col("_x").isNotNull())
    ranked = rank_within(base, ["_grp"], ["_x", tiebreak], "_r0")
    sizes = base.groupBy("_grp").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                     F.avg("_x").alias("mean"))
    r = ranked.join(sizes, on="_grp")  # group table: one row per group
    n = F.col("n")
    i = F.col("_r0") + 1
    m_i = norm_ppf((i - F.lit(0.375)) / (n + F.lit(0.25)))
    r = r.withColumn("_m", m_i)
    summ = r.groupBy("_grp").agg(F.sum(F.col("_m") * F.col("_m")).alias("mm"),
                                 F.sum((F.col("_x") - F.col("mean")) ** 2).alias("ss"))
    g = sizes.join(summ, on="_grp")
    u = F.lit(1.0) / F.sqrt(n)
    m_n = norm_ppf((n - F.lit(0.375)) / (n + F.lit(0.25)))
    m_n1 = norm_ppf((n - F.lit(1.375)) / (n + F.lit(0.25)))
    c_n = m_n / F.sqrt(F.col("mm"))
    c_n1 = m_n1 / F.sqrt(F.col("mm"))
    a_n = (c_n + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4
           - 2.706056 * u ** 5)
    a_n1 = (c_n1 + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4
            - 3.582633 * u ** 5)
    big = n > 5
    phi = F.when(big, (F.col("mm") - 2 * m_n ** 2 - 2 * m_n1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)) \
        .otherwise((F.col("mm") - 2 * m_n ** 2) / (1 - 2 * a_n ** 2))
    g = g.select("_grp", "n", "ss", a_n.alias("a_n"), a_n1.alias("a_n1"), phi.alias("phi"))
    rr = r.select("_grp", "_r0", "_x", "_m").join(g, on="_grp")
    pos = F.col("_r0") + 1
    nn = F.col("n")
    three = nn == 3
    coef = (F.when(three & (pos == 1), F.lit(-math.sqrt(0.5)))
            .when(three & (pos == 3), F.lit(math.sqrt(0.5)))
            .when(three, F.lit(0.0))
            .when(pos == nn, F.col("a_n"))
            .when(pos == 1, -F.col("a_n"))
            .when((nn > 5) & (pos == nn - 1), F.col("a_n1"))
            .when((nn > 5) & (pos == 2), -F.col("a_n1"))
            .otherwise(F.col("_m") / F.sqrt(F.col("phi"))))
    wsum = rr.groupBy("_grp").agg(F.sum(coef * F.col("_x")).alias("ax"))
    out = g.join(wsum, on="_grp")
    w = clamp(F.col("ax") ** 2 / F.col("ss"), hi=1.0)
    out = out.withColumn("w", F.when((F.col("n") >= 3) & (F.col("ss") > 0), w))
    out = out.withColumn("p_value", _royston_p(F.col("w"), F.col("n")))
    return out.select(F.col("_grp.of").alias(by), F.col("n").cast("bigint").alias("n"), "w", "p_value",
                      (F.col("p_value") > 0.05).alias("is_normal"), (F.col("n") <= 5000).alias("calibrated"))


def _royston_p(w, n):
    """Royston's normalising transformation of W to an upper-tail p-value."""
    ln_n = F.log(n)
    one_minus = F.lit(1.0) - w
    # n = 3: exact distribution.
    p3 = F.lit(6.0 / math.pi) * (F.asin(F.sqrt(w)) - F.lit(math.asin(math.sqrt(0.75))))
    # 4 <= n <= 11.
    gamma = F.lit(0.459) * n - 2.273
    m_small = F.lit(0.5440) - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
    s_small = F.exp(F.lit(1.3822) - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
    z_small = (-F.log(gamma - F.log(one_minus)) - m_small) / s_small
    # n >= 12.
    m_big = F.lit(0.0038915) * ln_n ** 3 - 0.083751 * ln_n ** 2 - 0.31082 * ln_n - 1.5861
    s_big = F.exp(F.lit(0.0030302) * ln_n ** 2 - 0.082676 * ln_n - 0.4803)
    z_big = (F.log(one_minus) - m_big) / s_big
    z = F.when(n <= 11, z_small).otherwise(z_big)
    upper = norm_sf(z)
    p = F.when(n == 3, F.greatest(F.lit(0.0), p3)).otherwise(upper)
    return F.when(w.isNull(), F.lit(None).cast("double")).when(w >= 1.0, F.lit(1.0)).otherwise(p)
