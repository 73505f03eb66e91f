"""Special functions for test statistics.

Column versions run inside Spark's generated code; the Python versions are applied only to
aggregated rows (one row per tested column or group), wrapped as vectorised pandas UDFs so
that results stay lazy DataFrames.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Coefficients of Wichura's algorithm AS241 (Applied Statistics 37(3), 1988) for the inverse
# of the standard normal CDF, listed from the constant term upwards.
_AS241_CENTRAL_NUM = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
                      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
                      33430.575583588128105, 2509.0809287301226727]
_AS241_CENTRAL_DEN = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
                      21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
                      5226.495278852545925]
_AS241_MID_NUM = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
                  3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
                  0.0227238449892691845833, 7.7454501427834140764e-4]
_AS241_MID_DEN = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
                  0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
                  1.05075007164441684324e-9]
_AS241_TAIL_NUM = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
                   0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
                   2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_TAIL_DEN = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
                   7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
                   2.04426310338993978564e-15]


def _horner(coefs, x):
    acc = None
    for c in reversed(coefs):
        acc = F.lit(c) if acc is None else acc * x + F.lit(c)
    return acc


def _horner_py(coefs, x):
    acc = 0.0
    for c in reversed(coefs):
        acc = acc * x + c
    return acc


def norm_ppf(p: Column) -> Column:
    """Inverse standard normal CDF of a probability column (null outside (0, 1)).

    Evaluated on Arrow batches with NumPy: written as a column expression, the three rational
    approximations repeat their argument dozens of times and the generated code grows far
    beyond what the JIT compiles well.
    """
    return _norm_ppf_udf(p.cast("double"))


def _norm_ppf_np(p: np.ndarray) -> np.ndarray:
    out = np.full(p.shape, np.nan)
    ok = (p > 0) & (p < 1)
    q = p - 0.5
    central = ok & (np.abs(q) <= 0.425)
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * _horner_py(_AS241_CENTRAL_NUM, r) / _horner_py(_AS241_CENTRAL_DEN, r)
    tail = ok & ~central
    tp = np.where(q[tail] <= 0, p[tail], 1.0 - p[tail])
    rt = np.sqrt(-np.log(tp))
    mag = np.where(rt <= 5.0,
                   _horner_py(_AS241_MID_NUM, rt - 1.6) / _horner_py(_AS241_MID_DEN, rt - 1.6),
                   _horner_py(_AS241_TAIL_NUM, rt - 5.0) / _horner_py(_AS241_TAIL_DEN, rt - 5.0))
    out[tail] = np.where(q[tail] < 0, -mag, mag)
    return out


@pandas_udf(DoubleType())
def _norm_ppf_udf(p: pd.Series) -> pd.Series:
    return pd.Series(_norm_ppf_np(p.to_numpy(dtype=float, na_value=np.nan)))


def norm_ppf_py(p: float) -> float:
    """Python twin of :func:`norm_ppf` for driver-side use on parameters."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _horner_py(_AS241_CENTRAL_NUM, r) / _horner_py(_AS241_CENTRAL_DEN, r)
    r = math.sqrt(-math.log(p if q <= 0 else 1.0 - p))
    if r <= 5.0:
        r -= 1.6
        x = _horner_py(_AS241_MID_NUM, r) / _horner_py(_AS241_MID_DEN, r)
    else:
        r -= 5.0
        x = _horner_py(_AS241_TAIL_NUM, r) / _horner_py(_AS241_TAIL_DEN, r)
    return -x if q < 0 else x


def norm_sf(z: Column) -> Column:
    """Upper tail probability P(Z > z) of the standard normal as a column."""
    return _norm_sf_udf(z.cast("double"))


@pandas_udf(DoubleType())
def _norm_sf_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: 0.5 * math.erfc(v / math.sqrt(2.0)) if pd.notna(v) else np.nan)


def norm_sf2(z: Column) -> Column:
    """Two-sided standard normal tail probability 2 * P(Z > |z|) as a column."""
    return _norm_sf2_udf(z.cast("double"))


@pandas_udf(DoubleType())
def _norm_sf2_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else np.nan)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def student_t_sf2_py(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_sf_py(f: float, d1: float, d2: float) -> float:
    """Upper tail probability of the F distribution."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@pandas_udf(DoubleType())
def _student_t_sf2_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([student_t_sf2_py(a, b) if pd.notna(a) and pd.notna(b) else np.nan
                      for a, b in zip(t, df)])


@pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_sf_py(a, b, c) if pd.notna(a) and pd.notna(b) and pd.notna(c) else np.nan
                      for a, b, c in zip(f, d1, d2)])


def student_t_sf2(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value column, for aggregated rows."""
    return F.nanvl(_student_t_sf2_udf(t.cast("double"), df.cast("double")), F.lit(None).cast("double"))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """F-distribution upper tail column, for aggregated rows."""
    return F.nanvl(_f_sf_udf(f.cast("double"), d1.cast("double"), d2.cast("double")),
                   F.lit(None).cast("double"))


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-(z * z) / 2.0) / F.lit(math.sqrt(2.0 * math.pi))
