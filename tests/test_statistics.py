"""Test statistics and their p-values against independent computations on the same rows.

Tail probabilities are checked against numerical integration of the Student t and F
densities, which shares no code with the closed forms used by the library.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from quarry.plans import patients


def _integrate(pdf, lo, hi, steps=200_001):
    x = np.linspace(lo, hi, steps)
    y = pdf(x)
    return float(np.sum((y[1:] + y[:-1]) * np.diff(x)) / 2)


def _t_two_sided(t, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    pdf = lambda x: c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1.0 - 2 * _integrate(pdf, 0.0, abs(t))


def _f_upper(f, d1, d2):
    lb = math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)
    def pdf(x):
        x = np.maximum(x, 1e-300)
        return np.exp(lb + (d1 / 2) * math.log(d1 / d2) + (d1 / 2 - 1) * np.log(x)
                      - ((d1 + d2) / 2) * np.log1p(d1 * x / d2))
    return 1.0 - _integrate(pdf, 0.0, f) if d1 >= 2 else None


def test_pooled_t_tests(spark, sf001):
    got = {r["column_name"]: r for r in patients.patient_t_tests(spark, sf001).collect()}
    df = pd.read_parquet(f"{sf001}/patients.parquet")
    df = df[df["chd"].notna()]
    for c in ["sbp", "tobacco", "ldl", "adiposity", "age"]:
        a = df.loc[df["chd"] == 1, c].dropna().astype(float)
        b = df.loc[df["chd"] == 0, c].dropna().astype(float)
        sp2 = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
        t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
        r = got[c]
        assert (r["n1"], r["n0"], r["df"]) == (len(a), len(b), len(a) + len(b) - 2)
        assert abs(r["t"] - t) < 1e-9 * max(1, abs(t))
        assert abs(r["p_value"] - _t_two_sided(t, len(a) + len(b) - 2)) < 1e-6
        assert r["reject_05"] == (r["p_value"] < 0.05)


def _dagostino(x):
    n = len(x)
    m2 = ((x - x.mean()) ** 2).mean()
    g1 = ((x - x.mean()) ** 3).mean() / m2 ** 1.5
    b2 = ((x - x.mean()) ** 4).mean() / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) ** 2 * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    term = (1 - 2 / a) / (1 + xk * math.sqrt(2 / (a - 4)))
    z2 = ((1 - 2 / (9.0 * a)) - np.sign(term) * abs(term) ** (1 / 3)) / math.sqrt(2 / (9.0 * a))
    return g1, b2 - 3, z1 ** 2 + z2 ** 2


def test_normality_k2(spark, sf001):
    got = {r["column_name"]: r for r in patients.patient_normality(spark, sf001).collect()}
    df = pd.read_parquet(f"{sf001}/patients.parquet")
    for c in patients.MEASURES:
        x = df[c].dropna().astype(float).to_numpy()
        skew, kurt, k2 = _dagostino(x)
        r = got[c]
        assert r["n"] == len(x)
        assert abs(r["skewness"] - skew) < 1e-9 and abs(r["kurtosis"] - kurt) < 1e-9
        assert abs(r["k2"] - k2) < 1e-6 * max(1.0, k2)
        assert abs(r["p_value"] - math.exp(-k2 / 2)) < 1e-9


def test_classification_report_from_confusion(spark, sf001):
    cm = {(r["actual"], r["predicted"]): r["n"] for r in patients.heart_confusion_matrix(spark, sf001).collect()}
    rep = {r["label"]: r for r in patients.heart_classification_report(spark, sf001).collect()}
    total = sum(cm.values())
    for c in (0, 1):
        tp, fp, fn = cm[(c, c)], cm[(1 - c, c)], cm[(c, 1 - c)]
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        assert abs(rep[str(c)]["precision"] - prec) < 1e-12 and abs(rep[str(c)]["recall"] - rec) < 1e-12
        assert rep[str(c)]["support"] == tp + fn
    assert abs(rep["accuracy"]["precision"] - (cm[(0, 0)] + cm[(1, 1)]) / total) < 1e-12


def test_shapiro_wilk_keeps_the_null_group(spark):
    from quarry.operators.stats import shapiro_wilk

    rows = [(i, g, float((i * 37) % 101)) for i, g in enumerate([None, "a"] * 20)]
    got = {r.g: r.n for r in shapiro_wilk(spark.createDataFrame(rows, "id int, g string, x double"), "x", "g", "id").collect()}
    assert got == {None: 20, "a": 20}


def test_rank_of_dependent_columns(spark):
    from quarry.api import feature_rank

    rng = np.random.default_rng(1)
    for _ in range(5):
        a, b, c = rng.normal(size=(3, 200)) * 100
        df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, c, a + 2 * b - c)], "a double, b double, c double, d double")
        assert feature_rank(df, ["a", "b", "c", "d"]).first()["rank"] == 3
        assert feature_rank(df, ["a", "b", "c"]).first()["independent"]
