"""Summaries and searches compared with plain Python and NumPy on the same rows."""

from __future__ import annotations

import statistics

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.plans import cars, embeddings, patients, shows
from test_statistics import _dagostino


def test_qq_points(spark, sf001):
    got = patients.patient_qq_points(spark, sf001).orderBy("position").collect()
    v = np.sort(pd.read_parquet(f"{sf001}/patients.parquet")["sbp"].dropna().to_numpy(dtype=float))
    n = len(v)
    assert [r["position"] for r in got] == list(range(1, n + 1))
    assert [r["value"] for r in got] == v.astype(int).tolist()
    nd = statistics.NormalDist()
    for r in got[:: max(1, n // 50)]:
        q = nd.inv_cdf(r["position"] / (n + 1))
        assert abs(r["theoretical"] - q) < 1e-9
        assert abs(r["line"] - (v.mean() + v.std(ddof=1) * q)) < 1e-6


def test_analogy(spark, sf001):
    pdf = embeddings.usable(spark, sf001).select("vec_id", "embedding").toPandas().sort_values("vec_id")
    ids = pdf["vec_id"].to_numpy()
    x = np.stack(pdf["embedding"].to_numpy()).astype(float)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    q = u[0] + u[1] - u[2]
    cos = (u @ q) / np.linalg.norm(q)
    order = sorted(((-cos[i], ids[i]) for i in range(3, len(ids))))[:10]
    got = embeddings.embedding_analogy(spark, sf001).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [int(i) for _, i in order]
    assert np.allclose([r["cosine"] for r in got], [-c for c, _ in order], rtol=1e-9)


def test_outlier_report(spark, sf001):
    got = {r["column_name"]: r for r in cars.car_outlier_report(spark, sf001).collect()}
    pdf = cars.car_unit_parsing(spark, sf001).toPandas()
    for c in cars.NUMERIC:
        x = pdf[c].dropna().to_numpy(dtype=float)
        _, _, k2 = _dagostino(x)
        normal = np.exp(-k2 / 2) > 0.05
        if normal:
            lo, hi = x.mean() - 3 * x.std(), x.mean() + 3 * x.std()
        else:
            q1, q3 = np.percentile(x, [25, 75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        med = np.median(x)
        r = got[c]
        assert r["is_normal"] == normal
        assert abs(r["lower"] - lo) < 1e-6 * max(1, abs(lo)) and abs(r["upper"] - hi) < 1e-6 * max(1, abs(hi))
        assert r["n_outliers"] == int(((x < lo) | (x > hi)).sum())
        assert r["scale"] == ("small" if med < 10 else "medium" if med < 1000 else "large")


def test_audience_estimates(spark, sf001):
    got = {r["show_id"]: r["approx_members"] for r in shows.show_audience_approx(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/scores.parquet")
             .groupBy("show_id").agg(F.count_distinct("user_id")).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[s] - exact[s]) <= 0.1 * exact[s] for s in exact)
    assert within >= 0.99 * len(exact)


def test_member_profile(spark, sf001):
    rows = shows.member_profile(spark, sf001).orderBy("position").collect()
    pdf = pd.read_parquet(f"{sf001}/members.parquet")
    assert [r["column_name"] for r in rows] == list(pdf.columns)
    for r in rows:
        assert r["n_rows"] == len(pdf)
        assert r["n_present"] == int(pdf[r["column_name"]].notna().sum())
    kinds = {r["column_name"]: r["kind"] for r in rows}
    assert kinds["username"] == "nominal" and kinds["days_watched"] == "continuous"
    assert kinds["birthday"] == "temporal" and kinds["joined"] == "temporal"
