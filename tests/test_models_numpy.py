"""Fits and decompositions compared with NumPy on the same rows, read with pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from quarry.plans import cars, embeddings, messages, patients

FEATURES = ["car_age", "engine_cc", "power_bhp"]


def _price_rows(spark, sf001, cols):
    pdf = cars.car_unit_parsing(spark, sf001).select(*cols, "price").toPandas().dropna()
    return pdf[cols].to_numpy(dtype=float), pdf["price"].to_numpy(dtype=float)


def _coefs(df):
    return {r["term"]: r["coefficient"] for r in df.collect()}


def _close(a, b, rel=1e-6):
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def test_ols_and_ridge(spark, sf001):
    x, y = _price_rows(spark, sf001, FEATURES)
    design = np.hstack([np.ones((len(y), 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = _coefs(cars.car_price_ols(spark, sf001))
    for term, b in zip(["intercept", *FEATURES], beta):
        assert _close(got[term], b)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 10 * np.eye(3), xc.T @ yc)
    ridge = _coefs(cars.car_price_ridge(spark, sf001))
    for term, b in zip(FEATURES, w):
        assert _close(ridge[term], b)
    assert _close(ridge["intercept"], y.mean() - x.mean(axis=0) @ w)


def test_polynomial(spark, sf001):
    x, y = _price_rows(spark, sf001, ["car_age", "power_bhp"])
    a, p = x[:, 0], x[:, 1]
    design = np.column_stack([np.ones_like(a), a, p, a * a, a * p, p * p])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    rows = cars.car_price_polynomial(spark, sf001).collect()
    got = sorted(r["coefficient"] for r in rows)
    assert np.allclose(got, sorted(beta), rtol=1e-5, atol=1e-8)
    r2 = 1 - ((design @ beta - y) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert all(_close(r["r2"], r2) for r in rows)


def test_descent_history(spark, sf001):
    x, y = _price_rows(spark, sf001, FEATURES)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    design = np.hstack([np.ones((len(y), 1)), z])
    w = np.zeros(4)
    hist = []
    for _ in range(10):
        r = design @ w - y
        hist.append(np.sqrt((r ** 2).mean()))
        w = w - 0.1 * (2 / len(y)) * design.T @ r
    got = [r["rmse"] for r in cars.car_price_descent(spark, sf001).orderBy("epoch").collect()]
    assert np.allclose(got, hist, rtol=1e-9)


def _usable(spark, sf001):
    pdf = embeddings.usable(spark, sf001).select("vec_id", "embedding").toPandas().sort_values("vec_id")
    return pdf["vec_id"].to_numpy(), np.stack(pdf["embedding"].to_numpy()).astype(float)


def _oriented(v):
    idx = np.argmax(np.abs(v), axis=0)
    return v * np.sign(v[idx, np.arange(v.shape[1])])


def test_svd_and_pca(spark, sf001):
    _, x = _usable(spark, sf001)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    rows = embeddings.embedding_svd(spark, sf001).collect()
    vals = {r["component"]: r["singular_value"] for r in rows}
    assert np.allclose([vals[c] for c in range(1, 6)], s[:5], rtol=1e-8)
    v = _oriented(vt[:5].T)
    for r in rows:
        assert abs(r["loading"] - v[r["dim"], r["component"] - 1]) < 1e-6
    cov = np.cov(x, rowvar=False, ddof=1)
    ev, evec = np.linalg.eigh(cov)
    order = np.argsort(ev)[::-1][:5]
    pca = embeddings.embedding_pca(spark, sf001).collect()
    var = {r["component"]: r["explained_variance"] for r in pca}
    assert np.allclose([var[c] for c in range(1, 6)], ev[order], rtol=1e-8)
    comp = _oriented(evec[:, order])
    for r in pca:
        assert abs(r["loading"] - comp[r["dim"], r["component"] - 1]) < 1e-6


def test_farthest_first_seeds(spark, sf001):
    ids, x = _usable(spark, sf001)
    chosen = [0]
    dmin = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    expect = [(int(ids[0]), 0.0)]
    for _ in range(9):
        best = np.flatnonzero(dmin == dmin.max())[0]
        expect.append((int(ids[best]), float(dmin[best])))
        chosen.append(best)
        dmin = np.minimum(dmin, np.sqrt(((x - x[best]) ** 2).sum(axis=1)))
    got = [(r["vec_id"], r["min_distance"]) for r in
           embeddings.embedding_farthest_seeds(spark, sf001).orderBy("step").collect()]
    assert [g[0] for g in got] == [e[0] for e in expect]
    assert np.allclose([g[1] for g in got], [e[1] for e in expect], rtol=1e-9)


def test_feature_rank(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/patients.parquet")[patients.MEASURES].dropna().astype(float)
    s = np.linalg.svd(pdf.to_numpy(), compute_uv=False)
    r = patients.patient_feature_rank(spark, sf001).first()
    assert (r["n_rows"], r["n_cols"], r["rank"]) == (len(pdf), 8, int((s > 1e-9 * s[0]).sum()))


def test_logit_summary_is_the_maximum_likelihood_fit(spark, sf001):
    rows = patients.model_rows(spark, sf001).toPandas()
    x = rows[patients.MODEL_FEATURES].to_numpy(dtype=float)
    y = rows["chd"].to_numpy(dtype=float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        hess = x.T @ (x * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(hess, x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ w))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    got = {r["term"]: r for r in patients.heart_logit_summary(spark, sf001).collect()}
    for i, t in enumerate(patients.MODEL_FEATURES):
        assert _close(got[t]["coefficient"], w[i], 1e-5)
        assert _close(got[t]["std_error"], se[i], 1e-5)


def test_message_vectors_are_fitted_on_more_parts_of_more_messages(spark, sf001, monkeypatch):
    parts, fitted = [], messages.Word2Vec
    monkeypatch.setattr(messages, "Word2Vec", lambda **k: parts.append(k["numPartitions"]) or fitted(**k))
    n = messages.message_embeddings(spark, sf001).count()
    monkeypatch.setattr(messages, "EMBEDDING_PART_ROWS", n // 6, raising=False)
    assert messages.message_embeddings(spark, sf001).count() == n
    assert parts[0] == 4 and parts[1] >= 6



def test_probabilities_of_separable_patients_are_null(spark, tmp_path):
    """Made-up patients whose disease follows from one comparison, so that no finite weights fit best."""
    draw = np.random.default_rng(1)
    rows = pd.DataFrame(draw.uniform(1, 9, (200, 8)), columns=patients.MEASURES)
    rows = rows.assign(patient_id=range(200), famhist="Absent", chd=(rows.tobacco > rows.ldl).astype(int))
    rows.loc[::2, "famhist"] = "Present"
    spark.createDataFrame(rows).write.parquet(f"{tmp_path}/patients.parquet")
    got = patients.heart_logit_probabilities(spark, str(tmp_path)).collect()
    assert len(got) == 200 and {r.probability for r in got} == {None}
