"""Classifiers fitted by distributed passes, and classification metrics.

Logistic models are fitted by Newton (IRLS) or gradient steps whose sums (gradient, Hessian,
cost) come from one pass per step: each partition reduces its rows with NumPy and only d-sized
partials reach the driver. Metrics are aggregates over (actual, predicted) counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.linalg import sum_arrays


def _design(df: DataFrame, features: Sequence[str | Column], label: str) -> DataFrame:
    cols = [(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)]
    return df.select(F.array(*cols).alias("_x"), F.col(label).cast("double").alias("_y"))


def _logistic_pass(design: DataFrame, w: np.ndarray, intercept: bool, eps: float = 0.0):
    """One pass: n, gradient X^T (y - p), Hessian X^T W X and log-likelihood (or cross-entropy
    with ``eps`` added inside the logarithms) at ``w``."""
    d = len(w)

    def run(batches):
        n, g, h, ll = 0, np.zeros(d), np.zeros((d, d)), 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy()).astype(float)
            if intercept:
                x = np.hstack([np.ones((x.shape[0], 1)), x])
            y = pdf["_y"].to_numpy(dtype=float)
            z = x @ w
            p = 1.0 / (1.0 + np.exp(-z))
            n += x.shape[0]
            g += x.T @ (y - p)
            h += (x * (p * (1 - p))[:, None]).T @ x
            if eps:
                ll += float(np.sum(y * np.log(p + eps) + (1 - y) * np.log(1 - p + eps)))
            else:
                ll += float(np.sum(y * z - np.logaddexp(0.0, z)))
        yield pd.DataFrame({"sums": [[n, ll, *g, *h.ravel()]]})

    total = sum_arrays(design.mapInPandas(run, "sums array<double>"), "sums", 2 + d + d * d)
    return int(total[0]), total[2:d + 2], total[d + 2:].reshape(d, d), float(total[1])


def logistic_irls(df: DataFrame, features: Sequence[str | Column], label: str, intercept: bool = False,
                  l2: float = 0.0, max_iter: int = 100, tol: float = 1e-10):
    """Maximum-likelihood logistic regression by Newton's method (optionally with an L2
    penalty ``l2/2 * |w|^2`` on the non-intercept weights).

    Returns (weights, covariance = inverse Fisher information, converged). Diverging weights
    (separation) return converged = False.
    """
    design = _design(df, features, label).cache()
    d = len(features) + (1 if intercept else 0)
    w = np.zeros(d)
    pen = np.eye(d) * l2
    if intercept:
        pen[0, 0] = 0.0
    converged = False
    h = np.eye(d)
    for _ in range(max_iter):
        _, g, h, _ = _logistic_pass(design, w, intercept)
        g = g - pen @ w
        h = h + pen
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            break
        w = w + step
        if not np.all(np.isfinite(w)) or np.max(np.abs(w)) > 1e8:
            break
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(w))):
            converged = True
            break
    if converged:
        _, _, h, _ = _logistic_pass(design, w, intercept)
        h = h + pen
    design.unpersist()
    try:
        cov = np.linalg.inv(h)
    except np.linalg.LinAlgError:
        cov = np.full((d, d), np.nan)
    return w, cov, converged


def logit_summary_rows(terms: Sequence[str], w: np.ndarray, cov: np.ndarray, converged: bool):
    rows = []
    for i, t in enumerate(terms):
        if not converged:
            rows.append((t, None, None, None, None))
            continue
        se = math.sqrt(cov[i, i]) if cov[i, i] > 0 else float("nan")
        z = w[i] / se if se and se == se else float("nan")
        p = math.erfc(abs(z) / math.sqrt(2.0)) if z == z else float("nan")
        rows.append((t, float(w[i]), float(se), float(z), float(p)))
    return rows


def logistic_descent(df: DataFrame, features: Sequence[str | Column], label: str, lr: float, epochs: int,
                     intercept: bool = True, eps: float = 1e-5):
    """Full-batch gradient descent from zero: the cost ``-(1/m) sum(y ln(h+eps) + (1-y)
    ln(1-h+eps))`` is recorded before each update ``w <- w - lr * X^T (h - y) / m``."""
    design = _design(df, features, label).cache()
    d = len(features) + (1 if intercept else 0)
    w = np.zeros(d)
    history = []
    for _ in range(epochs):
        n, g, _, ll = _logistic_pass(design, w, intercept, eps=eps)
        history.append(-ll / n)
        w = w + lr * g / n
    design.unpersist()
    return history, w


def probability(w: Sequence[float], features: Sequence[str | Column], intercept: bool) -> Column:
    z = F.lit(float(w[0])) if intercept else F.lit(0.0)
    offs = 1 if intercept else 0
    for i, c in enumerate(features):
        col = F.col(c) if isinstance(c, str) else c
        z = z + F.lit(float(w[i + offs])) * col.cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def gaussian_nb_fit(train: DataFrame, features: Sequence[str], label: str) -> dict:
    """Class priors and per-class feature means and sample deviations (one aggregate)."""
    rows = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.avg(c).alias(f"m_{c}") for c in features],
                                    *[F.stddev_samp(c).alias(f"s_{c}") for c in features]).collect()
    total = sum(r["_n"] for r in rows)
    return {r[label]: {"prior": r["_n"] / total, "mean": {c: r[f"m_{c}"] for c in features},
                       "sd": {c: r[f"s_{c}"] for c in features}} for r in rows}


def gaussian_nb_score(params: dict, cls, features: Sequence[str]) -> Column:
    """ln(prior) + sum of log normal densities for class ``cls``."""
    p = params.get(cls)
    if p is None:
        return F.lit(None).cast("double")
    score = F.lit(math.log(p["prior"]))
    for c in features:
        mu, sd = p["mean"][c], p["sd"][c]
        if sd is None or sd <= 0:
            return F.lit(None).cast("double")
        z = (F.col(c).cast("double") - F.lit(mu)) / F.lit(sd)
        score = score - F.lit(math.log(sd) + 0.5 * math.log(2 * math.pi)) - z * z / 2.0
    return score


def confusion_long(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """Zero-filled counts for every (actual, predicted) pair of ``classes``."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], f"actual bigint, predicted int")
    counts = df.groupBy(F.col(actual).cast("bigint").alias("actual"), F.col(predicted).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return grid.join(F.broadcast(counts.where(F.col("actual").isin(*classes) & F.col("predicted").isin(*classes))),
                     on=["actual", "predicted"], how="left") \
        .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def classification_report(spark: SparkSession, confusion: DataFrame, labels: dict) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, and accuracy
    from a (small) confusion table; zero denominators give 0. ``labels`` maps class values
    to the label text of their rows."""
    cm = {(r["actual"], r["predicted"]): r["n"] for r in confusion.collect()}
    classes = list(labels)
    total = sum(cm.values())
    rows, stats = [], []
    for c in classes:
        tp = cm.get((c, c), 0)
        fp = sum(cm.get((a, c), 0) for a in classes if a != c)
        fn = sum(cm.get((c, p), 0) for p in classes if p != c)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        support = tp + fn
        stats.append((prec, rec, f1, support))
        rows.append((labels[c], prec, rec, f1, support))
    k = len(classes)
    rows.append(("macro avg", *[sum(s[i] for s in stats) / k if k else 0.0 for i in range(3)], total))
    rows.append(("weighted avg", *[sum(s[i] * s[3] for s in stats) / total if total else 0.0 for i in range(3)],
                 total))
    acc = sum(cm.get((c, c), 0) for c in classes) / total if total else 0.0
    rows.append(("accuracy", acc, acc, acc, total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")


def random_fourier_features(x: str | Column, w: np.ndarray, b: np.ndarray) -> Column:
    """Random Fourier features ``sqrt(2/D) cos(x W + b)`` of a numeric array column.

    With ``W`` drawn from N(0, 2 gamma) and ``b`` from U(0, 2 pi), inner products of these
    features approximate the RBF kernel ``exp(-gamma |x - y|^2)`` (Rahimi and Recht, 2007). The
    projection is one dense matrix product per Arrow batch.
    """
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql.types import ArrayType, DoubleType

    w = np.asarray(w, dtype=float)
    b = np.asarray(b, dtype=float)
    scale = math.sqrt(2.0 / w.shape[1])

    @pandas_udf(ArrayType(DoubleType()))
    def project(arrays: pd.Series) -> pd.Series:
        if len(arrays) == 0:
            return pd.Series([], dtype=object)
        mat = np.vstack([np.asarray(a, dtype=float) for a in arrays])
        return pd.Series(list(scale * np.cos(mat @ w + b)))

    return project(F.col(x) if isinstance(x, str) else x)
