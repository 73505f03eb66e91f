"""Distributed linear algebra on coordinate cells and array rows.

Tall matrices stay distributed: their Gram matrix ``A^T A`` is summed from per-partition NumPy
products (one d x d partial per partition), and only d x d summaries reach the driver for
eigen-decomposition. Cell matrices are multiplied block by block along the inner dimension.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sum_arrays(parts: DataFrame, column: str, size: int) -> np.ndarray:
    """Element-wise sum of an array column over all rows, in one job; ``size`` numbers reach the driver."""
    sums = (parts.select(F.posexplode(column).alias("_i", "_v")).groupBy("_i").agg(F.sum("_v").alias("_v")))
    total = np.zeros(size)
    for r in sums.collect():
        total[r["_i"]] = r["_v"]
    return total


def singular_values(df: DataFrame, vec: str, dim: int) -> np.ndarray:
    """Singular values of the tall matrix whose rows are an array column of length ``dim``.

    Each partition reduces its rows to a triangular factor, and one task does the same to these
    factors (``dim`` rows for each partition). Unlike the roots of the Gram matrix's eigenvalues,
    the values are exact down to rounding, so dependent columns show.
    """
    def factor(batches):
        r = np.zeros((0, dim))
        for pdf in batches:
            if not pdf.empty:
                r = np.linalg.qr(np.vstack([r, np.stack(pdf["_v"].to_numpy()).astype(float)]), mode="r")
        yield pd.DataFrame({"_v": list(r)})

    rows = df.select(F.col(vec).cast("array<double>").alias("_v"))
    whole = rows.mapInPandas(factor, "_v array<double>").repartition(1).mapInPandas(factor, "_v array<double>")
    r = np.array([row["_v"] for row in whole.collect()]).reshape(-1, dim)
    return np.linalg.svd(r, compute_uv=False) if len(r) else np.zeros(dim)


def gram_summary(df: DataFrame, vec: str, dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column sums and ``A^T A`` of an array column of length ``dim``.

    Each partition multiplies its rows once in NumPy and emits one flattened partial; the
    partials are summed by an aggregate, so the driver receives a single d x d result.
    """
    def partial(batches):
        n = 0
        s = np.zeros(dim)
        g = np.zeros((dim, dim))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_v"].to_numpy()).astype(float)
            n += x.shape[0]
            s += x.sum(axis=0)
            g += x.T @ x
        yield pd.DataFrame({"sums": [[n, *s, *g.ravel()]]})

    parts = df.select(F.col(vec).cast("array<double>").alias("_v")).mapInPandas(partial, "sums array<double>")
    total = sum_arrays(parts, "sums", 1 + dim + dim * dim)
    return int(total[0]), total[1:dim + 1], total[dim + 1:].reshape(dim, dim)


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest magnitude is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def leading_eigen(sym: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and oriented unit eigenvectors of a symmetric matrix."""
    vals, vecs = np.linalg.eigh(sym)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], orient(vecs[:, order])


def covariance_from_gram(n: int, s: np.ndarray, g: np.ndarray, ddof: int = 1) -> np.ndarray:
    mean = s / n
    return (g - n * np.outer(mean, mean)) / (n - ddof)


def components_frame(spark: SparkSession, values: np.ndarray, vectors: np.ndarray, value_name: str,
                     dim_name: str = "dim", dim_labels=None) -> DataFrame:
    rows = []
    for c in range(vectors.shape[1]):
        for d in range(vectors.shape[0]):
            label = dim_labels[d] if dim_labels is not None else d
            rows.append((c + 1, float(values[c]), label, float(vectors[d, c])))
    dim_type = "string" if dim_labels is not None else "int"
    return spark.createDataFrame(rows, f"component int, {value_name} double, {dim_name} {dim_type}, loading double")


def project_rows(df: DataFrame, key: str, vec: str, vectors: np.ndarray, center: np.ndarray | None = None,
                 scale: np.ndarray | None = None, name: str = "score") -> DataFrame:
    """(key, component, value) of each row projected on the given columns of ``vectors``."""
    center = np.zeros(vectors.shape[0]) if center is None else center
    arr = F.col(vec).cast("array<double>")
    centred = F.transform(arr, lambda x, i: x - F.get(F.array(*[F.lit(float(c)) for c in center]), i))
    exprs = []
    for c in range(vectors.shape[1]):
        w = F.array(*[F.lit(float(v)) for v in vectors[:, c]])
        dot = F.aggregate(F.zip_with(centred, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        if scale is not None:
            dot = dot / F.lit(float(scale[c]))
        exprs.append(F.struct(F.lit(c + 1).alias("component"), dot.alias(name)))
    return df.select(key, F.inline(F.array(*exprs)))


def matmul(a: DataFrame, b: DataFrame, block: int = 1024) -> DataFrame:
    """Product of matrices stored as (i, j, v) cells (zero-based, absent cells are zero).

    The inner dimensions must agree (a's column count equals b's row count). Both factors
    are cut into ``block`` x ``block`` tiles. Tile (I, K) of ``a`` is sent to every output
    tile column J and tile (K, J) of ``b`` to every output tile row I; each (I, J, K) group
    is one dense NumPy product of two tiles, so no task holds more than two tiles and their
    product whatever the shapes. Partial cells are then summed per (i, j). All output cells
    of the tiles present are returned, zeros included.
    """
    dims = a.agg(F.max("i"), F.max("j")).first()
    bdims = b.agg(F.max("i"), F.max("j")).first()
    a_cols = dims[1] if dims[1] is not None else -1
    b_rows = bdims[0] if bdims[0] is not None else -1
    if a_cols != b_rows:
        raise ValueError(f"inner dimensions differ: {a_cols + 1} columns against {b_rows + 1} rows")
    if dims[0] is None or bdims[1] is None:
        return a.sparkSession.createDataFrame([], "i long, j long, v double")
    n_i, n_j = dims[0] // block + 1, bdims[1] // block + 1
    schema = "i long, j long, v double"

    def multiply(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"i": pd.Series([], dtype="int64"), "j": pd.Series([], dtype="int64"),
                                 "v": pd.Series([], dtype="float64")})
        li, lk = np.unique(left["ai"].to_numpy(), return_inverse=True)
        rk_all = np.union1d(left["ak"].to_numpy(), right["bk"].to_numpy())
        rj, rjx = np.unique(right["bj"].to_numpy(), return_inverse=True)
        ka = np.searchsorted(rk_all, left["ak"].to_numpy())
        kb = np.searchsorted(rk_all, right["bk"].to_numpy())
        ma = np.zeros((len(li), len(rk_all)))
        np.add.at(ma, (lk, ka), left["av"].to_numpy(dtype=float, na_value=0.0))
        mb = np.zeros((len(rk_all), len(rj)))
        np.add.at(mb, (kb, rjx), right["bv"].to_numpy(dtype=float, na_value=0.0))
        prod = ma @ mb
        ii, jj = np.meshgrid(li, rj, indexing="ij")
        return pd.DataFrame({"i": ii.ravel().astype("int64"), "j": jj.ravel().astype("int64"),
                             "v": prod.ravel()})

    # Distinct column names on the two sides keep the cogrouped frames unambiguous when both
    # factors come from the same table (as in a Gram matrix).
    left = (a.select(F.col("i").alias("ai"), F.col("j").alias("ak"), F.col("v").alias("av"))
            .withColumn("_I", F.floor(F.col("ai") / block)).withColumn("_K", F.floor(F.col("ak") / block))
            .withColumn("_J", F.explode(F.sequence(F.lit(0), F.lit(n_j - 1)))))
    right = (b.select(F.col("i").alias("bk"), F.col("j").alias("bj"), F.col("v").alias("bv"))
             .withColumn("_rK", F.floor(F.col("bk") / block)).withColumn("_rJ", F.floor(F.col("bj") / block))
             .withColumn("_rI", F.explode(F.sequence(F.lit(0), F.lit(n_i - 1)))))
    partial = (left.groupBy("_I", "_J", "_K").cogroup(right.groupBy("_rI", "_rJ", "_rK"))
               .applyInPandas(multiply, schema))
    return partial.groupBy("i", "j").agg(F.sum("v").alias("v"))


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def array_to_cells(df: DataFrame, key: str, vec: str) -> DataFrame:
    """Rows of an array column to (i = key, j = position, v) cells."""
    return df.select(F.col(key).cast("long").alias("i"),
                     F.posexplode(F.col(vec).cast("array<double>")).alias("j", "v")) \
        .withColumn("j", F.col("j").cast("long"))
