"""Array-column maths: distances, softmax decoding, pixel normalisation.

All functions build higher-order array expressions (``zip_with``, ``aggregate``,
``transform``) so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from quarry.functions.numeric import clamp


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double_array(col: str | Column) -> Column:
    return _c(col).cast("array<double>")


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: str | Column, b: str | Column) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def l2_norm(a: str | Column) -> Column:
    return F.sqrt(array_sum(F.transform(_c(a), lambda x: x * x)))


def euclidean(a: str | Column, b: str | Column) -> Column:
    return F.sqrt(array_sum(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))))


def manhattan(a: str | Column, b: str | Column) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y)))


def minkowski(a: str | Column, b: str | Column, p: float = 3.0) -> Column:
    s = array_sum(F.zip_with(_c(a), _c(b), lambda x, y: F.pow(F.abs(x - y), F.lit(float(p)))))
    return F.pow(s, F.lit(1.0 / p))


def chebyshev(a: str | Column, b: str | Column) -> Column:
    return F.array_max(F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y)))


def hamming(a: str | Column, b: str | Column) -> Column:
    """Number of positions whose elements differ."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: F.when(x != y, 1).otherwise(0)),
                       F.lit(0), lambda acc, x: acc + x)


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine similarity; null when either norm is zero."""
    na, nb = l2_norm(a), l2_norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(dot(a, b) / (na * nb))


def vector_measures(a: str | Column, b: str | Column, p: float = 3.0) -> dict[str, Column]:
    """Dot product, both norms and six distances between two equal-length arrays."""
    return {
        "dot": dot(a, b),
        "norm_a": l2_norm(a),
        "norm_b": l2_norm(b),
        "euclidean": euclidean(a, b),
        "manhattan": manhattan(a, b),
        "minkowski3": minkowski(a, b, p),
        "chebyshev": chebyshev(a, b),
        "hamming": hamming(a, b),
        "cosine": cosine(a, b),
    }


def unit_vector(a: str | Column) -> Column:
    n = l2_norm(a)
    return F.transform(_c(a), lambda x: x / n)


def softmax(logits: str | Column) -> Column:
    """Numerically stable softmax of a logit array, as one column expression.

    For several outputs derived from the same probabilities use :func:`decode_scores`, which
    computes them once per row in stages.
    """
    arr = _c(logits)
    m = F.array_max(arr)
    ex = F.transform(arr, lambda x: F.exp(x - m))
    total = array_sum(ex)
    return F.transform(ex, lambda x: x / total)


def decode_scores(df: DataFrame, logits: str, names: list[str], keep: list[str]) -> DataFrame:
    """Softmax probabilities, the best class (first on ties), its name and its confidence.

    Built as successive projections so each intermediate array is computed once per row:
    array expressions with lambdas are expensive, and Spark does not merge projections that
    would repeat them.
    """
    name_arr = F.array(*[F.lit(n) for n in names])
    shifted = df.select(*keep, F.transform(logits, lambda x: F.exp(x - F.array_max(logits))).alias("_ex"))
    probs = shifted.select(*keep, F.transform("_ex", lambda x: x / array_sum(F.col("_ex"))).alias("probabilities"))
    best = probs.select(*keep, "probabilities", F.array_max("probabilities").alias("confidence"))
    idx = (F.array_position("probabilities", F.col("confidence")) - 1).cast("int")
    return best.select(*keep, idx.alias("best_class"), F.get(name_arr, idx).alias("best_name"),
                       "confidence", "probabilities")


def normalize_pixels(arr: str | Column, channels: int, mean: list[float], std: list[float],
                     scale: float = 255.0) -> Column:
    """Scale raw pixels by ``scale`` then normalise channel ``i % channels`` by its mean and deviation."""
    mean_arr = F.array(*[F.lit(float(m)) for m in mean])
    std_arr = F.array(*[F.lit(float(s)) for s in std])
    return F.transform(_c(arr), lambda x, i: (x / F.lit(scale) - F.get(mean_arr, i % channels))
                       / F.get(std_arr, i % channels))


def denormalize_pixels(arr: str | Column, channels: int, mean: list[float], std: list[float]) -> Column:
    """Inverse of the channel normalisation, clamped to [0, 1]."""
    mean_arr = F.array(*[F.lit(float(m)) for m in mean])
    std_arr = F.array(*[F.lit(float(s)) for s in std])
    return F.transform(_c(arr), lambda x, i: clamp(
        x * F.get(std_arr, i % channels) + F.get(mean_arr, i % channels), 0.0, 1.0))
