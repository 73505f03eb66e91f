"""A quality score for texts, learnt from labelled examples.

Every text is reduced to a few statistics of its characters, words and lines. Random Fourier
features of them approximate a Gaussian kernel, so a ridge fit on the features behaves like a
kernel machine while needing only sums over the training rows: each partition adds up its part
of the normal equations. An isotonic curve, fitted on labelled rows set aside for it, turns the
raw scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.session import read_table

_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r", "\n", ".,", "|", "\"'()-:;?",
            "!#$%&*+/<=>@[\\]^_`{}~"]
_CLASS_OF_BYTE = np.full(256, len(_CLASSES))
for _k, _chars in enumerate(_CLASSES):
    _CLASS_OF_BYTE[list(_chars.encode())] = _k
_SHARES = np.eye(len(_CLASSES) + 1)[_CLASS_OF_BYTE]


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: its length, the shares of ten kinds of bytes, the length and
    variety of its words, and the shares of repeated words, word pairs and lines. Null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    again = sum(map(eq, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(len(raw)), *(np.bincount(raw, minlength=256) @ _SHARES / max(len(raw), 1)),
            np.log1p(len(text) / n), np.log1p(n) - np.log1p(len(set(words))), again / n,
            1 - pairs / max(n - 1, 1) if n > 1 else 0.0, 1 - len(set(lines)) / len(lines),
            np.log1p(n / len(lines)), sum(map(str.isupper, words)) / n]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """:func:`text_statistics` as a column."""
    return pa.array([text_statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """Centre and scale of the statistics, random directions and phases, weights and calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: Column) -> Column:
        """Calibrated probability of the positive label."""
        return _per_row(lambda x: np.clip(np.interp(self.raw_scores(x), self.raw, self.calibrated), 0, 1))(stats)


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _per_row(f):
    @F.arrow_udf("double")
    def column(rows: pa.Array) -> pa.Array:
        return pa.array(f(_matrix(rows)) if len(rows) else [], pa.float64())

    return column


def isotonic_curve(x: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of the positive share over ascending ``x``, as the centres
    and heights of its steps. Each end is smoothed by half a row of either label."""
    steps: list[list[float]] = []
    for at, p, n in zip(x, positive, total):
        steps.append([at * n, p, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    s = np.array(steps)
    return s[:, 0] / s[:, 2], (s[:, 1] + 0.5) / (s[:, 2] + 1)


def fit_quality(rows: DataFrame, stats: str = "stats", label: str = "label", n_features: int = 256,
                width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Fit on rows of statistics with a 0/1 label; rows with another or no label are ignored.

    Every fourth row by hash calibrates, the others fit the weights. ``width`` is the kernel's
    width in standard deviations. Returns None if there is nothing to learn from.
    """
    rows = (rows.where(F.col(label).isin(0, 1)).select(F.col(stats).alias("x"), F.col(label).cast("double").alias("y"))
            .withColumn("fits", F.pmod(F.xxhash64("x"), F.lit(4)) != 0))
    # Statistics are small: dealt evenly, they leave one partial sum for each core at most.
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist()
    if rows.isEmpty():
        return None
    moments = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("x")).alias("s")).select(
        vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std")).first()
    draw, n_stats = np.random.default_rng(seed), len(moments["mean"])
    model = QualityModel(
        np.array(moments["mean"]), np.maximum(moments["std"], 1e-3), draw.normal(size=(n_stats, n_features)) / width,
        draw.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.zeros(1))

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This partition's part of the normal equations, one row of the matrix after another."""
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch.column(0)))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["k", "sums"])

    sums = (rows.where("fits").select("x", "y").mapInArrow(partial_sums, "k int, sums array<double>")
            .groupBy("k").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
            .select("k", vector_to_array("sums").alias("sums")).orderBy("k").collect())  # n_features + 1 rows
    equations = np.array([r["sums"] for r in sums])
    gram, target = equations[:, :-1], equations[:, -1]
    model.weights = np.linalg.solve(gram + ridge * max(gram[-1, -1], 1) * np.eye(len(gram)) / n_features, target)

    raw = _per_row(model.raw_scores)(F.col("x"))
    # Scores are counted in steps of a thousandth, so the curve's input stays small.
    bins = (rows.where(~F.col("fits")).select(F.round(raw, 3).alias("at"), "y").groupBy("at")
            .agg(F.sum("y").alias("p"), F.count("*").alias("n")).orderBy("at").collect())
    rows.unpersist()
    if bins:
        model.raw, model.calibrated = isotonic_curve(*np.array([tuple(b) for b in bins]).T)
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` to documents with doc_id and text.

    Labels (doc_id, quality) of documents that aren't held out are learnt from; the score sees the
    text alone. Null and empty texts are scored like any other. Without usable labels every score
    is 0.5. Repeated documents stay, each with its score; columns of these names are replaced.
    """
    # Statistics are taken twice, to fit and to score: keeping them would mean keeping every text.
    known = docs.withColumn("_stats", statistics("text"))
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")).where(~held_out(F.col("_id")))
    model = fit_quality(known.select("doc_id", "_stats").join(marks, F.col("doc_id") == F.col("_id")), "_stats", "_label")
    score = model.score(F.col("_stats")) if model else F.lit(0.5)
    return (known.withColumns({"held_out": held_out(F.col("doc_id")), "score": score}).drop("_stats")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score (0 to 1) and decision for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_documents(docs, read_table(spark, root, "labels")).drop("text")
