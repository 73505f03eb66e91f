"""Fit many models at once: each pass over the rows gives all of them their next step.

Rows are kept as blocks of numbers, and a pass sends back sums whose size depends on the models
alone. Hundreds of short passes follow one another here, so they run on the blocks directly; a
query plan for each would take longer than the pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of one block; fewer blocks make shorter passes over small tables.
BLOCK_ROWS = 50_000


def row_blocks(df: DataFrame, columns: Sequence[str]) -> RDD:
    """The rows of ``df`` as cached matrices of doubles, one column each for ``columns``."""
    def blocks(rows: Iterator) -> Iterator[np.ndarray]:
        while part := list(islice(rows, BLOCK_ROWS)):
            yield np.array(part, float)

    numbers = df.select(*[F.col(c).cast("double") for c in columns]).persist()
    parts = -(-numbers.count() // BLOCK_ROWS)
    return numbers.coalesce(max(parts, 1)).rdd.mapPartitions(blocks).cache()


#: Bytes of the blocks' sums that are sent back as they are; larger ones are added up on the way.
DIRECT_BYTES = 4_000_000


def total(blocks: RDD, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``measure`` over all blocks; only large sums take a further stage that adds them up on the way."""
    if blocks.getNumPartitions() * int(np.prod(shape)) * 8 <= DIRECT_BYTES:
        return sum(blocks.mapPartitions(lambda b: [sum(map(measure, b), np.zeros(shape))]).collect(), np.zeros(shape))
    return blocks.map(measure).treeAggregate(np.zeros(shape), lambda a, b: a + b, lambda a, b: a + b)


def sigmoid_link(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def tanh_link(z: np.ndarray) -> np.ndarray:
    return (np.tanh(z) + 1) / 2


def descend_by_link(df: DataFrame, features: Sequence[str], label: str, links: Sequence[Callable[[np.ndarray], np.ndarray]],
                    rate: float, updates: int, eps: float = 1e-5) -> list[tuple[float, float]]:
    """Cost and accuracy of a linear classifier with intercept after full-batch descent, for each link function.

    Every update subtracts ``rate`` times the mean of ``x * (h - y)``, where ``h`` is the link of the
    linear score; the cost is the cross-entropy with ``eps`` inside its logarithms.
    """
    blocks, k = row_blocks(df, [label, *features]), len(links)

    def chances(block: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, y = block[:, 1:], block[:, :1]
        return x, y, np.column_stack([link(z) for link, z in zip(links, (x @ weights[1:] + weights[0]).T)])

    def slopes(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        x, y, h = chances(block, weights)
        return np.vstack([(h - y).sum(0), x.T @ (h - y)])

    def results(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        _, y, h = chances(block, weights)
        cost = y * np.log(h + eps) + (1 - y) * np.log(1 - h + eps)
        return np.array([-cost.sum(0), ((h >= 0.5) == (y == 1)).sum(0), np.full(k, len(y))])

    weights, n = np.zeros((len(features) + 1, k)), total(blocks, lambda b: np.array(len(b)), ())
    if not n:
        return [(float("nan"), float("nan"))] * k
    for _ in range(updates):
        weights = weights - rate / n * total(blocks, lambda b, w=weights: slopes(b, w), weights.shape)
    cost, right, _ = total(blocks, lambda b: results(b, weights), (3, k)) / n
    blocks.unpersist()
    return list(zip(cost.tolist(), right.tolist()))


#: Rows whose kernel features are held at a time.
KERNEL_ROWS = 8192


def kernel_svm_grid(df: DataFrame, features: Sequence[str], label: str, fold: str, cs: Sequence[float], gammas: Sequence[float],
                    folds: int, seed: int, size: int = 100, passes: int = 60) -> tuple[dict, Callable]:
    """Held-out accuracy of a support-vector classifier for every ``(c, gamma)``, and models fitted on all rows.

    The kernel ``exp(-gamma |x - y|^2)`` is approximated by ``size`` random Fourier features, and the
    squared hinge loss is minimised by Newton steps. ``fold`` runs from 1 to ``folds``. All settings
    and folds take their steps together; a step that makes a model worse is halved. Loss and slope
    are each model's own. The curvature, which costs most, is summed up once per setting and fold at
    the model of all rows; a model without one fold takes what the other folds add to it. The second
    result gives the share of right predictions of a setting on other rows.
    """
    draw = np.random.default_rng(seed)
    normal, shift = draw.normal(size=(len(features), size)), draw.uniform(0, 2 * np.pi, size)
    blocks = row_blocks(df, [fold, label, *features])
    d, n_c = size + 1, len(cs)
    shape = len(gammas), n_c, folds + 1

    def mapped(x: np.ndarray, gamma: float) -> np.ndarray:
        return np.hstack([np.sqrt(2 / size) * np.cos(np.sqrt(2 * gamma) * (x @ normal) + shift), np.ones((len(x), 1))])

    def sums(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per model: loss and slope over the rows outside its fold (fold 0: over all), right ones inside, and
        the curvature that the rows of its fold add to the model of all rows."""
        out = np.zeros((*shape, 2 + d + d * d))
        block = block[np.argsort(block[:, 0], kind="stable")]
        for start in range(0, len(block), KERNEL_ROWS):
            part = block[start:start + KERNEL_ROWS]
            of, y = part[:, :1], np.where(part[:, 1:2] == 1, 1.0, -1.0)
            inside = of == np.arange(folds + 1)
            ends = np.searchsorted(part[:, 0], np.arange(1, folds + 2))
            for g, gamma in enumerate(gammas):
                x = mapped(part[:, 2:], gamma)
                single = x.astype(np.float32)  # exact enough for a curvature, which only steers the steps
                for c in range(n_c):
                    z = x @ weights[g, c].T
                    gap = np.maximum(1 - y * z, 0)
                    active = gap[:, 0] > 0
                    gap[inside] = 0
                    out[g, c, :, 0] += (gap ** 2).sum(0)
                    out[g, c, :, 1] += (((z > 0) == (y > 0)) & inside).sum(0)
                    out[g, c, :, 2:2 + d] -= 2 * (gap * y).T @ x
                    for k in range(1, folds + 1):
                        rows = single[ends[k - 1]:ends[k]][active[ends[k - 1]:ends[k]]]
                        out[g, c, k, 2 + d:] += 2 * (rows.T @ rows).ravel()
        return out

    flat = np.eye(d)
    flat[-1, -1] = 1e-6  # the intercept is all but free
    weights = np.zeros((*shape, d))
    best, best_loss, step, c_of = weights, np.full(shape, np.inf), np.zeros_like(weights), np.array(cs)[None, :, None]
    right = np.zeros(shape)
    for _ in range(passes):
        out = total(blocks, lambda b, w=weights: sums(b, w), (*shape, 2 + d + d * d))
        loss = 0.5 * (weights @ flat * weights).sum(-1) + c_of * out[..., 0]
        better = loss < best_loss
        slope = weights @ flat + c_of[..., None] * out[..., 2:2 + d]
        added = out[..., 2 + d:].reshape(*shape, d, d)
        curve = flat + c_of[..., None, None] * (added.sum(2, keepdims=True) - added)
        newton = -np.linalg.solve(curve, slope[..., None])[..., 0]
        gained = np.where(np.isinf(best_loss), np.inf, best_loss - loss)
        best, right = np.where(better[..., None], weights, best), np.where(better, out[..., 1], right)
        step = np.where(better[..., None], newton, step / 2)
        best_loss = np.minimum(loss, best_loss)
        if (np.abs(gained) < 1e-6 * (1 + best_loss)).all():
            break
        weights = best + step
    held = total(blocks, lambda b: np.bincount(b[:, 0].astype(int), minlength=folds + 1), (folds + 1,))[1:]
    blocks.unpersist()
    share = np.where(held > 0, right[..., 1:] / np.maximum(held, 1), np.nan)
    accuracy = {(c, g): float(np.nanmean(share[j, i])) for i, c in enumerate(cs) for j, g in enumerate(gammas)}

    def score(rows: DataFrame, c: float, gamma: float) -> float | None:
        w = best[list(gammas).index(gamma), list(cs).index(c), 0]

        def right_ones(block: np.ndarray) -> np.ndarray:
            return np.array([((mapped(block[:, 1:], gamma) @ w > 0) == (block[:, 0] == 1)).sum(), len(block)])

        hits, n = total(row_blocks(rows, [label, *features]), right_ones, (2,))
        return float(hits / n) if n else None

    return accuracy, score
