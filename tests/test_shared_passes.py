"""Models fitted in shared passes against plain loops, and a saved spam filter against counting by hand."""

from __future__ import annotations

import math

import numpy as np

from quarry.operators import shared_passes
from quarry.operators.shared_passes import descend_by_link, kernel_svm_grid, sigmoid_link, tanh_link, total
from quarry.plans import patients
from quarry.plans.messages import SpamFilter


def test_links_against_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(shared_passes, "BLOCK_ROWS", 70)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 2))
    y = (x[:, 0] + draw.normal(size=300) > 0).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, y double")
    got = descend_by_link(df, ["a", "b"], "y", [sigmoid_link, tanh_link], 0.1, 40)
    full = np.column_stack([np.ones(300), x])
    for (cost, accuracy), link in zip(got, (sigmoid_link, tanh_link)):
        w = np.zeros(3)
        for _ in range(40):
            w -= 0.1 / 300 * full.T @ (link(full @ w) - y)
        h = link(full @ w)
        assert abs(cost + np.mean(y * np.log(h + 1e-5) + (1 - y) * np.log(1 - h + 1e-5))) < 1e-9
        assert accuracy == np.mean((h >= 0.5) == (y == 1))


def test_kernel_grid_learns_a_ring(spark):
    """Only a wide enough kernel can tell the inside of a circle from the outside."""
    draw = np.random.default_rng(5)
    x = draw.uniform(-1, 1, (1200, 2))
    rows = [(*map(float, r), float(r @ r < 0.6), k % 4 + 1) for k, r in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, y double, fold int")
    accuracy, score = kernel_svm_grid(df.where("a < 0.9"), ["a", "b"], "y", "fold", [1.0, 100.0], [2.0, 1e-5], 4, seed=1)
    assert accuracy[100.0, 2.0] > 0.95 and accuracy[1.0, 1e-5] < 0.7
    assert score(df.where("a < 0.9"), 100.0, 2.0) > 0.95 and score(df.limit(0), 1.0, 2.0) is None


def test_patient_grid(spark, sf001):
    rows = patients.patient_rbf_svm_grid(spark, sf001).collect()
    best = [r for r in rows if r.best]
    labels = [r.chd for r in patients.model_rows(spark, sf001).collect()]
    assert len(rows) == 16 and len(best) == 1 and best[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert best[0].test_rows == math.ceil(0.2 * len(labels)) and best[0].train_rows + best[0].test_rows == len(labels)
    assert best[0].cv_accuracy >= max(np.mean(labels), 1 - np.mean(labels)) - 0.02
    assert [r.test_accuracy is None for r in rows] == [not r.best for r in rows]


def test_heart_links(spark, sf001):
    got = {r.link: r for r in patients.heart_link_comparison(spark, sf001, updates=60).collect()}
    again = {r.link: r for r in patients.heart_link_comparison(spark, sf001, rate=0.02, updates=60).collect()}
    assert abs(got["tanh"].cost - again["sigmoid"].cost) < 1e-12 and got["tanh"].cost < got["sigmoid"].cost < -math.log(0.50001)


def test_saved_filter_against_counts_by_hand(spark, tmp_path):
    rows = [(1, "spam", "win cash cash"), (2, "ham", "lunch today"), (3, "ham", "cash lunch")]
    SpamFilter.fit(spark.createDataFrame(rows, "msg_id long, v1 string, v2 string")).save(f"{tmp_path}/filter")
    new = spark.createDataFrame([(7, "CASH unseen"), (7, "lunch"), (8, None), (9, "")], "msg_id long, v2 string")
    got = {(r.msg_id, r.v2): r.spam_probability for r in SpamFilter.load(spark, f"{tmp_path}/filter").score(new).collect()}
    vocabulary = 4  # win, cash, lunch, today
    cash, lunch = (3 / (3 + vocabulary)) / (2 / (4 + vocabulary)), (1 / (3 + vocabulary)) / (3 / (4 + vocabulary))
    chance = lambda odds: odds / (1 + odds)
    assert abs(got[7, "CASH unseen"] - chance(0.5 * cash)) < 1e-12 and abs(got[7, "lunch"] - chance(0.5 * lunch)) < 1e-12
    assert abs(got[8, None] - 1 / 3) < 1e-12 and abs(got[9, ""] - 1 / 3) < 1e-12


def test_small_sums_take_one_stage(spark):
    blocks = spark.sparkContext.parallelize([np.full((2, 3), float(i)) for i in range(40)], 20)
    spark.sparkContext.setJobGroup("sums of blocks", "")
    assert total(blocks, lambda b: b.sum(0), (3,)).tolist() == [1560.0] * 3
    jobs = spark.sparkContext.statusTracker()
    stages = [len(jobs.getJobInfo(j).stageIds) for j in jobs.getJobIdsForGroup("sums of blocks")]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages == [1]
