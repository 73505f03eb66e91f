"""Comparisons of models, member segments and image splits, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import model_choice


def test_car_models_on_one_split(spark, sf001, odd):
    for tables in (sf001, odd):
        got = {r.model: r for r in model_choice.car_price_model_comparison(spark, tables).collect()}
        rows, names = model_choice._car_rows(spark, tables)
        table = rows.toPandas()
        x, y, held = table[names].to_numpy(), table["price"].to_numpy(), table["is_test"].to_numpy(dtype=bool)
        assert held.sum() == -(-len(table) // 5) == got["tree"].test_rows
        x = np.column_stack([np.ones(len(x)), x])
        loss = (y - x @ np.linalg.lstsq(x[~held], y[~held])[0]) ** 2
        assert got["linear"].test_mse == pytest.approx(loss[held].mean(), rel=1e-6)
        assert got["linear"].train_r2 == pytest.approx(1 - loss[~held].mean() / y[~held].var(), rel=1e-6)
        assert all(0 <= got[m].train_r2 <= got["polynomial"].train_r2 + 1e-6 for m in ("linear", "ridge", "lasso"))
        assert [m for m, r in got.items() if r.best] == [min(got, key=lambda m: got[m].test_mse)]


def test_ranking_quality_counts_pairs(spark):
    draw = np.random.default_rng(3)
    label, score = draw.integers(0, 2, 200).astype(float), draw.integers(0, 12, 200) / 12
    gap = score[label == 1][:, None] - score[label == 0][None, :]
    rows = spark.createDataFrame(list(zip(label.tolist(), score.tolist())), "label double, score double")
    assert model_choice.ranking_quality(rows, "label", "score") == pytest.approx(((gap > 0) + 0.5 * (gap == 0)).mean())
    assert model_choice.ranking_quality(rows.where("label = 1"), "label", "score") is None


def test_heart_classifiers(spark, sf001, odd):
    for tables in (sf001, odd):
        got = {r.model: r for r in model_choice.heart_classifier_comparison(spark, tables).collect()}
        assert sorted(got) == ["entropy_tree", "gini_tree", "logistic", "naive_bayes"]
        assert all(r.auc > 0.55 and r.accuracy > 0.5 for r in got.values())
        assert [m for m, r in got.items() if r.best] == [min(got, key=lambda m: (-got[m].auc, m))]
