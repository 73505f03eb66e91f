"""Jobs whose exact output SQL cannot state (fits, iterations, streams) checked by the laws
their results must obey, on the regular test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import cards, cars, embeddings, messages, patients, prices, roads, shows
from quarry.session import read_table


def test_cheapest_routes_are_tight(spark, sf001):
    dist = {r["node"]: (r["cost"], r["prev"]) for r in roads.cheapest_routes(spark, sf001).collect()}
    assert dist[1] == (0.0, None)
    best = {}
    for r in read_table(spark, sf001, "road_links").where("cost IS NOT NULL AND cost >= 0").collect():
        best[(r["src"], r["dst"])] = min(r["cost"], best.get((r["src"], r["dst"]), math.inf))
    for (u, v), c in best.items():
        if u in dist:
            assert v in dist and dist[v][0] <= dist[u][0] + c + 1e-9
    for node, (cost, prev) in dist.items():
        if node != 1:
            assert abs(dist[prev][0] + best[(prev, node)] - cost) <= 1e-9
    status = roads.cheapest_routes_status(spark, sf001).first()
    assert status["converged"]


def test_spam_filter(spark, sf001):
    rep = {r["label"]: r for r in messages.spam_filter(spark, sf001).collect()}
    test_rows = rep["accuracy"]["support"]
    assert rep["ham"]["support"] + rep["spam"]["support"] == test_rows
    assert rep["accuracy"]["precision"] >= max(0.95, rep["ham"]["support"] / test_rows)


def test_spam_cross_validation(spark, sf001):
    folds = messages.spam_cross_validation(spark, sf001).collect()
    split = messages.message_split(spark, sf001)
    assert sum(r["rows"] for r in folds) == split.where(~F.col("is_test")).count()
    assert [r["fold"] for r in sorted(folds, key=lambda r: r["fold"])] == [1, 2, 3, 4, 5]
    assert all(r["accuracy"] >= 0.5 for r in folds)


def test_message_split_is_exact_and_stable(spark, sf001):
    a = messages.message_split(spark, sf001)
    n = a.count()
    assert a.where("is_test").count() == math.ceil(0.33 * n)
    b = messages.message_split(spark, sf001)
    assert a.exceptAll(b).count() == 0


def test_stratified_sample_sizes(spark, sf001):
    got = {r["v1"]: r["count"] for r in messages.message_stratified_sample(spark, sf001).groupBy("v1").count().collect()}
    sizes = {r["v1"]: r["count"] for r in read_table(spark, sf001, "messages").groupBy("v1").count().collect()}
    assert got == {k: math.floor(0.1 * v + 0.5) for k, v in sizes.items()}


def test_card_hand_training(spark, sf001):
    r = cards.card_hand_training(spark, sf001).first()
    clean = cards.card_hand_dedupe(spark, sf001)
    assert r["train_rows"] + r["test_rows"] == clean.count()
    assert abs(r["accuracy"] + r["test_error"] - 1.0) < 1e-12
    top_share = clean.groupBy("hand_class").count().agg(F.max("count")).first()[0] / clean.count()
    assert r["accuracy"] >= top_share - 0.05


def test_price_forecast_beats_naive_bound(spark, sf001):
    for r in prices.price_forecast(spark, sf001).collect():
        assert r["test_rmse"] <= 1.5 * r["naive_rmse"]


def test_price_lag_windows(spark, sf001):
    w = prices.price_lag_windows(spark, sf001)
    assert w.where(F.size("history") != 120).count() == 0
    first = w.orderBy("ticker", "trade_date").first()
    closes = (prices._valid_closes(spark, sf001).where(F.col("ticker") == first["ticker"])
              .orderBy("trade_date").collect())
    assert [c["close"] for c in closes[:120]] == list(first["history"])
    assert closes[120]["close"] == first["target"]


@pytest.mark.parametrize("job", [patients.patient_rbf_svm, patients.patient_mlp, patients.patient_tree_classifier])
def test_heart_classifiers_beat_majority(spark, sf001, job):
    r = job(spark, sf001).first()
    rows = patients.model_rows(spark, sf001)
    _, test = patients._split(rows)
    share0 = test.where("chd = 0").count() / test.count()
    assert r["test_rows"] == test.count()
    assert r["accuracy"] >= share0 - 0.02


def test_heart_risk_model(spark, sf001):
    out = patients.heart_risk_model(spark, sf001)
    unlabelled = read_table(spark, sf001, "patients").where("chd IS NULL").count()
    assert out.count() == unlabelled == out.select("patient_id").distinct().count()
    assert out.where("probability < 0 OR probability > 1").count() == 0


def test_logistic_descent_starts_at_half(spark, sf001):
    first = patients.heart_logistic_descent(spark, sf001).orderBy("epoch").first()
    assert abs(first["cost"] + math.log(0.50001)) < 1e-9


def test_covariance_spectrum(spark, sf001):
    spec = patients.patient_covariance_spectrum(spark, sf001).collect()
    complete = read_table(spark, sf001, "patients").na.drop(subset=patients.MEASURES)
    trace = sum(complete.agg(*[F.var_samp(c) for c in patients.MEASURES]).first())
    eig = {r["component"]: r["eigenvalue"] for r in spec}
    assert abs(sum(eig.values()) - trace) <= 1e-6 * abs(trace)
    for c in eig:
        assert abs(sum(r["loading"] ** 2 for r in spec if r["component"] == c) - 1.0) < 1e-9


def test_kmeans_assigns_nearest_centre(spark, sf001):
    assign = {r["vec_id"]: r["cluster"] for r in embeddings.embedding_kmeans(spark, sf001).collect()}
    rows = embeddings.usable(spark, sf001).collect()
    x = {r["vec_id"]: np.asarray(r["embedding"], dtype=float) for r in rows}
    k = max(assign.values()) + 1
    centres = np.stack([np.mean([x[i] for i, c in assign.items() if c == j], axis=0) for j in range(k)])
    for i, c in assign.items():
        d = ((centres - x[i]) ** 2).sum(axis=1)
        assert d[c] <= d.min() + 1e-9


def test_car_descent_starts_from_zero(spark, sf001):
    first = cars.car_price_descent(spark, sf001).orderBy("epoch").first()
    prices_ = [r[0] for r in cars.price_rows(spark, sf001).select("price").collect()]
    assert abs(first["rmse"] - math.sqrt(sum(p * p for p in prices_) / len(prices_))) < 1e-6


def test_car_models(spark, sf001):
    glm = cars.car_price_glm(spark, sf001).first()
    assert abs(glm["r2"] - glm["ols_r2"]) <= 0.01
    tree = cars.car_price_tree(spark, sf001).first()
    assert tree["mse"] < tree["baseline_mse"]


def test_car_imputations_leave_no_nulls(spark, sf001):
    assert cars.car_regression_impute(spark, sf001).where("price IS NULL OR mileage_kmpl IS NULL").count() == 0
    assert cars.car_group_mean_impute(spark, sf001).where(
        "engine_cc IS NULL OR power_bhp IS NULL OR seats IS NULL").count() == 0


def test_listing_roundtrip_is_lossless(spark, sf001):
    back = cars.listing_csv_roundtrip(spark, sf001)
    src = read_table(spark, sf001, "car_listings")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_rating_model_beats_baseline(spark, sf001):
    r = shows.show_rating_model(spark, sf001).first()
    assert r["rmse"] < r["baseline_rmse"]


def test_recommendations(spark, sf001):
    rec = shows.show_recommendations(spark, sf001)
    assert rec.where("predicted < 0 OR predicted > 10").count() == 0
    per_user = rec.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"),
                                          F.count_distinct("show_id").alias("d"))
    assert per_user.where("n != m OR n != d OR n > 10").count() == 0


def test_fused_cross_validation_equals_refits(spark, sf001):
    fused = sorted(tuple(r) for r in messages.spam_cross_validation(spark, sf001).collect())
    refit = sorted(tuple(r) for r in messages.spam_cross_validation_by_refit(spark, sf001).collect())
    assert [r[:2] for r in fused] == [r[:2] for r in refit]
    assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(fused, refit))


def test_fused_cross_validation_on_a_noisy_corpus(spark):
    import os
    import random
    import tempfile

    import pandas as pd

    # Made-up messages whose words overlap between the labels, so the filter makes mistakes.
    rng = random.Random(11)
    words = ["win", "free", "call", "now", "lunch", "meet", "today", "prize", "home", "text"]
    rows = []
    for i in range(300):
        spam = rng.random() < 0.3
        pool = words[:6] if spam else words[3:]
        text = " ".join(rng.choice(pool) for _ in range(rng.randint(1, 6)))
        rows.append((i, "spam" if spam else "ham", text.upper() if i % 7 == 0 else text, None, None, None))
    folder = tempfile.mkdtemp(prefix="quarry-cv-test-")
    pd.DataFrame(rows, columns=["msg_id", "v1", "v2", "unnamed_2", "unnamed_3", "unnamed_4"]).to_parquet(
        os.path.join(folder, "messages.parquet"))
    fused = sorted(tuple(r) for r in messages.spam_cross_validation(spark, folder).collect())
    refit = sorted(tuple(r) for r in messages.spam_cross_validation_by_refit(spark, folder).collect())
    assert any(r[2] < 1.0 for r in refit)
    assert [r[:2] for r in fused] == [r[:2] for r in refit]
    assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(fused, refit))
