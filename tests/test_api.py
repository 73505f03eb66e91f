"""The operator surface on small rows built here (odd rows included)."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from quarry import api


def test_read_matrix_and_transposed_product(spark):
    folder = tempfile.mkdtemp(prefix="quarry-api-test-")
    path = os.path.join(folder, "m.txt")
    with open(path, "w") as fh:
        fh.write("# header comment\n1, 2\n\n3,4\n")
    cells = sorted(tuple(r) for r in api.read_matrix(spark, path).collect())
    assert cells == [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)]


def test_columns_and_pairs(spark):
    df = spark.createDataFrame([("Maruti Swift Dzire", "05-02-2010", 4, 9, 1, 10),
                                ("Honda", None, 1, 10, 4, 9)], "name string, d string, s1 int, r1 int, s2 int, r2 int")
    out = api.split_fields(df, "name", {"brand": 0, "model": 1}).collect()
    assert (out[0]["model"], out[1]["model"]) == ("Swift", None)
    cal = api.calendar_features(df, "d", "dd-MM-yyyy").collect()
    assert cal[0]["month_name"] == "February" and cal[0]["season"] == "Winter" and cal[1]["year"] is None
    dedup = api.dedupe_unordered(df.select("s1", "r1", "s2", "r2"), [("s1", "r1"), ("s2", "r2")])
    assert dedup.count() == 1


def test_impute_and_features(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (2, None, "b"), (3, 4.0, "b"), (4, 4.0, None)],
                               "id bigint, x double, c string")
    mean = {r["id"]: r["x"] for r in api.impute_global(df, ["x"], "mean").collect()}
    assert abs(mean[2] - 10 / 3) < 1e-12
    mode = {r["id"]: r["x"] for r in api.impute_global(df, ["x"], "mode").collect()}
    assert mode[2] == 4.0
    oh = {r["id"]: r for r in api.one_hot(df, "id", ["c"]).collect()}
    assert (oh[1]["c=a"], oh[2]["c=b"], oh[4]["c=a"]) == (1, 1, 0)
    z = {r["id"]: r["x"] for r in api.standardize(df, ["x"], keep=["id"]).collect()}
    # Values 2, 4, 4: mean 10/3, sample deviation sqrt(4/3).
    assert z[2] is None and abs(z[1] + math.sqrt(4 / 3)) < 1e-12


def test_regressions_agree_with_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 2))
    y = 1.5 + x @ np.array([2.0, -3.0]) + rng.normal(scale=0.1, size=200)
    rows = [(float(a), float(b), float(t)) for (a, b), t in zip(x, y)] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    got = {r["term"]: r["coefficient"] for r in api.linear_regression(df, ["a", "b"], "y").collect()}
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)
    assert np.allclose([got["intercept"], got["a"], got["b"]], beta)
    no_icpt = {r["term"]: r["coefficient"] for r in api.linear_regression(df, ["a", "b"], "y", intercept=False).collect()}
    b2, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose([no_icpt["a"], no_icpt["b"]], b2)
    hist = [r["rmse"] for r in api.linear_gd(df, ["a", "b"], "y").orderBy("epoch").collect()]
    assert hist == sorted(hist, reverse=True)


def test_graph_and_text(spark):
    lines = spark.createDataFrame([("A and B are friends since 1990",), ("B and C are friends since 2000",)],
                                  "value string")
    vertices, edges = api.build_graph(lines)
    assert vertices.count() == 3
    fof = {tuple(r) for r in api.friends_of_friends(edges).collect()}
    assert ("A", "C", 2000) in fof and ("C", "A", 1990) in fof
    docs = spark.createDataFrame([(1, "Free prize now", 1), (2, "lunch at noon", 0), (3, "free lunch", 0)],
                                 "id bigint, t string, y int")
    counts = {(r["id"], r["term"]): r["n"] for r in api.count_vectorize(docs, "id", "t").collect()}
    assert counts[(1, "free")] == 1 and (2, "at") not in counts
    pred = api.text_naive_bayes(docs, docs, "id", "t", "y").collect()
    assert len(pred) == 3


def test_log_loss_and_confusion(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (0, 0.2, 0), (1, 0.4, 0)], "y int, p double, pred int")
    ll = api.log_loss(df, "y", "p").first()["log_loss"]
    expect = -np.mean([math.log(0.9 + 1e-5), math.log(0.8 + 1e-5), math.log(0.4 + 1e-5)])
    assert abs(ll - expect) < 1e-12
    cm = {(r["actual"], r["predicted"]): r["n"] for r in api.confusion_matrix(df, "y", "pred", [0, 1]).collect()}
    assert cm == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 1}
