"""Operators checked on small rows built here, against plain Python or NumPy versions.

Each case includes odd rows: nulls, repeats, ties and empty text.
"""

from __future__ import annotations

import heapq
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.functions.numeric import clamp
from quarry.operators.graph import edges_from_sentences, shortest_paths, two_hop, vertices_of
from quarry.operators.linalg import matmul
from quarry.operators.ordering import with_global_index
from quarry.operators.text import build_vocabulary, encode_tokens, fit_naive_bayes, score_naive_bayes, term_counts
from quarry.functions.text import basic_english_tokens, word_terms
from quarry.plans.cards import HAND_COLUMNS, dedupe_hands
from quarry.streaming.lines import rounded_numbers


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-3.0,), (0.5,), (12.0,)], "x double")
    got = [r[0] for r in df.select(clamp("x", 0.0, 1.0)).collect()]
    assert got == [None, 0.0, 0.5, 1.0]


def test_card_order_and_dedupe(spark):
    rows = [
        (1, 10, 4, 9, 2, 2, 3, 3, 1, 1, 5),
        (4, 9, 1, 10, 3, 3, 2, 2, 1, 1, 5),   # same hand, other order
        (4, 9, 1, 10, 3, 3, 2, 2, 1, 1, 6),   # same cards, another class
        (4, 9, None, 10, 3, 3, 2, 2, 1, 1, 5),  # incomplete
        (1, 10, 4, 9, 2, 2, 3, 3, 1, 1, 5),   # exact repeat
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in HAND_COLUMNS))
    out = dedupe_hands(df).orderBy("hand_class").collect()
    assert len(out) == 2
    # Packed values: (1,1)=11, (2,2)=22, (3,3)=33, (4,9)=49, (1,10)=110.
    assert [out[0][c] for c in HAND_COLUMNS[:10]] == [1, 1, 2, 2, 3, 3, 4, 9, 1, 10]


def test_sentences_to_edges(spark):
    lines = spark.createDataFrame([
        ("Ann and Bob are friends since 1998",), ("",), (" Ann and Cid are friends since 2001",),
        ("Bob and Cid",), ("Bob and Dee are colleagues since soon",), ("Ann and Bob are friends since 1998",),
    ], "value string")
    edges = {tuple(r) for r in edges_from_sentences(lines).collect()}
    assert edges == {("Ann", "Bob", "friends", 1998), ("Bob", "Ann", "friends", 1998),
                     ("Bob", "Dee", "colleagues", None), ("Dee", "Bob", "colleagues", None)}
    assert {r[0] for r in vertices_of(edges_from_sentences(lines)).collect()} == {"Ann", "Bob", "Dee"}


def test_two_hop_matches_brute_force(spark):
    rng = random.Random(3)
    names = ["hub"] + [f"p{i}" for i in range(12)]
    raw = set()
    for _ in range(40):
        a, b = rng.choice(names), rng.choice(names)
        if a != b:
            y = rng.choice([1990, 2000, None])
            raw |= {(a, b, "friends", y), (b, a, "friends", y)}
    edges = spark.createDataFrame(sorted(raw, key=str), "src string, dst string, relationship string, year int")
    got = {tuple(r) for r in two_hop(edges).collect()}
    expect = {(p, c, y2) for (p, b, _, _) in raw for (b2, c, _, y2) in raw if b == b2 and c != p}
    assert got == expect


def _dijkstra(edges, source):
    adj = {}
    for s, d, c in edges:
        if c is not None and c >= 0:
            adj.setdefault(s, []).append((d, c))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, math.inf):
            continue
        for v, c in adj.get(u, []):
            if d + c < dist.get(v, math.inf):
                dist[v] = d + c
                heapq.heappush(heap, (d + c, v))
    return dist


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(150):
        s, d = rng.randrange(1, 40), rng.randrange(1, 40)
        rows.append((s, d, rng.choice([None, -1.0, round(rng.uniform(0, 10), 3)])))
    rows += [(1, 2, 5.0), (1, 2, 1.0), (3, 3, 0.0)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint, cost double")
    res = shortest_paths(edges, 1, max_steps=100)
    assert res.converged
    got = {r["node"]: (r["cost"], r["prev"]) for r in res.distances.collect()}
    expect = _dijkstra(rows, 1)
    assert set(got) == set(expect)
    usable = {}
    for s, d, c in rows:
        if c is not None and c >= 0:
            usable[(s, d)] = min(c, usable.get((s, d), math.inf))
    for node, (cost, prev) in got.items():
        assert abs(cost - expect[node]) < 1e-9
        if node != 1:
            assert abs(got[prev][0] + usable[(prev, node)] - cost) < 1e-9


def test_matmul_matches_numpy(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(5, 3)), rng.normal(size=(3, 4))
    cells = lambda m: spark.createDataFrame(
        [(i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])], "i long, j long, v double")
    got = np.zeros((5, 4))
    for r in matmul(cells(a), cells(b), block=2).collect():
        got[r["i"], r["j"]] = r["v"]
    assert np.allclose(got, a @ b)
    try:
        matmul(cells(a), cells(a))
    except ValueError:
        pass
    else:
        raise AssertionError("mismatched inner dimensions were accepted")


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(7)
    got = sorted((r["row_index"], r["k"]) for r in with_global_index(df, ["k"]).collect())
    assert [i for i, _ in got] == list(range(500))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_rounded_numbers(spark):
    # Made-up feed lines with a bad token, empty tokens and halves.
    lines = spark.createDataFrame([("2.5,-0.5 3.5",), ("x,,1.49",), ("",), ("NaN 7",)], "value string")
    got = sorted(r[0] for r in rounded_numbers(lines).collect())
    assert got == [0, 1, 2, 4, 7]


def test_vocabulary_and_encoding(spark):
    docs = spark.createDataFrame([(1, "Hi, hi! Bob's"), (2, ""), (3, "bob <br />said: hi")], "id bigint, t string")
    tokens = basic_english_tokens("t")
    vocab = {r["token"]: (r["token_id"], r["n"]) for r in build_vocabulary(docs, tokens).collect()}
    assert vocab["<unk>"] == (0, 0)
    assert vocab["hi"] == (1, 3)
    enc = {r["id"]: list(r["token_ids"]) for r in encode_tokens(docs, "id", tokens,
                                                                 build_vocabulary(docs, tokens)).collect()}
    assert enc[2] == []
    ids = {t: v[0] for t, v in vocab.items()}
    # "hi , hi ! bob ' s" and "bob said hi", ids in token order.
    assert enc[1] == [ids[t] for t in ["hi", ",", "hi", "!", "bob", "'", "s"]]
    assert enc[3] == [ids[t] for t in ["bob", "said", "hi"]]


def test_naive_bayes_matches_hand_computation(spark):
    train = spark.createDataFrame([(1, "cheap pills now", 1), (2, "meet now", 0), (3, "meet for lunch", 0)],
                                  "id bigint, t string, label int")
    test = spark.createDataFrame([(4, "cheap lunch", 0), (5, "zzz", 0)], "id bigint, t string, label int")
    counts = term_counts(train, "id", word_terms("t"))
    table, priors = fit_naive_bayes(counts, train, "id", "label")
    pred = {r["id"]: r["prediction"] for r in
            score_naive_bayes(term_counts(test, "id", word_terms("t")), test, "id", table, priors).collect()}
    vocab = {"cheap", "pills", "now", "meet", "for", "lunch"}
    cnt = {1: {"cheap": 1, "pills": 1, "now": 1}, 0: {"meet": 2, "now": 1, "for": 1, "lunch": 1}}
    def score(c, words):
        tot = sum(cnt[c].values())
        return math.log({1: 1 / 3, 0: 2 / 3}[c]) + sum(
            math.log((cnt[c].get(w, 0) + 1) / (tot + len(vocab))) for w in words if w in vocab)
    assert pred[4] == max((0, 1), key=lambda c: (score(c, ["cheap", "lunch"]), -c))
    assert pred[5] == 0  # no known term: the larger prior wins


def test_shortest_paths_report_the_step_cap(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0)], "src bigint, dst bigint, cost double")
    capped = shortest_paths(edges, 1, max_steps=2)
    assert not capped.converged and capped.steps == 2
    full = shortest_paths(edges, 1, max_steps=10)
    assert full.converged
    assert {r["node"]: r["cost"] for r in full.distances.collect()} == {1: 0.0, 2: 1.0, 3: 2.0, 4: 3.0}
