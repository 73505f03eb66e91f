"""Quality scores, shards, block lists and neighbour search on small built rows."""

from __future__ import annotations

import datetime
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality import score_documents
from quarry.llm.sharding import SIXTEEN, number_within, place, with_shard
from quarry.llm.url_lists import match_lists
from quarry.llm.vector_search import deal, nearest


def test_quality_on_held_out_rows(spark):
    draw = random.Random(2)
    good = lambda: " ".join(draw.choice(["the", "river", "runs", "slowly,", "past", "old", "houses."]) + draw.choice("abcdefgh") for _ in range(80))
    bad = lambda: " ".join(draw.choice(["$$$", "BUY!!!", "||", "###"]) for _ in range(80))
    rows = [(i, good() if i % 2 else bad(), 0.1) for i in range(600)] + [(1000, None, None), (1001, "", None), (None, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(3, None), (None, 1)], "doc_id long, quality int")
    got = score_documents(docs, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == len(rows) + 1 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert len(held) > 100 and sum(r.predicted == r.doc_id % 2 for r in held) > 0.97 * len(held)
    assert {r.score for r in score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert score_documents(docs.limit(0), labels).isEmpty()


def test_shards_move_only_where_weights_change(spark):
    ids = spark.range(20_000).select(F.col("id"), place(F.col("id"), SIXTEEN).alias("old"),
                                     place(F.col("id"), with_shard(SIXTEEN, 16)).alias("new")).toPandas()
    assert set(ids.new[ids.old != ids.new]) == {16}
    assert abs((ids.new == 16).mean() - 1 / 17) < 0.01
    counts = ids.old.value_counts()
    assert len(counts) == 16 and counts.min() > 0.85 * counts.max()


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 or None, "hot" if i % 3 else "cold") for i in range(3000)]
    got = number_within(spark.createDataFrame(rows, "id long, place string"), "place", F.col("id"), bins=16).toPandas()
    for _, slots in got.groupby("place").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_lists_hold_as_of_the_fetch_day(spark):
    day = datetime.date(2024, 1, 1).replace
    changes = [("example.com", "a", day(day=5), True), ("example.com", "a", day(day=10), False),
               ("example.com", "a", day(day=5), True), ("B.example.com/Page", "b", day(day=3), True),
               ("example.com", "c", day(day=7), False), ("example.com", "c", day(day=7), True), (None, "a", day(day=1), True)]
    urls = [("https://b.EXAMPLE.com/Page?x=1", 4), ("https://b.example.com/Page", 5), ("http://u@x.b.example.com:80/", 9),
            ("http://example.com", 10), ("http://notexample.com/", 9), (None, 9), ("no url", 9), ("", 9),
            ("http://example.com/" + "p" * 50_000, 9), ("http://example.com", 10)]
    captures = spark.createDataFrame([(i, u, day(day=d), "x") for i, (u, d) in enumerate(urls)] + [(10, "http://example.com", None, "x")],
                                     "id int, url string, fetched date, list string")
    listed = spark.createDataFrame(changes, "name string, list string, day date, listed boolean")
    got = {r.id: r.lists for r in match_lists(captures, listed).collect()}
    assert [got[i] for i in range(11)] == [["b"], ["a", "b"], ["a", "c"], ["c"], [], [], [], [], ["a", "c"], ["c"], []]
    assert match_lists(captures, listed.limit(0)).where("size(lists) > 0").isEmpty()


def test_neighbours_against_brute_force(spark):
    x = np.random.default_rng(4).normal(size=(3000, 16))
    x[100:130] = x[100]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0), (5060, [None] * 16, 0), (5080, [], 0), rows[100]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket int")
    got: dict[int, list] = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    found = 0
    for i in range(0, 3000, 20):
        scores = (x * x[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:20]
        assert [r["rank"] for r in got[i]] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in got[i])
        found += len(set(best) & {r.vec_id for r in got[i]})
    assert set(got) == set(range(0, 3000, 20)) and found >= 0.9 * 150 * 20
    equal = [r.vec_id for r in got[100] if 100 < r.vec_id < 130]
    assert equal == list(range(101, 101 + len(equal))) and equal
    assert nearest(df.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_few_vectors_give_all_others(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2, 3]


def test_every_query_finds_enough_beside_one_long_vector(spark):
    x = np.random.default_rng(5).normal(size=(600, 12))
    x[0] *= 1e6
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got: dict[int, set] = {}
    for r in nearest(df, F.col("vec_id") > 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(got) == set(range(1, 600)) and {len(v) for v in got.values()} == {20}
    best = {i: set([j for j in np.argsort(-(x @ x[i])) if j != i][:20]) for i in got}
    assert sum(len(best[i] & got[i]) for i in got) >= 0.9 * 599 * 20


def test_few_vectors_in_all_directions_give_all_others(spark):
    x = np.random.default_rng(6).normal(size=(15, 3)) * np.logspace(0, 6, 15)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert nearest(df, F.lit(True), probes=2).count() == 15 * 14


def test_queries_of_a_crowded_bucket_are_dealt_out(spark):
    index = spark.range(40).select(F.col("id").alias("vec_id"), (F.col("id") % 2).alias("bucket"))
    probing = spark.range(500).select(F.col("id").alias("query"), F.when(F.col("id") < 490, 0).otherwise(1).cast("long").alias("bucket"))
    vectors, queries = deal(index, probing, 3, most=50)
    cell = ["bucket", "part", "block"]
    assert queries.groupBy(*cell).count().agg(F.max("count")).first()[0] < 100
    met = vectors.join(queries, cell).groupBy("vec_id", "query").count()
    assert met.count() == 500 * 20 and met.where("count > 1").isEmpty()
