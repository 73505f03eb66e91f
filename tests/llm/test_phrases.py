"""Phrases against counting by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import phrases
from quarry.llm.phrases import DoubleArrayTrie, collocations, document_phrases, frequent_phrases


def brute_force(rows, min_count):
    """(group, phrase, a, l, r, n, score) by the definitions, one text after another."""
    found, total = Counter(), Counter()
    for group, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[group or "und"] += len(words)
            found.update((group or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {key: a for key, a in found.items() if a >= min_count and len(key[1]) > 1}
    inside = {(g, p[i:j]) for (g, p), a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= found[g, p[i:j]]}
    for (g, p), a in often.items():
        if (g, p) not in inside:
            score, _, l, r = min((1000 * a * total[g] // (found[g, p[:k]] * found[g, p[k:]]), k, found[g, p[:k]], found[g, p[k:]])
                                 for k in range(1, len(p)))
            yield g, " ".join(p), a, l, r, total[g], score


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "x\x00y", "a", "a", "\x1c", "rare"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(draw.randrange(60)))
    made = [(draw.choice(["en", "en", "fr", None]), text()) for _ in range(600)]
    return [*made, ("en", None), ("de", ""), ("de", "one two"), ("fr", "new york city hall " * 3000), *[made[0]] * 40]


@pytest.mark.parametrize("trie_phrases", [10 ** 6, 7])
def test_scores_equal_brute_force(spark, rows, trie_phrases):
    df = spark.createDataFrame([(g, t, 1) for g, t in rows], "lang string, text string, n int").repartition(5)
    got = collocations(frequent_phrases(df, 20, trie_phrases=trie_phrases)).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, 20))


def test_ranks_of_documents(spark, odd):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()]
    best: dict[str, list] = {}
    for g, p, a, l, r, n, score in sorted(brute_force(rows, 100), key=lambda x: (x[0], -x[6], -x[2], x[1].encode())):
        best.setdefault(g, []).append((g, len(best.get(g, [])) + 1, p, a, l, r, n, score))
    got = sorted(map(tuple, document_phrases(spark, odd).collect()))
    assert got == sorted(row for ranked in best.values() for row in ranked[:2000]) and len(got) > 50


def test_no_texts(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], "lang string, text string"), 1)).isEmpty()


def test_trie_holds_its_paths_only():
    draw = np.random.default_rng(1)
    paths = np.unique(np.minimum(draw.geometric(0.05, (5000, 3)), 99), axis=0)
    trie, known = DoubleArrayTrie(paths, 100), set(map(tuple, paths))
    tried = np.concatenate([paths, draw.integers(-1, 100, (20_000, 3))])
    nodes = np.zeros(len(tried), np.int64)
    for column in tried.T:
        nodes = np.where(nodes >= 0, trie.advance(np.maximum(nodes, 0), column), -1)
    assert [n >= 0 for n in nodes] == [tuple(p) in known for p in tried]
    assert len(set(trie.ends)) == len(paths)


def test_more_phrases_need_no_more_passes(spark, rows):
    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        reads.add(1)
        yield from batches

    texts = spark.createDataFrame(rows, "lang string, text string").coalesce(1).mapInArrow(read, "lang string, text string")
    passes = []
    for trie_phrases in (10 ** 6, 3):
        before = reads.value
        frequent_phrases(texts, 20, trie_phrases=trie_phrases).count()
        passes.append(reads.value - before)
    assert passes[0] == passes[1] <= 3


def test_a_task_counts_each_phrase_once(monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_CHARACTERS", 100)
    texts = pa.RecordBatch.from_arrays([pa.array(["en"] * 50), pa.array(["one two three " * 8] * 50)], ["grp", "text"])
    every = np.full((2, 1 << 13), 255, np.uint8)

    def counted():
        for portion in phrases._portions(iter([texts])):
            words = phrases._Words(*portion, 2)
            yield from phrases._counted(words, [at for at, _ in words.phrases(2, 16, every)], 10 ** 6)

    wanted = {None: 1200, "one": 400, "two": 400, "three": 400, "one two": 400, "two three": 400, "three one": 350}
    for held in (10 ** 6, 100):
        rows = [r for b in phrases._added_up(counted(), held) for r in b.to_pylist()]
        assert len(rows) == len(wanted) and {r["phrase"]: r["n"] for r in rows} == wanted
    few = [r for b in phrases._added_up(counted(), 3) for r in b.to_pylist()]
    assert len(few) > len(wanted) and sum(r["n"] for r in few if r["phrase"] == "three one") == 350


def test_nodes_of_many_children_lie_close_together():
    draw = np.random.default_rng(2)
    paths = np.unique(np.stack([draw.zipf(1.3, 400_000) % 1500, draw.zipf(1.2, 400_000) % 50_000], axis=1), axis=0)
    trie = DoubleArrayTrie(paths, 50_000)
    assert len(set(trie.ends)) == len(paths) and (trie.parent[trie.ends] >= 0).all()
    assert len(trie.base) < 60 * len(paths)


def test_more_partitions_pass_on_no_more_counts(spark, monkeypatch):
    tasks, added_up = spark.sparkContext.accumulator(0), phrases._added_up

    def counted(rows, held):
        tasks.add(1)
        return added_up(rows, held)

    monkeypatch.setattr(phrases, "_added_up", counted)
    texts = spark.createDataFrame([("en", "new york city")] * 120, "lang string, text string").repartition(40)
    assert {r.phrase: r.n for r in frequent_phrases(texts, 100).collect()}["new york"] == 120
    assert tasks.value <= spark.sparkContext.defaultParallelism
