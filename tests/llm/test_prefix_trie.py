"""Conversation prefixes against a plain tree of tuples."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from quarry.llm import prefix_trie as tries
from quarry.llm.prefix_trie import ZFastTrie, conversation_prefixes, fattest


def brute_force(rows):
    """All rows of the result, from (conv_id, turn, role, text)."""
    turns = defaultdict(list)
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    built = {}
    for c in turns:
        h = crc32(str(c).encode()) % 4
        built[c] = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
    members, children = defaultdict(list), defaultdict(set)
    for c, path in built.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    saved, leaves = defaultdict(int), defaultdict(int)
    for path, of in members.items():
        words = len(re.findall("[^ \t-\r]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(of) - 1) * words
            leaves[path[:d]] += not children[path]
    for path, of in members.items():
        ends = ",".join(map(str, sorted(c for c in of if len(built[c]) == len(path))))
        yield (min(of), len(path), min(members[path[:-1]]) if path else None, len(of), len(children[path]), leaves[path],
               saved[path], sha256(ends.encode()).hexdigest())


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[1], r[0], r))


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: few distinct texts, so that many conversations start alike."""
    draw = random.Random(7)
    texts = ["hello", "hello there\tfriend", "", None, "ça va \x0b bien ?", "a"]
    made = [(c, draw.choice([None, t, t]), draw.choice(["user", "assistant", None]), draw.choice(texts))
            for c in range(300) for t in range(draw.randrange(7)) if c != 40]
    made += [(c, t, "user", "hello") for c in range(400, 500) for t in range(5)]
    return [*made, *made[:60], *[(777, t, "user", f"word {t % 3}") for t in range(90)], (801, 0, "user", "x" * 100_000)]


@pytest.mark.parametrize("segment,trie_turns", [(4096, 2_000_000), (8, 50)])
def test_prefixes_equal_brute_force(spark, rows, tmp_path, monkeypatch, segment, trie_turns):
    monkeypatch.setattr(tries, "SEGMENT", segment)
    monkeypatch.setattr(tries, "TRIE_TURNS", trie_turns)
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    assert ordered(conversation_prefixes(spark, str(tmp_path)).collect()) == ordered(brute_force(rows))


def test_prefixes_of_the_odd_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert ordered(conversation_prefixes(spark, odd).collect()) == ordered(brute_force(rows))


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    assert conversation_prefixes(spark, str(tmp_path)).isEmpty()


def test_fattest_number():
    for low in range(40):
        for high in range(low + 1, 80):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_chains_hold_every_prefix_once():
    draw = random.Random(2)
    paths = [[draw.choice("ab") for _ in range(draw.randrange(1, 40))] for _ in range(500)]
    paths += [p + ["c"] * 100 for p in paths[:50]]
    trie, count = ZFastTrie(), defaultdict(int)
    for k, path in enumerate(paths):
        keys = ["".join(path[:d]) for d in range(1, len(path) + 1)]
        trie.insert([(key,) for key in keys], k)
        for key in keys:
            count[key] += 1
    assert {chain.path[d][0]: chain.members for chain, d in trie.expand()} == count
