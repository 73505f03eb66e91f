"""Audience overlaps, relationship groups and the rating training table on data with hot keys."""

from __future__ import annotations

import random
from collections import defaultdict

from oracle import compare
from quarry.operators import graph
from quarry.operators.graph import connected_groups, two_hop
from quarry.plans import friends, shows


def _groups(edges):
    """(relationship, person): (smallest name, size) by following links one at a time."""
    links = defaultdict(set)
    for a, b, rel in edges:
        links[rel, a].add(b)
        links[rel, b].add(a)
    out = {}
    for rel, person in links:
        if (rel, person) not in out:
            group, todo = {person}, [person]
            while todo:
                new = links[rel, todo.pop()] - group
                group |= new
                todo += new
            out |= {(rel, p): (min(group), len(group)) for p in group}
    return out


def test_groups_of_chains_hubs_and_loners(spark):
    edges = [(f"p{k:03}", f"p{k + 1:03}", "chain") for k in range(150)] + [("hub", f"x{k}", "star") for k in range(200)]
    edges += [("Solo", "Solo", "chain"), ("p001", "x1", "star"), ("é", "É", "star")]
    got = connected_groups(spark.createDataFrame(edges, "src string, dst string, kind string"), "kind").collect()
    assert {(r.kind, r.node): r.group for r in got} == {k: v[0] for k, v in _groups(edges).items()} and len(got) == len(_groups(edges))


def test_relationship_groups(spark, sf001, odd):
    for tables in (sf001, odd):
        edges = [(r.src, r.dst, r.relationship) for r in friends.friend_graph(spark, tables).collect()]
        got = friends.relationship_groups(spark, tables).collect()
        assert {(r.relationship, r.person): (r.group_name, r.group_size) for r in got} == _groups(edges)


def test_training_table_with_more_shows_and_members(spark, sf001):
    sql = shows.RATING_TRAINING_TABLE_SQL.replace("> 500", "> 40").replace("> 100)", "> 20)")
    table = shows.rating_training_table(spark, sf001, show_rows=40, member_rows=20)
    assert table.count() > 1000 and compare(table, sql, sf001) == []


def test_friends_of_a_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_LINKS", 10)
    links = {("hub", f"p{k}", 2000 + k % 3) for k in range(95)} | {("p1", "p2", 1999), ("p2", "p3", 1998)}
    links |= {(b, a, year) for a, b, year in links}
    wanted = {(a, d, year) for a, b, _ in links for c, d, year in links if b == c and a != d}
    got = [tuple(r) for r in two_hop(spark.createDataFrame(list(links), "src string, dst string, year int")).collect()]
    assert set(got) == wanted and len(got) == len(wanted)


def test_friends_of_friends_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_PAIRS", 100)
    links = [(a, b, 2000) for k in range(30) for a, b in (("hub", f"p{k}"), (f"p{k}", "hub"))]
    found = two_hop(spark.createDataFrame(links, "src string, dst string, year int"))
    assert found.count() == 30 * 29 and found.rdd.getNumPartitions() == 10
