"""Relationship graph from raw sentences, and friend-of-friend introductions.

Input table ``friend_lines``: one raw line "A and B are REL since YEAR" per row; blank
lines, lines with a leading space and lines cut short occur. One person is a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_groups, edges_from_sentences, two_hop, vertices_of
from quarry.session import read_table


def friend_edges(spark: SparkSession, root: str) -> DataFrame:
    return edges_from_sentences(read_table(spark, root, "friend_lines").select("value"))


def friend_graph(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed edges, both directions of every kept line."""
    return friend_edges(spark, root).select("src", "dst", "relationship", "year")


FRIEND_GRAPH_SQL = """
WITH t AS (SELECT string_split(value, ' ') AS t FROM friend_lines),
k AS (SELECT t[1] AS a, t[3] AS b, t[5] AS rel, TRY_CAST(t[7] AS INTEGER) AS y FROM t WHERE len(t) >= 7 AND t[1] <> '')
SELECT DISTINCT a AS src, b AS dst, rel AS relationship, y AS year FROM k
UNION
SELECT DISTINCT b, a, rel, y FROM k
"""


def friend_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons named in kept lines."""
    return vertices_of(friend_edges(spark, root))


def friend_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Everyone two links away from each person, with the year of the second link."""
    return two_hop(friend_edges(spark, root), carry="year").select("person", "candidate", "year")


FRIEND_SUGGESTIONS_SQL = """
WITH t AS (SELECT string_split(value, ' ') AS t FROM friend_lines),
k AS (SELECT t[1] AS a, t[3] AS b, t[5] AS rel, TRY_CAST(t[7] AS INTEGER) AS y FROM t WHERE len(t) >= 7 AND t[1] <> ''),
e AS (SELECT a AS src, b AS dst, y FROM k UNION SELECT b, a, y FROM k)
SELECT DISTINCT e1.src AS person, e2.dst AS candidate, e2.y AS year
FROM e e1 JOIN e e2 ON e1.dst = e2.src WHERE e2.dst <> e1.src
"""


def relationship_groups(spark: SparkSession, root: str) -> DataFrame:
    """People held together by one kind of relationship, with the group's smallest name and its size."""
    edges = friend_edges(spark, root).where("relationship IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL")
    groups = connected_groups(edges, "relationship")
    sizes = groups.groupBy("relationship", "group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, ["relationship", "group"]).select(
        "relationship", F.col("node").alias("person"), F.col("group").alias("group_name"), "group_size")
