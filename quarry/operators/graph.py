"""Graph operators over edge tables.

Graphs are two DataFrames: vertices ``(id)`` and edges ``(src, dst, ...)``. Traversals are
joins; iterative ones keep their state in a DataFrame and cut the lineage with
``checkpoint()`` in the shared checkpoint folder, so a lost executor recomputes one step,
not the whole history.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import broadcast_if_small
from quarry.session import ensure_rdd_checkpoint_dir

#: Links of one person that are joined together; those of a hub are dealt into several blocks.
HUB_LINKS = 5_000
#: Pairs of links from which one task removes repeats.
TASK_PAIRS = 2_000_000


def edges_from_sentences(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse "A and B are REL since YEAR" lines into undirected relationship edges.

    Tokens come from splitting on single spaces: 0 is A, 2 is B, 4 the relationship and 6 the
    year (integer, null when it does not parse). Lines whose first token is empty or that
    have fewer than seven tokens are skipped. Each line yields A->B and B->A; the result is
    distinct ``(src, dst, relationship, year)``.
    """
    tok = F.split(F.col(value), " ")
    kept = lines.select(tok.alias("_t")).where((F.size("_t") >= 7) & (F.get("_t", 0) != ""))
    a, b = F.get("_t", 0), F.get("_t", 2)
    rel, year = F.get("_t", 4), F.get("_t", 6).try_cast("int")
    both = F.array(F.struct(a.alias("src"), b.alias("dst"), rel.alias("relationship"), year.alias("year")),
                   F.struct(b.alias("src"), a.alias("dst"), rel.alias("relationship"), year.alias("year")))
    return kept.select(F.inline(both)).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids named at either end of an edge."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def two_hop(edges: DataFrame, carry: str | None = "year") -> DataFrame:
    """Distinct ``(person, candidate, carry)`` reachable by exactly two edges p->b->c, c != p,
    where ``carry`` comes from the second edge. Direct neighbours are not removed.

    Both sides are first reduced to the distinct columns the join needs. A person with many links is
    small on both sides but has the square of that in pairs, which no splitting by size notices. Its
    links are therefore dealt into blocks, and every pair of blocks is joined on its own. Repeats are
    removed by as many tasks as the number of pairs asks for.
    """
    first = edges.select(F.col("src").alias("person"), F.col("dst").alias("_mid")).distinct()
    cols = [F.col("src").alias("_mid"), F.col("dst").alias("candidate")]
    if carry:
        cols.append(F.col(carry))
    second = edges.select(*cols).distinct()
    # One row per hub, of which there is at most one for each HUB_LINKS links.
    hubs = broadcast_if_small(second.groupBy("_mid").count().where(F.col("count") > HUB_LINKS)
                              .select("_mid", F.ceil(F.col("count") / HUB_LINKS).cast("int").alias("_n")))

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        n = F.coalesce("_n", F.lit(1))
        return (side.join(hubs, "_mid", "left").withColumn(own, F.pmod(F.xxhash64(key), n))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))).drop("_n"))

    out = (dealt(first, "person", "_i", "_j").join(dealt(second, "candidate", "_j", "_i"), on=["_mid", "_i", "_j"])
           .where(F.col("person") != F.col("candidate")))
    keep = ["person", "candidate"] + ([carry] if carry else [])
    ways = first.groupBy("_mid").agg(F.count(F.lit(1)).alias("_in")).join(
        second.groupBy("_mid").agg(F.count(F.lit(1)).alias("_out")), "_mid")
    pairs = ways.agg(F.sum(F.col("_in").cast("double") * F.col("_out"))).first()[0] or 0
    return out.select(*keep).repartition(max(1, math.ceil(pairs / TASK_PAIRS)), *keep).distinct()


def connected_groups(edges: DataFrame, by: str) -> DataFrame:
    """``(by, node, group)``: nodes that chains of edges connect, separately for each value of ``by``.

    A group is named by its smallest node. Each round takes the smallest name among a node's
    neighbours and then the name of that node's own group, so long chains shrink fast; it ends when
    no name changes. A node linked only to itself is a group of its own.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    links = (edges.select(by, "src", "dst").union(edges.select(by, "dst", "src")).distinct().checkpoint())
    names = links.groupBy(by, F.col("src").alias("node")).agg(F.least(F.first("src"), F.min("dst")).alias("group")).checkpoint()
    while True:
        near = (links.join(names, (links[by] == names[by]) & (links["dst"] == names["node"]))
                .groupBy(links[by], F.col("src").alias("node")).agg(F.min("group").alias("near")))
        lower = names.join(near, [by, "node"]).select(by, "node", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        further = names.select(by, F.col("node").alias("via"), F.col("group").alias("far"))
        step = lower.join(further, [by, "via"]).select(by, "node", "old", F.least("via", "far").alias("group")).checkpoint()
        names = step.select(by, "node", "group")
        if step.where("old <> group").isEmpty():
            return names


@dataclass
class PathResult:
    """Cheapest costs and predecessors, and whether relaxation stopped before its cap."""

    distances: DataFrame
    converged: bool
    steps: int


def shortest_paths(edges: DataFrame, source, max_steps: int = 200, cost: str = "cost",
                   checkpoint_every: int = 1) -> PathResult:
    """Single-source cheapest paths with non-negative costs by frontier relaxation.

    Each step joins the nodes whose cost fell in the previous step with their out-edges,
    keeps the cheapest offer per target (``min(struct(cost, prev))``, a hash aggregate with
    map-side combining), and merges it into the distance table. Stops when no cost falls or
    after ``max_steps``. Edges with null or negative cost are ignored; parallel edges reduce
    to their cheapest copy before the loop.
    """
    spark = edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    usable = (edges.where(F.col(cost).isNotNull() & (F.col(cost) >= 0) & F.col("src").isNotNull()
                          & F.col("dst").isNotNull())
              .groupBy("src", "dst").agg(F.min(F.col(cost).cast("double")).alias("_w"))
              .cache())
    src_type = edges.schema["src"].dataType
    dist = spark.range(1).select(F.lit(source).cast(src_type).alias("node"), F.lit(0.0).alias("cost"),
                                 F.lit(None).cast(src_type).alias("prev"))
    frontier = dist.select("node", "cost")
    converged = False
    steps = 0
    for steps in range(1, max_steps + 1):
        offers = (frontier.join(usable, frontier["node"] == usable["src"])
                  .select(F.col("dst").alias("node"),
                          F.struct((F.col("cost") + F.col("_w")).alias("c"), F.col("src").alias("p")).alias("o"))
                  .groupBy("node").agg(F.min("o").alias("o")))
        merged = (dist.join(offers, on="node", how="full")
                  .select("node",
                          F.when(F.col("o").isNotNull() & (F.col("cost").isNull() | (F.col("o.c") < F.col("cost"))),
                                 F.lit(True)).otherwise(F.lit(False)).alias("_improved"),
                          "cost", "prev", "o"))
        merged = merged.select(
            "node", "_improved",
            F.when(F.col("_improved"), F.col("o.c")).otherwise(F.col("cost")).alias("cost"),
            F.when(F.col("_improved"), F.col("o.p")).otherwise(F.col("prev")).alias("prev"))
        if checkpoint_every and steps % checkpoint_every == 0:
            merged = merged.checkpoint(eager=True)
        else:
            merged = merged.cache()
        frontier = merged.where("_improved").select("node", "cost")
        dist = merged.select("node", "cost", "prev")
        if frontier.isEmpty():
            converged = True
            break
    usable.unpersist()
    return PathResult(dist, converged, steps)
