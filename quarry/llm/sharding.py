"""Stable placement of rows in a tree of regions, racks and shards.

At each level a row draws a number for every child from its key and the child's name, scaled by
the child's weight, and goes to the child with the smallest draw. A child's draws depend on
nothing else, so changed weights move rows only into or out of the subtrees they belong to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Sixteen equal shards: two regions of two racks with four shards each.
SIXTEEN = {f"region{r}": {f"rack{r}{k}": {8 * r + 4 * k + s: 1.0 for s in range(4)} for k in range(2)}
           for r in range(2)}


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, so that rows move only into it."""
    return {**tree, f"region-{shard}": {f"rack-{shard}": {shard: weight}}}


def _weight(node: Mapping | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _drawn(key: Column, children: Mapping) -> Column:
    """Name of the child with the smallest exponential draw; ties go to the smaller name."""
    def draw(name: object, node: Mapping | float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11)
        even = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(even) / _weight(node)).alias("draw"), F.lit(name).alias("name"))

    alive = [draw(name, node) for name, node in children.items() if _weight(node) > 0]
    return (F.least(*alive) if len(alive) > 1 else alive[0])["name"]


def place(key: Column, tree: Tree) -> Column:
    """Shard of a key, found by drawing a region, then a rack, then a shard. Null keys share one shard."""
    def descend(node: Mapping) -> Column:
        if not isinstance(next(iter(node.values())), Mapping):
            return _drawn(key, node)
        below = [(name, descend(child)) for name, child in node.items() if _weight(child) > 0]
        chosen, out = _drawn(key, node), None
        for name, shard in below:
            out = F.when(chosen == name, shard) if out is None else out.when(chosen == name, shard)
        return out

    return descend(tree)


def number_within(df: DataFrame, group: str, key: Column, name: str = "slot", bins: int = 4096) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are numbered within bins of the key's hash; the bins' counts give the first number of
    each, so that a group of any size is spread over many tasks.
    """
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(key), F.lit(bins)).cast("int"))
    counts = binned.groupBy(F.col(group).alias("_g"), F.col("_bin").alias("_b")).count()
    first = F.sum("count").over(Window.partitionBy("_g").orderBy("_b")) - F.col("count")
    starts = counts.select("_g", "_b", first.alias("_first"))  # at most one row per group and bin
    local = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(key)) - 1
    return (binned.withColumn("_local", local)
            .join(F.broadcast(starts), (F.col(group) == F.col("_g")) & (F.col("_bin") == F.col("_b")))
            .withColumn(name, (F.col("_first") + F.col("_local")).cast("long"))
            .drop("_bin", "_local", "_g", "_b", "_first"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among sixteen shards, and its shard among seventeen.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty. Placement depends
    on doc_id and the tree alone, so repeated ids share a shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), place(F.col("doc_id"), SIXTEEN).alias("shard"),
        place(F.col("doc_id"), with_shard(SIXTEEN, 16)).alias("grown_shard"))
    return number_within(docs, "shard", F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
