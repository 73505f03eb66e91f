"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Random projections cut into slots put near vectors into equal or adjoining buckets. A query
visits its own bucket and then the others in the order in which they are likely to hold a
neighbour: the closer its projection lies to a slot's border, the sooner the slot beyond it.
The candidates of all tables are merged and ranked by their exact inner product.

Inner products become distances by one more component, which gives all vectors equal length.
That component would hide all others of vectors far shorter than the longest, so vectors are
hashed in bands of similar length. Queries for which the buckets visited hold too few vectors
are compared with all of them.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quarry.session import read_table

#: Vectors of one bucket that are searched together; larger buckets are split.
PART_ROWS = 50_000
#: Queries of one bucket that are searched for together; more are split.
QUERY_ROWS = 50_000
#: Vectors that are searched together where a query is compared with all.
SCAN_ROWS = 5_000


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)


class StableHash:
    """``tables`` hashes of ``slots`` projections each, with slots of ``width`` standard deviations.

    Each band holds the vectors from half its greatest length up; that of the first is ``norm``.
    """

    def __init__(self, dim: int, norm: float, tables: int, slots: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.norm, self.tables, self.slots = norm, tables, slots
        self.names = tables * 1000 ** slots  # of one band
        self.directions = draw.normal(size=(dim + 1, tables * slots)) / width
        self.shifts = draw.uniform(size=tables * slots)

    def _places(self, x: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (np.column_stack([x, last]) @ self.directions + self.shifts).reshape(len(x), self.tables, self.slots)

    def _names(self, places: np.ndarray) -> np.ndarray:
        """One number per table and combination of slots; slots beyond ±500 wrap around."""
        table = np.arange(self.tables).reshape(1, -1, *[1] * (places.ndim - 3))
        return (places.astype(np.int64) + 500) % 1000 @ 1000 ** np.arange(self.slots) * self.tables + table

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        lengths = np.maximum(np.linalg.norm(x, axis=1), np.finfo(float).tiny)
        band = np.maximum(np.floor(np.log2(self.norm) - np.log2(lengths)), 0).astype(np.int64)[:, None]
        x = np.ldexp(x, band) / self.norm
        rest = np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))
        return self._names(np.floor(self._places(x, rest))) + band * self.names

    def probes(self, q: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` likeliest buckets of each query in each table of the first band; those of the
        other bands follow at steps of ``names``."""
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        at = self._places(q, np.zeros(len(q)))
        own, steps = np.floor(at), np.array(list(product(range(-3, 4), repeat=self.slots)))
        within = (at - own)[:, :, None, :]
        gap = np.where(steps > 0, steps - within, np.where(steps < 0, within - steps - 1, 0))
        order = np.argsort((gap ** 2).sum(axis=-1), axis=-1, kind="stable")[:, :, :n]
        return self._names(own[:, :, None, :] + steps[order]).reshape(len(q), -1)


def best_in_bucket(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """For each query the ``k`` vectors of a bucket with the largest inner product, ties by id."""
    ids, found, scores = index["vec_id"].to_numpy(), [], []
    if len(index) and len(queries):
        x, q = (_matrix(c.combine_chunks()) for c in (index["vector"], queries["wanted"]))
        for start in range(0, len(q), 256):
            rough = q[start:start + 256] @ x.T
            least = np.partition(rough, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
            for one, row, limit in zip(q[start:start + 256], rough, least - 1e-9 * np.abs(least) - 1e-300):
                near = np.flatnonzero(row >= limit)
                exact = (x[near] * one).sum(axis=1)  # equal vectors get equal scores, unlike in a matrix product
                order = np.lexsort((ids[near], -exact))[:k]
                found.append(ids[near][order])
                scores.append(exact[order])
    rows = [[{"loss": -s, "vec_id": i} for i, s in zip(*r)] for r in zip(found, scores)]
    return pa.table({"query": queries["query"] if rows else pa.array([], pa.int64()), "near": pa.array(
        rows, pa.list_(pa.struct({"loss": pa.float64(), "vec_id": pa.int64()})))})


def deal(index: DataFrame, probing: DataFrame, parts: int, most: int = QUERY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides with bucket, part and block, by which every query meets each vector of its buckets once.

    Vectors are dealt into parts. Where more than ``most`` queries visit a bucket, they are dealt into blocks.
    """
    crowded = F.broadcast(probing.groupBy("bucket").count().where(F.col("count") > most)
                          .select("bucket", F.ceil(F.col("count") / most).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    block = F.pmod(F.xxhash64("query"), blocks).cast("int")
    return (index.join(crowded, "bucket", "left").withColumn("part", part)
            .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks"),
            probing.join(crowded, "bucket", "left").withColumn("block", block)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).drop("blocks"))


def _search(index: DataFrame, probing: DataFrame, parts: int, k: int) -> DataFrame:
    """(query, near): the ``k`` best of the vectors in all buckets that a query visits."""
    cell = ["bucket", "part", "block"]
    vectors, queries = deal(index, probing, parts)
    found = vectors.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        lambda a, b: best_in_bucket(a, b, k), "query long, near array<struct<loss: double, vec_id: long>>")
    # At most k candidates for a query from each part of a bucket.
    return found.groupBy("query").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(
        F.collect_list("near")))), 1, k).alias("near"))


def nearest(df: DataFrame, is_query: Column, k: int = 20, tables: int = 2, slots: int = 2, width: float = 1.0,
            probes: int = 20, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of every query, or all if there are fewer.

    ``df`` has vec_id and embedding. Vectors that are null, zero, shorter than the longest ones or
    hold null or non-finite components, and rows without an id take no part; repeated ids are one
    vector's rows and never their own neighbours. More probes find more and cost more.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (df.where(F.col("vec_id").isNotNull() & vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asks"))
            .withColumn("same", F.xxhash64("vector")).dropDuplicates(["vec_id", "same"]).persist())
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    dim, largest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    if dim is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == dim)
    hashed = StableHash(dim, float(np.sqrt(largest)), tables, slots, width, seed)

    @F.arrow_udf(ArrayType(LongType()))
    def buckets(x: pa.Array) -> pa.Array:
        return pa.array(list(hashed.buckets(_matrix(x))) if len(x) else [], pa.list_(pa.int64()))

    @F.arrow_udf(ArrayType(LongType()))
    def visited(x: pa.Array) -> pa.Array:
        return pa.array(list(hashed.probes(_matrix(x), probes)) if len(x) else [], pa.list_(pa.int64()))

    # Of equal vectors only those with the smallest ids can be among the nearest: k, and the query itself.
    first = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    index = rows.select("vec_id", "same", "vector").withColumn("n", first).where(F.col("n") <= k + 1)
    index = index.select("vec_id", "vector", F.explode(buckets("vector")).alias("bucket")).persist()
    largest_bucket, entries, bands = index.groupBy("bucket").count().agg(
        F.max("count"), F.sum("count"), F.collect_set(F.floor(F.col("bucket") / hashed.names))).first()
    total = entries // tables
    # Queries with equal vectors are searched for once.
    asked = rows.where("asks").select("vec_id", "same")
    once = asked.groupBy("same").agg(F.min("vec_id").alias("query"))
    wanted = (rows.where("asks").select("vec_id", "vector").join(once, F.col("vec_id") == F.col("query"))
              .select("query", F.col("vector").alias("wanted")))
    probing = (wanted.withColumn("first", F.explode(F.array_distinct(visited("wanted"))))
               .withColumn("step", F.explode(F.array(*(F.lit(b * hashed.names).cast("long") for b in bands))))
               .select("query", "wanted", (F.col("first") + F.col("step")).alias("bucket")))
    merged = _search(index, probing, -(-largest_bucket // PART_ROWS), k + 1).persist()
    enough = merged.where(F.size("near") >= min(k + 1, total))
    short = wanted.join(enough, "query", "left_anti").withColumn("bucket", F.lit(0).cast("long")).persist()
    if not short.isEmpty():
        # The first table has every vector once.
        everything = index.where(F.col("bucket") % tables == 0).withColumn("bucket", F.lit(0).cast("long"))
        merged = enough.unionByName(_search(everything, short, -(-total // SCAN_ROWS), k + 1))
    own = (asked.join(once, "same").join(merged, "query")
           .select("vec_id", F.slice(F.filter("near", lambda c: c["vec_id"] != F.col("vec_id")), 1, k).alias("near")))
    return own.select(F.col("vec_id").alias("query_id"), F.posexplode("near").alias("at", "c")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "c.vec_id", (-F.col("c.loss")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
