"""The prefixes that conversations share, as a trie whose nodes say how much sharing them would save.

Every prefix of a conversation has a 128-bit key. Each task keeps the conversations it reads in a
z-fast trie: chains of turns without a branch are one node, found under the key at the depth in
its range that the most powers of two divide. A binary search over such depths leads to the node
where a new conversation leaves the trie. Afterwards the chains are expanded to one row per prefix,
and the rows of all tasks are added up by key. So a prefix that a third of all conversations share
costs the shuffle one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_rdd_checkpoint_dir, read_table

#: Turns of one conversation that are handled at once; longer ones continue in another row.
SEGMENT = 4096
#: Turns after which a task hands on what its trie holds and starts a new one.
TRIE_TURNS = 2_000_000


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Chain:
    """A node of the compacted trie: turns ``low`` + 1 to ``high`` of one of the paths through it."""

    __slots__ = ("low", "high", "path", "above", "members", "first")

    def __init__(self, low: int, high: int, path: list, above: Chain | None, members: int, first: int | None):
        self.low, self.high, self.path, self.above, self.members, self.first = low, high, path, above, members, first


class ZFastTrie:
    """Paths are lists of (key, ...), where a key stands for the whole path up to it."""

    def __init__(self) -> None:
        self._by_handle: dict[bytes, Chain] = {}
        self._by_top: dict[bytes, Chain] = {}
        self.turns = 0

    def _store(self, chain: Chain) -> None:
        self._by_handle[chain.path[fattest(chain.low, chain.high) - 1][0]] = chain
        self._by_top[chain.path[chain.low][0]] = chain

    def _last_whole(self, path: list) -> Chain | None:
        """The deepest chain that the path contains to its end, by binary search over handles."""
        found, low, high = None, 0, len(path)
        while low < high:
            depth = fattest(low, high)
            chain = self._by_handle.get(path[depth - 1][0])
            if chain and chain.high <= len(path) and chain.path[chain.high - 1][0] == path[chain.high - 1][0]:
                found, low = chain, chain.high
            else:
                high = depth - 1
        return found

    def insert(self, path: list, member: int) -> None:
        self.turns += len(path)
        above = self._last_whole(path)
        low = above.high if above else 0
        if low == len(path):
            above.members += 1
            above.first = member if above.first is None else min(above.first, member)
            return
        if left := self._by_top.get(path[low][0]):
            same, differs = low + 1, min(left.high, len(path)) + 1
            while differs - same > 1:
                middle = (same + differs) // 2
                if left.path[middle - 1][0] == path[middle - 1][0]:
                    same = middle
                else:
                    differs = middle
            above = Chain(low, same, left.path, left.above, 0, None)
            del self._by_handle[left.path[fattest(left.low, left.high) - 1][0]]
            left.low, left.above = same, above
            self._store(left)
            self._store(above)
            low = same
        if low == len(path):
            above.members, above.first = 1, member
        else:
            self._store(Chain(low, len(path), path, above, 1, member))

    def expand(self) -> Iterator[tuple[Chain, int]]:
        """Every chain with each of its depths, once members and their smallest id are added up."""
        chains = sorted(self._by_top.values(), key=lambda c: -c.high)
        for chain in chains:
            if above := chain.above:
                above.members += chain.members
                above.first = chain.first if above.first is None else min(above.first, chain.first)
        for chain in chains:
            for depth in range(chain.low, chain.high):
                yield chain, depth


_NODES = "key binary, above binary, depth long, conv_id long, n_convs long, words long"


def _shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_NODES`` from conversations with their start depth, the key there and their steps."""
    def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        found = []
        for chain, k in trie.expand():
            key, words, depth, above = chain.path[k]
            found.append((key, above if k == 0 else chain.path[k - 1][0], depth, chain.first, chain.members, words))
            if len(found) == 100_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 4]
        columns = zip(*found) if found else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["key", "above", "depth", "conv_id", "n_convs", "words"])

    trie = ZFastTrie()
    for batch in batches:
        for conv_id, start, steps in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert([(s["key"], s["words"], s["depth"], start) for s in steps], conv_id)
            if trie.turns >= TRIE_TURNS:
                yield from rows(trie)
                trie = ZFastTrie()
    yield from rows(trie)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per key of the comma-joined texts, which come in order."""
    last, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))],
                                         ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _running(df: DataFrame, columns: dict[str, str], combine: str, order: Column, parts: Column) -> DataFrame:
    """Running totals of ``columns`` (new name: expression) over each conversation's depths.

    They are taken within segments first and then over segments, so no task gets a whole long one.
    """
    within = Window.partitionBy("conv_id", "segment").orderBy(order)
    inner = df.withColumns({new: F.expr(f"{combine}({old})").over(within) for new, old in columns.items()})
    whole = df.groupBy("conv_id", "segment").agg(*[F.expr(f"{combine}({old})").alias(f"_{new}") for new, old in columns.items()])
    before = Window.partitionBy("conv_id").orderBy(parts).rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("conv_id", "segment", *[F.coalesce(F.expr(f"{combine}(_{new})").over(before), F.lit(0)).alias(f"_{new}")
                                                   for new in columns])
    joined = inner.join(carried, ["conv_id", "segment"])
    join = (lambda a, b: a.bitwiseXOR(b)) if combine == "bit_xor" else (lambda a, b: a + b)
    return joined.withColumns({new: join(F.col(new), F.col(f"_{new}")) for new in columns}).drop(*[f"_{new}" for new in columns])


def numbered_turns(df: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words): turns numbered from 1 in each conversation, with a digest of role and text.

    Null turns come first, equal ones in order of role and text; null roles and texts are empty.
    """
    turns = df.select("conv_id", F.coalesce(F.shiftright("turn", 12), F.lit(-1 << 62)).alias("segment"), "turn",
                      F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id", "segment").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.select("conv_id", "segment", F.row_number().over(order).alias("at"), F.xxhash64("role", "text").alias("a"),
                          F.xxhash64(F.lit(1), "text", "role").alias("b"),
                          F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "segment").count().select(
        "conv_id", "segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return placed.join(sizes, ["conv_id", "segment"]).select("conv_id", (F.col("at") + F.col("before")).alias("depth"), "a", "b", "words")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, from the empty one at depth 0.

    ``turns`` is as from ``numbered_turns``; ``conversations`` lists all conv_id, also those without
    turns. Per prefix: its smallest conv_id, depth, that of its parent, the conversations that start
    with it, its children, the leaves below it, the words saved below it if every prefix were kept
    once, and a digest of the conversations that end with it. No conversations give no rows.
    """
    spark = turns.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    steps = turns.select("conv_id", "depth", F.expr(f"(depth - 1) div {SEGMENT}").alias("segment"), "words",
                         F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"))
    keyed = _running(steps, {"x": "a", "y": "b"}, "bit_xor", F.col("depth"), F.col("segment"))
    key = F.unhex(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in ("x", "y")]))
    start = F.unhex(F.concat(*[F.lpad(F.hex(F.col(c).bitwiseXOR(F.col(o))), 16, "0") for c, o in (("x", "a"), ("y", "b"))]))
    steps = keyed.select("conv_id", "segment", "depth", key.alias("key"), start.alias("above"), "words").checkpoint()

    paths = steps.groupBy("conv_id", "segment").agg(
        F.min_by("above", "depth").alias("above"), F.array_sort(F.collect_list(F.struct("depth", "key", "words"))).alias("steps"))
    nodes = (paths.select("conv_id", "above", "steps").mapInArrow(_shared_prefixes, _NODES).groupBy("key")
             .agg(F.min("above").alias("above"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                  F.sum("n_convs").alias("n_convs"), F.max("words").alias("words")))
    children = nodes.groupBy(F.col("above").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, ["n_children"]).checkpoint()

    # Each prefix counts on the path of its smallest conversation, and there for all prefixes above it.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaf"))
    worth = steps.select("conv_id", "segment", "depth", "key").join(own, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    below = (_running(worth, {"saved_tokens": "saved", "n_leaves": "leaf"}, "sum", F.desc("depth"), F.desc("segment"))
             .groupBy("key").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves")))

    root = bytes(16)
    last = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = (conversations.select("conv_id").distinct().join(last, "conv_id", "left")
            .groupBy(F.coalesce("key", F.lit(root)).alias("key"), F.shiftright("conv_id", 12).alias("part"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    digests = (ends.repartition("key").sortWithinPartitions("key", "part").select("key", "ids")
               .mapInArrow(_digests, "key binary, ends_sha256 string"))

    every = conversations.agg(F.min("conv_id").alias("conv_id"), F.countDistinct("conv_id").alias("n_convs"))
    total = own.agg(F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
                    F.count_if(F.col("depth") == 1).alias("n_children"))
    first, values = every.first(), total.first()
    top = (every.where("n_convs > 0").select(
        F.lit(root).alias("key"), F.lit(None).cast("long").alias("parent_conv_id"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
        *[F.lit(values[c]).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    rest = (nodes.join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(first.conv_id)))
            .join(below, "key"))
    return (rest.select(top.columns).union(top).join(digests, "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of ``conversations`` once each starts with turns of an earlier one.

    A conversation takes up to three first turns, a number that follows from its id, from the one
    whose id is the next lower multiple of 20, as if both had grown from one prompt.
    """
    turns = numbered_turns(read_table(spark, root, "conversations"))
    sizes = turns.groupBy("conv_id").count()
    shares = F.crc32(F.col("conv_id").cast("string")) % 4
    starts = sizes.select("conv_id", shares.alias("shared"), (F.col("conv_id") - F.col("conv_id") % 20).alias("source"))
    sources = sizes.select(F.col("conv_id").alias("source"), F.col("count").alias("available"))
    plan = starts.join(sources, "source", "left").withColumn("taken", F.least("shared", F.coalesce("available", F.lit(0))))
    content = ["a", "b", "words"]
    own = (turns.join(plan, "conv_id").where("depth > shared")
           .select("conv_id", (F.col("depth") - F.col("shared") + F.col("taken")).alias("depth"), *content))
    borrowed = (turns.where("depth <= 3").withColumnRenamed("conv_id", "source").join(plan, "source").where("depth <= shared")
                .select("conv_id", "depth", *content))
    return prefix_trie(own.union(borrowed), sizes)
