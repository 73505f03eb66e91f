"""Find phrases whose words stand together far more often than chance would have it.

Most phrases of a text are rare, and only the frequent ones matter. A first pass over the texts
therefore counts hashed phrases in a table of fixed size, which can count too much but never too
little. The second pass puts the phrases that may be frequent by that table into a double-array
trie for each portion of the texts. Each task adds up the counts of its tries' nodes, and Spark those
of all tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_rdd_checkpoint_dir, read_table

#: Characters of the texts whose phrases are put into a trie together.
TEXT_CHARACTERS = 8_000_000
#: Characters of the texts that one task takes at most, where there are more tasks than cores.
TASK_CHARACTERS = 1_000_000_000
#: Different first words of the phrases in one trie.
TRIE_PHRASES = 1_000_000
#: Different phrases whose counts a task adds up before it passes them on.
HELD_PHRASES = 1_000_000
#: Binary logarithms of the fewest and most places of a table of hashed phrases, and of those sent together.
FEWEST_BITS, MOST_BITS, PART_BITS = 16, 26, 16
#: Nodes with more children look for their place in the trie one by one.
FEW_CHILDREN = 8
#: Places that such a node tries together, and those left when it looks at each of them.
WINDOW, FEW_PLACES = 32_768, 256

# Upper case to lower case, and every mark that ends a piece of text to a full stop.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else ord(".") if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_BORDER = b"."


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in order, with a full stop between its pieces."""
    return (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split()


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Groups and texts in portions that end with the text that brings them to ``TEXT_CHARACTERS``."""
    groups, texts, size = [], [], 0
    for batch in batches:
        for group, text in zip(*batch.columns):
            groups.append(group.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= TEXT_CHARACTERS:
                yield groups, texts
                groups, texts, size = [], [], 0
    if texts:
        yield groups, texts


class DoubleArrayTrie:
    """Paths of equal length: ``base[s] + w`` is the child of node ``s`` by symbol ``w`` if its parent is ``s``.

    ``paths`` has one row per path and one column per symbol; ``ends`` are the paths' last nodes.
    """

    def __init__(self, paths: np.ndarray, symbols: int):
        self._symbols = symbols
        self.base, self.parent = np.zeros(4 * symbols + 4096, np.int64), np.full(4 * symbols + 4096, -1, np.int64)
        self.parent[0] = -2  # the root, which is no child of any node
        self._free = self.parent == -1
        self.ends = np.zeros(len(paths), np.int64)
        for column in paths.T:
            self.ends = self.grow(self.ends, column)

    def grow(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give nodes without children all of theirs, one for each different symbol, and return the child of each."""
        edges = np.unique(nodes * self._symbols + symbols)
        parents, starts, sizes = np.unique(edges // self._symbols, return_index=True, return_counts=True)
        edges %= self._symbols
        at, largest = 1, 0
        for k in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > FEW_CHILDREN)]:
            if 2 * sizes[k] <= largest or not largest:  # half as many children may fit where more did not
                at, largest = 1, sizes[k]
            at = self._settle(parents[k], edges[starts[k]:starts[k] + sizes[k]], at)
        few = (sizes > 1) & (sizes <= FEW_CHILDREN)
        self._settle_few(parents[few], sizes[few], edges[np.repeat(few, sizes)])
        only = sizes == 1
        self._settle_single(parents[only], edges[starts[only]])
        return self.base[nodes] + symbols

    def _reserve(self, slots: int) -> None:
        if (more := slots - len(self.base)) > 0:
            more += len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.parent = np.append(self.parent, np.full(more, -1))
            self._free = np.append(self._free, np.ones(more, bool))

    def _take(self, slots: np.ndarray, nodes: np.ndarray | int) -> None:
        self.parent[slots] = nodes
        self._free[slots] = False

    def _settle(self, node: int, children: np.ndarray, at: int) -> int:
        """Put the children of one node into free slots that lie as far apart as their symbols, and return where they were found.

        From ``at`` on, a window of places is tried with one child after another until few places are left.
        """
        while True:
            self._reserve(at + WINDOW + self._symbols)
            places, tried = np.ones(WINDOW, bool), 0
            while tried < len(children) and (tried % 16 or np.count_nonzero(places) > FEW_PLACES):
                places &= self._free[at + children[tried]:at + children[tried] + WINDOW]
                tried += 1
            bases = at + np.flatnonzero(places)
            for start in range(tried, len(children), 256):
                bases = bases[self._free[bases[:, None] + children[start:start + 256]].all(axis=1)]
            if len(bases):
                self.base[node] = bases[0]
                self._take(bases[0] + children, node)
                return at
            at += WINDOW

    def _settle_few(self, nodes: np.ndarray, sizes: np.ndarray, symbols: np.ndarray) -> None:
        """Nodes with few children draw places together until each has one where all its children's slots are free."""
        draw = np.random.default_rng(len(nodes))
        while len(nodes):
            self._reserve(np.count_nonzero(self.parent != -1) + 4 * len(symbols) + 2 * self._symbols)
            bases = draw.integers(1, len(self.base) - self._symbols, len(nodes))
            slots, owners = np.repeat(bases, sizes) + symbols, np.repeat(nodes, sizes)
            free = self.parent[slots] == -1
            self.parent[slots[free]] = owners[free]
            won = free & (self.parent[slots] == owners)
            settled = np.logical_and.reduceat(won, np.cumsum(sizes) - sizes)
            self.base[nodes[settled]] = bases[settled]
            left = np.repeat(~settled, sizes)
            self.parent[slots[left & won]] = -1
            self._free[slots[~left]] = False
            nodes, sizes, symbols = nodes[~settled], sizes[~settled], symbols[left]

    def _settle_single(self, nodes: np.ndarray, symbols: np.ndarray) -> None:
        """Nodes with one child take whatever slots are free, as any symbol fits any slot from ``symbols`` on."""
        self._reserve(np.count_nonzero(self.parent != -1) + len(nodes) + 2 * self._symbols)
        slots = (self._symbols + np.flatnonzero(self.parent[self._symbols:] == -1))[:len(nodes)]
        self.base[nodes] = slots - symbols
        self._take(slots, nodes)
        self._reserve(int(slots.max(initial=0)) + 2 * self._symbols)

    def advance(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The child of each node by each symbol, or -1; symbols below 0 lead nowhere."""
        children = self.base[nodes] + np.maximum(symbols, 0)
        return np.where((symbols >= 0) & (self.parent[children] == nodes), children, -1)


class _Words:
    """The words of some texts as numbers in one row, 0 between pieces, with their groups and hashes."""

    def __init__(self, groups: list[str], texts: list[str | None], longest: int):
        numbers = defaultdict(count(1).__next__, {_BORDER: 0})
        of_group: dict = defaultdict(count().__next__)
        codes, lengths = [], []
        for text in texts:
            words = words_of(text)
            codes += np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), np.zeros(longest + 1, np.int32)
            lengths.append(len(words) + longest + 1)
        self.words = np.concatenate(codes)
        self.group = np.repeat(np.array([of_group[g] for g in groups], np.int32), lengths)
        self.names, self.groups = list(numbers), list(of_group)

    def phrases(self, longest: int, bits: int, often: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where the phrases of one word, of two and so on begin, and their places in a table of hashed phrases.

        With ``often``, a table of bits per length, only those that have their bit set, as have all phrases in them.
        """
        hashes, of_group = (pd.util.hash_array(np.array(x, object), categorize=False) for x in (self.names, self.groups))
        at, inner = np.flatnonzero(self.words), np.ones(len(self.words) + 1, bool)
        mixed = hashes[self.words[at]] + of_group[self.group[at]] * np.uint64(0xD6E8FEB86659FD93)
        for length in range(1, longest + 1):
            places = (((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.uint32)
            if often is not None:
                kept = (often[length - 1][places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool) & inner[at + 1]
                at, mixed, places = at[kept], mixed[kept], places[kept]
                inner = np.zeros(len(self.words) + 1, bool)
                inner[at] = True
            yield at, places
            following = self.words[at + length]
            goes_on = following != 0
            at, mixed = at[goes_on], mixed[goes_on] * np.uint64(0xBF58476D1CE4E5B9) + hashes[following[goes_on]]


def _packed(counts: np.ndarray) -> bytes:
    # Small counts in random order hold no repeats but runs of zeros.
    packing = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packing.compress(counts) + packing.flush()


def _often_hashed(texts: DataFrame, min_count: int, longest: int, bits: int) -> np.ndarray:
    """A table of bits per phrase length: set where phrases of that hash occur ``min_count`` times, all together."""
    kind, size = np.min_scalar_type(min_count), 1 << PART_BITS

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((longest, 1 << bits), kind)
        for portion in _portions(batches):
            for counts, (_, places) in zip(seen, _Words(*portion, longest).phrases(longest, bits)):
                places, n = np.unique(places, return_counts=True)
                counts[places] = np.minimum(counts[places] + n, min_count)
        for part, counts in enumerate(seen.reshape(-1, size)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([_packed(counts)])], ["part", "counts"])

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(zlib.decompress(counts.as_py()), kind)
            part = batch["part"][:1]
        yield pa.RecordBatch.from_arrays([part, pa.array([np.packbits(total >= min_count).tobytes()])], ["part", "often"])

    found = texts.mapInArrow(tally, "part long, counts binary").groupBy("part").applyInArrow(often, "part long, often binary").toArrow()
    table = np.zeros((longest << bits - PART_BITS, size // 8), np.uint8)
    for part, flags in zip(found["part"].to_pylist(), found["often"].to_pylist()):
        table[part] = np.frombuffer(flags, np.uint8)
    return table.reshape(longest, -1)


def _counted(texts: _Words, found: list[np.ndarray], trie_phrases: int) -> Iterator[pa.RecordBatch]:
    """(grp, phrase, length, n) for the phrases that begin at the ``found`` places, and with a null phrase for all words."""
    names, groups = pa.array(texts.names, pa.binary()).cast(pa.string()), pa.array(texts.groups, pa.string())

    def rows(group, phrase, length: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([group, phrase, pa.array(np.full(len(n), length, np.int32)), pa.array(n)],
                                          ["grp", "phrase", "length", "n"])

    yield rows(groups, pa.nulls(len(groups), pa.string()), 0, np.bincount(texts.group[texts.words != 0], minlength=len(groups)))
    used = np.unique(texts.words[found[0]])  # a trie is the smaller, the fewer different symbols it has
    words, names = np.searchsorted(used, texts.words), names.take(pa.array(used))
    tries = -(-len(names) // trie_phrases)
    for k in range(tries):
        trie = DoubleArrayTrie(np.zeros((0, 0), np.int64), len(names) + len(groups))
        nodes = np.zeros(len(words), np.int64)
        for length, at in enumerate(found, 1):
            at = at[words[at] % tries == k]
            if length == 1:
                nodes[at] = trie.grow(nodes[at], len(names) + texts.group[at])
            nodes[at] = trie.grow(nodes[at], words[at + length - 1])
            _, first, n = np.unique(nodes[at], return_index=True, return_counts=True)
            first = at[first]
            phrase = pc.binary_join_element_wise(*[names.take(pa.array(words[first + j])) for j in range(length)], " ")
            yield rows(groups.take(pa.array(texts.group[first])), phrase, length, n)


def _added_up(counted: Iterator[pa.RecordBatch], held_phrases: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``_counted`` with one row for each phrase, as long as there are no more than ``held_phrases``."""
    held, new, n_held, n_new = [], [], 0, 0

    def total() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held + new).group_by(["grp", "phrase", "length"], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns({"n_sum": "n"}).select(["grp", "phrase", "length", "n"]).to_batches(65_536)

    for batch in counted:
        new.append(batch)
        n_new += batch.num_rows
        if n_new > max(n_held, held_phrases // 4):
            held, new = total(), []
            n_held, n_new = sum(b.num_rows for b in held), 0
            if n_held > held_phrases:
                yield from held
                held, n_held = [], 0
    if held or new:
        yield from total()


def frequent_phrases(df: DataFrame, min_count: int, longest: int = 5, group_col: str = "lang", text_col: str = "text",
                     trie_phrases: int = TRIE_PHRASES, held_phrases: int = HELD_PHRASES) -> DataFrame:
    """(grp, phrase, length, n) of all phrases with at least ``min_count`` occurrences in a group's texts.

    ``grp`` is ``group_col``, null as ``und``. Letters A to Z count as lower case; phrases do not
    reach over the marks ``.,;:!?`` and line ends. Length 0 with a null phrase stands for all words.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    texts = df.select(F.coalesce(group_col, F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Every task passes on a count of each frequent phrase, so no more tasks than keep the cores busy. Longer ones need no more memory.
    texts = texts.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-characters // TASK_CHARACTERS)))
    # A place of the table gets a quarter of min_count words on average, if a word takes six characters.
    places = characters * 4 // (6 * min_count)
    bits = min(max(places.bit_length(), FEWEST_BITS), MOST_BITS)
    often = df.sparkSession.sparkContext.broadcast(_often_hashed(texts, min_count, longest, bits))

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portions = (_Words(*portion, longest) for portion in _portions(batches))
        yield from _added_up((rows for words in portions for rows in _counted(
            words, [at for at, _ in words.phrases(longest, bits, often.value)], trie_phrases)), held_phrases)

    return (texts.mapInArrow(count_phrases, "grp string, phrase string, length int, n long")
            .groupBy("grp", "phrase", "length").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | F.isnull("phrase")).checkpoint())


def collocations(phrases: DataFrame, share_percent: int = 100) -> DataFrame:
    """Scores of the phrases of two words and more among ``frequent_phrases``.

    A phrase is as strong as its weakest cut: 1000 times its count ``a`` over the count that its
    two parts, ``l`` and ``r``, would give by chance among ``n`` words. Phrases that stand inside a
    longer one in at least ``share_percent`` of their occurrences are left out.
    """
    totals = phrases.where("length = 0").select("grp", F.col("n").alias("total"))
    counts = phrases.where("length > 0").select("grp", "phrase", "n")
    longer = phrases.where("length > 1").select("grp", "length", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(start, size):
        return F.array_join(F.slice("w", start, size), " ")

    inner = F.size("w") - 1
    around = (longer.where("length > 2").select("grp", F.explode(F.array(part(1, inner), part(2, inner))).alias("phrase"), "a")
              .groupBy("grp", "phrase").agg(F.max("a").alias("around")))
    kept = (longer.join(around, ["grp", "phrase"], "left")
            .where(F.isnull("around") | (F.col("around") * 100 < F.col("a") * share_percent)))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), inner))).select(
        "grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w")).alias("rest"))
    scored = (cuts.join(counts.select("grp", F.col("phrase").alias("first"), F.col("n").alias("l")), ["grp", "first"])
              .join(counts.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"])
              .join(totals, "grp")
              .withColumn("score", F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * total) DIV (CAST(l AS DECIMAL(38, 0)) * r)")))
    weakest = scored.groupBy("grp", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    return weakest.select("grp", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def document_phrases(spark: SparkSession, root: str, min_count: int = 100, first: int = 2000) -> DataFrame:
    """The strongest phrases of two to five words in each language of ``documents``."""
    scored = collocations(frequent_phrases(read_table(spark, root, "documents"), min_count))
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first)
            .select(F.col("grp").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score"))
