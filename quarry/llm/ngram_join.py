"""Texts that share most of their word n-grams.

Each text's set of n-grams is reduced to MinHash bands; texts with an equal band meet in a
bucket, and every pair that meets is compared on its full n-gram sets. Copies with equal sets
are one class from the start and take part once. A pair is compared in the first bucket that it
shares, and large buckets are cut into pairs of blocks, so neither pairs nor large groups ever
have to be written out or held in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from quarry.llm.groups import connected_groups
from quarry.session import ensure_rdd_checkpoint_dir, read_table

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

#: Texts of one block of a large bucket.
BLOCK = 512


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _BACK)):
            steps = np.full(2 * n, base)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def ngram_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams.

    Words are runs of letters, digits and non-ASCII characters, in lower case. A text of fewer
    than ``n`` words has one n-gram of all its words; one without words counts as a single word.
    """
    text = text or ""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_WORD_BYTE[raw], prepend=False, append=False))
    if not len(edges):
        return np.frombuffer(hashlib.blake2b(text.encode(), digest_size=8).digest(), np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(raw) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * up[:len(raw)])])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = _mix(grams + words[k:len(words) - n + 1 + k])
    return np.unique(grams)


def choose_bands(similarity: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """(bands, rows): the most rows for which ``hashes`` suffice to find a pair of just this
    similarity with probability ``recall``. More similar pairs are missed less often."""
    best = None
    for rows in range(1, hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-similarity ** rows)))
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this recall")
    return best


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the set's MinHash signature."""
    factors = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(grams), 2048):
        part = grams[at:at + 2048]
        np.minimum(least, np.array([(part * f).min() for f in factors]), out=least)
    out = np.zeros(bands, np.uint64)
    for row in least.reshape(bands, rows).T:
        out = _mix(out + row)
    return out.view(np.int64)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    sizes = list(map(len, sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1  # what one set alone has is in no intersection
    place = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out, width = np.zeros((len(sets), len(sets))), max(1, (1 << 22) // len(sets))
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        marks = np.zeros((len(sets), width), np.float32)
        marks[owner[a:b], column[a:b] - start] = 1
        out += marks @ marks.T
    return out


def compare_cell(cell: pa.Table, n: int, similarity: float) -> pa.Table:
    """Links between the texts of one cell: per text with any, their number, counting copies, and
    the smallest text it is connected to within the cell."""
    _, first = np.unique(cell["rep"].to_numpy(), return_index=True)
    cell = cell.take(pa.array(first))
    rep, block, copies = (cell[c].to_numpy() for c in ("rep", "block", "copies"))
    bands = np.array(cell["bands"].to_pylist())
    k = cell["band"][0].as_py()
    pairs = np.triu(np.ones((len(rep), len(rep)), bool), 1)
    if cell["x"][0] != cell["y"][0]:
        pairs &= block[:, None] != block
    for earlier in bands[:, :k].T:
        pairs &= earlier[:, None] != earlier
    root = np.arange(len(rep))
    links = np.zeros(len(rep), np.int64)
    if pairs.any():
        sets = [ngram_set(t.as_py(), n) for t in cell["text"]]
        sizes = np.array(list(map(len, sets)))
        both = _shared(sets)
        near = pairs & (both >= similarity * (sizes[:, None] + sizes - both) - 1e-9)
        near |= near.T
        links = near @ copies
        while True:  # rows are in ascending order of rep, so the smallest index is the smallest text
            lower = np.where(near, root, len(rep)).min(axis=1, initial=len(rep))
            lower = np.minimum(root, lower)
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
    has = links > 0
    return pa.table({"a": rep[has], "b": rep[root[has]], "links": links[has].astype(np.int64)})


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def _judge(df: DataFrame, id_col: str, text_col: str, n: int, similarity: float, recall: float) -> DataFrame:
    """(id, label, n_links) per row; the label of a class is the key of one of its rows."""
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    bands, rows = choose_bands(similarity, recall)

    @F.arrow_udf(StructType().add("key", BinaryType()).add("bands", ArrayType(LongType())))
    def sketch(texts: pa.Array) -> pa.Array:
        keys, found = [], []
        for t in texts:
            grams = ngram_set(t.as_py(), n)
            keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            found.append(band_hashes(grams, bands, rows))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))], ["key", "bands"])

    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     _row_key(id_col, text_col).alias("row"))
    # The sketches are small against the texts; everything below but the last comparison works on them.
    known = docs.withColumn("s", sketch("text")).select("id", "row", "s.key", "s.bands").checkpoint()
    classes = known.groupBy("key").agg(F.min("row").alias("rep"), F.count("*").alias("copies")).persist()
    # A row that is repeated is one member of its buckets: counted twice, it would vanish from their fingerprint.
    singles = (known.join(classes.select("rep", "copies"), F.col("row") == F.col("rep")).select("rep", "copies", "bands")
               .dropDuplicates(["rep"]))
    members = singles.select("rep", F.posexplode("bands").alias("band", "hash"))
    buckets = (members.groupBy("band", "hash")
               .agg(F.count("*").alias("n"), F.min("rep").alias("low"), F.max("rep").alias("high"),
                    F.bit_xor(F.xxhash64("rep")).alias("all")).where("low < high"))
    # Of buckets with the same members only that of the first band is needed.
    first = buckets.groupBy("n", "low", "high", "all").agg(F.min("band").alias("band"))
    needed = buckets.join(first, ["n", "low", "high", "all", "band"]).select("band", "hash", "n")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = (members.join(needed, ["band", "hash"]).withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("rep", "band", "hash", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    met = met.persist()
    wanted = met.select("rep").distinct().join(singles, "rep")
    texts = docs.join(wanted, F.col("row") == F.col("rep")).select("rep", "copies", "bands", "text")
    cells = met.join(texts, "rep")
    found = (cells.groupBy("band", "hash", "x", "y")
             .applyInArrow(lambda cell: compare_cell(cell, n, similarity), "a long, b long, links long").checkpoint())
    labels = connected_groups(found)
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("others"))
    judged = (classes.join(links, "rep", "left").join(labels, F.col("rep") == F.col("node"), "left")
              .select("key", F.coalesce("label", "rep").alias("label"), "rep",
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return known.select("id", "key").join(judged, "key").select("id", "label", "n_links")


def join_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: float = 0.8,
                 recall: float = 0.9995) -> DataFrame:
    """(id, class_id, n_links) for every row of ``df``.

    ``n_links`` is the number of other rows whose n-gram sets have at least this Jaccard
    similarity; rows connected by links share the class, named by its smallest id. A pair at the
    threshold is found with probability ``recall``, closer ones more surely. Null texts count as
    empty, texts without words are linked only if equal, and repeated rows are copies of each other.
    """
    rows = _judge(df, id_col, text_col, n, similarity, recall).persist()
    named = rows.groupBy(F.col("label").alias("of")).agg(F.min("id").alias("class_id"))
    return rows.join(named, F.col("label") == F.col("of")).select(F.col("id").alias(id_col), "class_id", "n_links")


def drop_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: float = 0.8,
                 recall: float = 0.9995) -> DataFrame:
    """The rows of ``df`` with one row left of each class that :func:`join_similar` finds."""
    kept = _judge(df, id_col, text_col, n, similarity, recall).select(F.col("label").alias("_kept")).distinct()
    return (df.withColumn("_row", _row_key(id_col, text_col)).join(kept, F.col("_row") == F.col("_kept"), "left_semi")
            .dropDuplicates(["_row"]).drop("_row"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of similar documents for every document (five-word n-grams, similarity 0.8)."""
    return join_similar(read_table(spark, root, "documents"))
