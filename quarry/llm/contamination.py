"""Benchmark passages inside documents.

A document is read through windows as long as a benchmark item. A window can only resemble an
item if they share an n-gram, so windows are laid where the document has an n-gram of some item,
in line with it, and at every start between two such places that are close: where words were put in
or left out, the best window lies between them. Each window gets a SimHash fingerprint of its words; fingerprints are looked up
by blocks of bits, of which two within the radius must have one in common. What is found is
compared exactly, by n-grams weighted with their number of occurrences. All of this is built from
Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.expressions import once
from quarry.session import read_table

#: Fingerprints that differ in fewer bits than there are blocks agree in a whole block.
BLOCK_BITS = 4
RADIUS = 64 // BLOCK_BITS - 1

#: N-grams of benchmark items (20 bytes each) up to which they are sent to every executor.
BROADCAST_ROWS = 2_000_000


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words: runs of letters, digits and non-ASCII characters, in lower case."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9[^\\x00-\\x7f]]+"), F.lit(0)),
                       lambda w: F.xxhash64(w))


def ngrams(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words; none if there are fewer words."""
    return once(words, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (n - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(h, i + k) for k in range(1, n)))))


def fingerprint(words: Column) -> Column:
    """SimHash: each bit is set if it is set in more than half of the words' hashes."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.call_function(
            "shiftrightunsigned", w, b).bitwiseAND(F.lit(1).cast("long")))
        return F.when(ones * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda a, b: a.bitwiseOR(b))


def _block(bits: Column, k: Column) -> Column:
    moved = F.call_function("shiftrightunsigned", bits, k * BLOCK_BITS)
    return moved.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long"))


def _counted(grams: Column) -> Column:
    """N-grams told apart by how often they occurred before, so that sets of them count repeats."""
    return once(grams, lambda all_grams: F.transform(all_grams, lambda g, i: F.xxhash64(
        g, F.size(F.filter(F.slice(all_grams, F.lit(1), i), lambda x: x == g)))))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", n: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, n_words, similarity, row) per window that holds a benchmark item.

    ``start`` counts words from 0; ``row`` is the key that :func:`row_key` gives the document's
    row. Items and documents of fewer than ``n`` words, null and empty texts match nothing.
    Repeated documents or items are reported once.
    """
    known = (items.select(F.col(item_id).alias("item_id"), word_hashes(F.col(item_text)).alias("item_words"))
             .where(F.size("item_words") >= n).distinct()
             .select("item_id", "item_words", ngrams(F.col("item_words"), n).alias("item_grams"),
                     F.size("item_words").alias("n_words")).persist())
    probes = known.select(F.posexplode("item_grams").alias("at", "gram"), "n_words").distinct().persist()
    if probes.count() <= BROADCAST_ROWS:
        probes = F.broadcast(probes)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        row_key(id_col, text_col).alias("row"))
    places = texts.select("row", F.posexplode(ngrams(word_hashes(F.col("text")), n)).alias("pos", "gram"))
    windows = places.join(probes, "gram").select(
        "row", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "n_words").distinct()
    # A window that is similar enough has no more words put in or left out than this.
    before = F.lag("start").over(Window.partitionBy("row", "n_words").orderBy("start"))
    close = F.col("start") - before <= F.col("n_words") * (1 - similarity)
    windows = windows.withColumn("first", F.when(close, before + 1).otherwise(F.col("start"))).select(
        "row", F.explode(F.sequence("first", "start")).alias("start"), "n_words")
    read = (texts.join(windows.withColumnRenamed("row", "of"), F.col("row") == F.col("of"))
            .select("doc_id", "row", "start", "n_words", F.slice(
                word_hashes(F.col("text")), F.col("start") + 1, F.col("n_words")).alias("words"))
            .distinct())
    blocks = F.explode(F.sequence(F.lit(0), F.lit(RADIUS))).alias("block")
    marked = (read.select("*", fingerprint(F.col("words")).alias("print")).select("*", blocks)
              .withColumn("bits", _block(F.col("print"), F.col("block"))))
    targets = (known.select("*", fingerprint(F.col("item_words")).alias("item_print")).select("*", blocks)
               .withColumn("bits", _block(F.col("item_print"), F.col("block"))).drop("item_words"))
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    first = F.array_min(F.filter(F.sequence(F.lit(0), F.lit(RADIUS)), lambda k: _block(differ, k) == 0))
    near = (marked.join(targets, ["n_words", "block", "bits"])
            .where((first == F.col("block")) & (F.bit_count(differ) <= RADIUS))
            .withColumn("grams", ngrams(F.col("words"), n)))
    common = F.size(F.array_intersect(_counted(F.col("grams")), _counted(F.col("item_grams"))))
    share = once(common, lambda c: c / (F.size("grams") + F.size("item_grams") - c))
    return near.withColumn("similarity", share).where(F.col("similarity") >= similarity).select(
        "doc_id", "item_id", "start", "n_words", "similarity", "row")


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents (doc_id, text and any other columns) that hold no passage of ``items``."""
    found = find_passages(docs, items).select(F.col("row").alias("_found")).distinct()
    return docs.join(found, row_key("doc_id", "text") == F.col("_found"), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity; clean documents have no row."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("row")
