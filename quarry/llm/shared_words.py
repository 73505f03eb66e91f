"""Byte-level BPE for a whole corpus that encodes every distinct word once.

Texts are split into words, and each block of texts numbers its own distinct words. These go to
the task that holds their hash bucket, which encodes each word once however many blocks share it,
and the ids return to the blocks, where texts are put together again by position. So the shuffle
carries a frequent word once per block instead of once per occurrence. Decoding looks every id
up in the table of token bytes.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import word_splitter
from quarry.session import read_table

#: A block ends with the text that brings it to this many characters.
BLOCK_CHARACTERS = 32_000_000
#: Hash buckets of words; a task remembers the words of one bucket at a time.
BUCKETS = 4096

# Ends the ids of one word among those of many, and a word among others: UTF-8 has no such byte.
_END, _END_BYTE = np.uint32(0xFFFFFFFF), b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, first all their low bytes and last the high ones, which are mostly equal."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view("u1").reshape(-1, 4).T), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    return np.frombuffer(zstandard.decompress(packed), "u1").reshape(4, -1).T.copy().view("<u4").ravel()


def concatenate(table: pa.Array, picks: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Entries of the large binary ``table`` at ``picks``, joined up to each of ``ends``: one value per end."""
    if not len(picks):
        return pa.array([b""] * len(ends), pa.binary())
    taken = table.take(pa.array(picks))
    borders = np.frombuffer(taken.buffers()[1], "<i8")[np.concatenate([[0], ends]).astype(int)]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends), [None, pa.py_buffer(borders.tobytes()), taken.buffers()[2]]).cast(pa.binary())


def encode_corpus(df: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                  decoded: bool = False, block_characters: int = BLOCK_CHARACTERS, buckets: int = BUCKETS) -> DataFrame:
    """(``id_col``, ids) for every row: its token ids as little-endian unsigned 32-bit integers.

    With ``decoded``, a column of that name has the bytes that ``decode_ids`` gives for the ids, made
    in the same step.

    Null and empty texts have no ids; repeated rows and null row ids stay as they are. ``df`` must
    give the same rows in the same order if a lost part is read again, as stored tables do.
    """
    context = df.sparkSession.sparkContext
    ranks, splitter = context.broadcast(read_ranks(ranks_file)), context.broadcast(word_splitter())
    tokens = context.broadcast(token_bytes(ranks_file))
    names = ["block", "id", "bucket", "codes", "words"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as the numbers of its words, and after each block its words by bucket."""
        words_of, block, size = splitter.value, TaskContext.get().partitionId() << 32, 0
        numbers: dict[str, int] = defaultdict(count().__next__)
        for batch in batches:
            codes = []
            for value in batch.column(1):
                text = value.as_py() or ""
                words = words_of(text)
                codes.append(pack(np.fromiter(map(numbers.__getitem__, words), "<u4", len(words))))
                size += len(text)
            empty = [None] * len(codes)
            yield rows_of(block, batch.column(0), empty, codes, empty)
            if size >= block_characters:
                yield words_by_bucket(block, numbers, batch.column(0).type)
                block, size, numbers = block + 1, 0, defaultdict(count().__next__)
        if numbers:
            yield words_by_bucket(block, numbers, batch.column(0).type)

    def words_by_bucket(block: int, numbers: dict[str, int], id_type: pa.DataType) -> pa.RecordBatch:
        words = np.array([w.encode() for w in numbers], object)
        place = np.fromiter((crc32(w) % buckets for w in words), "<i4", len(words))
        order = np.argsort(place, kind="stable").astype("<u4")
        used, starts = np.unique(place[order], return_index=True)
        runs = np.split(order, starts[1:])
        return rows_of(block, pa.nulls(len(used), id_type), used, list(map(pack, runs)),
                       [zstandard.compress(_END_BYTE.join(words[run]), 1) for run in runs])

    def rows_of(block: int, ids: pa.Array, bucket: Sequence, codes: list[bytes], words: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block] * len(codes), pa.int64()), ids, pa.array(bucket, pa.int32()),
                                           pa.array(codes, pa.binary()), pa.array(words, pa.binary())], names)

    def words_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch.column(2).is_valid()).select(["block", "bucket", "codes", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of each word; all rows of a bucket come one after another."""
        import tiktoken

        # The pattern takes a word as it comes, as texts were split before.
        encoder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks.value, special_tokens={})
        bucket, known = None, {}
        for batch in batches:
            ids = []
            for of, words in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                if of != bucket:
                    bucket, known = of, {}
                words = zstandard.decompress(words).split(_END_BYTE)
                for word in words:
                    if word not in known:
                        known[word] = np.array([*encoder.encode_ordinary(word.decode()), _END], "<u4").tobytes()
                ids.append(pack(np.frombuffer(b"".join([known[word] for word in words]), "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(ids, pa.binary())],
                                             ["block", "codes", "ids"])

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Ids of a block's texts from those of its words."""
        texts = texts.filter(texts["bucket"].is_null())
        codes = list(map(unpack, texts["codes"].to_pylist()))
        order = np.argsort(np.concatenate([np.zeros(0, "<u4"), *map(unpack, words["codes"].to_pylist())]))
        ids = np.concatenate([np.zeros(0, "<u4"), *map(unpack, words["ids"].to_pylist())])
        borders = 4 * np.append(0, np.flatnonzero(ids == _END) - np.arange(len(order)))
        table = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(order), [None, *map(pa.py_buffer, (borders.astype("<i8"), ids[ids != _END]))])
        ends = np.cumsum(list(map(len, codes)))
        coded = concatenate(table.take(pa.array(order)), np.concatenate(codes), ends)
        return pa.table({"id": texts["id"], "ids": coded} | ({"decoded": decode_array(coded, tokens.value)} if decoded else {}))

    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Both readers take all columns, so that Spark splits the texts once and reuses the exchange.
    parts = rows.mapInArrow(split, f"block long, id {id_type}, bucket int, codes binary, words binary"
                            ).repartition("block")
    words = (parts.mapInArrow(words_only, "block long, bucket int, codes binary, words binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(encode, "block long, codes binary, ids binary"))
    return (parts.groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(assemble, f"id {id_type}, ids binary" + ", decoded binary" * decoded).withColumnRenamed("id", id_col))


def token_bytes(ranks_file: str) -> pa.Array:
    """The bytes of every token by its id, and at the end no bytes for unknown ids."""
    tokens = {i: token for token, i in read_ranks(ranks_file).items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary())


def decode_array(ids: pa.Array, table: pa.Array) -> pa.Array:
    """Look the ids of each text up in the table of token bytes."""
    picks = np.frombuffer(b"".join(x or b"" for x in ids.to_pylist()), "<u4")
    ends = np.cumsum(pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False)) // 4
    return concatenate(table, np.minimum(picks, len(table) - 1), ends)


def decode_ids(spark: SparkSession, ids: Column, ranks_file: str) -> Column:
    """Bytes of a text from ``ids`` in the form of ``encode_corpus``; null ids give none, unknown ones add nothing."""
    table = spark.sparkContext.broadcast(token_bytes(ranks_file))

    @F.arrow_udf("binary")
    def texts(column: pa.Array) -> pa.Array:
        return decode_array(column, table.value)

    return texts(ids)


def default_ranks_file() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_shared_word_digests(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    coded = encode_corpus(read_table(spark, root, "documents"), ranks_file or default_ranks_file(), decoded=True)
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
