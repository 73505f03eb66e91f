"""Token ids of whole corpora in Arrow files that training jobs can map into memory.

Documents follow one another in ascending id order as one stream of tokens, cut into sequences
of equal length. A file holds the sequences of one range of ids as fixed-size lists, with a
mask that is false where the last sequence is padded. As every sequence has the same length,
any token is found by its position alone, without reading what lies before it. The index, a
Parquet table beside the files, says where each document lies.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import default_tokenizer_file
from quarry.llm.pieces import PieceEncoder, read_definition, special_tokens
from quarry.llm.words import WordSplitter, word_splitter
from quarry.session import read_table, scratch_path

#: Sequences in one record batch of a file.
BATCH_ROWS = 64


@lru_cache(maxsize=1)
def _encoder(definition: str, split: WordSplitter) -> PieceEncoder:
    # A task has one core, on which the tokenizer's own threads would wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, parsed = Tokenizer.from_str(definition), json.loads(definition)
    vocab = parsed["model"]["vocab"]
    specials = special_tokens(parsed)
    spaced = np.zeros(max([*vocab.values(), *specials.values()]) + 1, bool)
    spaced[[i for t, i in vocab.items() if t.startswith("Ġ")]] = True

    def joined(pieces: list[str]) -> list[bytes] | None:
        """Pieces hold no spaces, so each begins with the only one of its tokens that starts with a space."""
        text = " " + " ".join(pieces)
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        starts = (4 * np.flatnonzero(spaced[ids])).tolist()
        if len(starts) != len(pieces) or starts[0]:
            return None
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]

    return PieceEncoder(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)],
                        specials, split, limit=4_000_000, encode_joined=joined)


class SequenceWriter:
    """Cuts a stream of ids into sequences of ``length`` and writes them batch by batch."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        files, inner = pafs.FileSystem.from_uri(path)
        self._types = pa.list_(id_type, length), pa.list_(pa.bool_(), length)
        self._schema = pa.schema({"ids": self._types[0], "mask": self._types[1]})
        self._sink = files.open_output_stream(inner)
        self._file = pa.ipc.new_file(self._sink, self._schema)
        self._dtype, self._length = id_type.to_pandas_dtype(), length
        self._waiting: list[np.ndarray] = []
        self._n_waiting = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._dtype))
        self._n_waiting += len(ids)
        self.written += len(ids)
        if self._n_waiting >= BATCH_ROWS * self._length:
            self._flush(self._n_waiting // (BATCH_ROWS * self._length) * BATCH_ROWS * self._length)

    def _flush(self, n: int) -> None:
        stream = np.concatenate(self._waiting)
        self._waiting, self._n_waiting = [stream[n:]], len(stream) - n
        rows = -(-n // self._length)
        ids = np.zeros(rows * self._length, self._dtype)
        ids[:min(n, len(stream))] = stream[:n]
        mask = np.arange(len(ids)) < min(n, len(stream))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=t) for x, t in zip((ids, mask), self._types)]
        self._file.write_table(pa.table(columns, self._schema), max_chunksize=BATCH_ROWS)

    def close(self) -> None:
        if self._n_waiting:
            self._flush(self._n_waiting)
        self._file.close()
        self._sink.close()


def write_token_files(df: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write ids, masks and the index under ``folder``.

    Null and empty texts consist of the end id alone; rows with equal ids are ordered by text,
    null ids come first. Each attempt of a task writes a file of its own, and the index names
    only the files of attempts that succeeded, so lost executors and repeated tasks do no harm.
    """
    spark = df.sparkSession
    text = read_definition(tokenizer_file)
    definition, split = spark.sparkContext.broadcast(text), spark.sparkContext.broadcast(word_splitter())
    vocab = json.loads(text)["model"]["vocab"]
    largest = max(end_id, *vocab.values(), *special_tokens(json.loads(text)).values())
    id_type = pa.uint16() if largest < 1 << 16 else pa.uint32()
    files = f"{folder.rstrip('/')}/sequences"
    local, inner = pafs.FileSystem.from_uri(files)
    local.create_dir(inner)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, out = _encoder(definition.value, split.value), TaskContext.get().partitionId(), None
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            starts, counts = [], []
            for t in batch.column(1).to_pylist():
                out = out or SequenceWriter(f"{files}/{name}", length, id_type)
                ids = np.frombuffer(encoder.encode(t), "<u4")
                starts.append(out.written)
                out.add(np.append(ids, np.uint32(end_id)))
                counts.append(len(ids) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(starts), pa.int32()), pa.array([name] * len(starts), pa.string()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "part", "file", "offset", "n_tokens"])
        if out:
            out.close()

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, "doc_id long, part int, file string, offset long, n_tokens long")
     .write.parquet(f"{folder.rstrip('/')}/index"))


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    files, inner = pafs.FileSystem.from_uri(path)
    mapped = isinstance(files, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(inner) if mapped else files.open_input_file(inner))


def read_tokens(file: pa.ipc.RecordBatchFileReader, start: int, n: int) -> np.ndarray:
    """``n`` tokens from position ``start`` of one file; only the batches they lie in are touched."""
    length = file.schema.field("ids").type.list_size
    size, parts = BATCH_ROWS * length, []
    for k in range(start // size, -(-(start + n) // size)):
        ids, mask = (c.values for c in file.get_batch(k).columns)
        a, b = max(start - k * size, 0), min(start + n - k * size, size)
        if not mask.slice(b - 1, 1)[0].as_py():
            raise ValueError("the index points at padding")
        parts.append(ids.to_numpy()[a:b])
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (tokens of all documents before it), n_tokens and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers, end id included.
    """
    root = folder.rstrip("/")
    index = spark.read.parquet(f"{root}/index")
    # One row per file: its number of tokens, and those of all files before it.
    sizes = index.groupBy(F.col("part").alias("p")).agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("p", (F.sum("n").over(Window.orderBy("p")) - F.col("n")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = []
                for f, start, n in zip(*(c.to_pylist() for c in rows.columns[2:5])):
                    if f != name:
                        name, file = f, _open(f"{root}/sequences/{f}")
                    ids.append(read_tokens(file, start, n).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(k) for k in (0, 1, 3)), pa.array(list(map(len, ids)), pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "part", "offset", "size", "ids"])

    found = index.select("doc_id", "part", "file", "offset", "n_tokens").mapInArrow(
        read, "doc_id long, part int, offset long, size long, ids binary")
    return found.join(F.broadcast(before), F.col("part") == F.col("p")).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"),
        F.expr("size div 4").alias("n_tokens"), "ids")


def document_token_positions(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                             end_id: int = 2) -> DataFrame:
    """Write the whole corpus as token files and say, from these files, where each document lies.

    Returns doc_id, start, n_tokens and the CRC-32 of the document's ids, end id included.
    """
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file or default_tokenizer_file(), end_id)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
