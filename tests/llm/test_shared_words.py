"""Words and ids of whole corpora against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm.shared_words import decode_ids, default_ranks_file, document_shared_word_digests, encode_corpus, read_ranks
from quarry.llm.words import SPLIT_PATTERN, word_splitter


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks_file()), special_tokens={})


@pytest.fixture(scope="module")
def texts() -> list[str]:
    draw = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "th", "they're", "'s", "12", "é", "²", "漢字", "🙂", "\U000191b6", "՘", "\x1c", "_", "!?", "\xa0"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(500)]


def test_words_equal_the_library(texts):
    library, split = ByteLevel(add_prefix_space=False), word_splitter()
    everything = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)]]
    for text in [*texts, *("".join(f"a{c}1 {c}" for c in everything[i:i + 500]) for i in range(0, len(everything), 500))]:
        assert split(text) == [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]


@pytest.mark.parametrize("block_characters", [50, 10 ** 9])
def test_ids_and_bytes_equal_the_library(spark, plain, texts, block_characters, tmp_path):
    rows = [(i // 2 or None, t, b"x") for i, t in enumerate([*texts, None, "", "a" * 300_000, " " * 3000, "word " * 50_000, "same", "same"])]
    spark.createDataFrame(rows, "key long, text string, ids binary").write.parquet(f"file://{tmp_path}/texts")
    coded = encode_corpus(spark.read.parquet(f"file://{tmp_path}/texts"), default_ranks_file(), "key", block_characters=block_characters, buckets=7)
    got = sorted((r.key or 0, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.back))
                 for r in coded.withColumn("back", decode_ids(spark, F.col("ids"), default_ranks_file())).collect())
    assert got == sorted((r[0] or 0, plain.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows)


def test_no_rows_and_unknown_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_corpus(empty, default_ranks_file()).isEmpty()
    df = spark.createDataFrame([(np.array([64, 10 ** 9, 65], "<u4").tobytes(),), (None,), (b"",)], "ids binary")
    assert [bytes(r[0]) for r in df.select(decode_ids(spark, F.col("ids"), default_ranks_file())).collect()] == [b"ab", b"", b""]


def test_texts_are_split_once(spark, odd):
    df = encode_corpus(spark.read.parquet(f"{odd}/documents.parquet"), default_ranks_file())
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_digests_of_documents(spark, odd, plain):
    def digests(row):
        text = row.text or ""
        ids = plain.encode_ordinary(text)
        return (row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest())

    documents = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert sorted(map(tuple, document_shared_word_digests(spark, odd).collect())) == sorted(map(digests, documents))
