"""Byte-pair encoding against the tokenizers library, and token files against what was written."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, token_files
from quarry.llm.bpe import decode, document_token_digests, encode
from quarry.llm.pieces import PieceEncoder, read_definition
from quarry.llm.token_files import _encoder, document_token_positions, read_token_files, write_token_files
from quarry.llm.words import word_splitter

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "th", "they're", "'s", "12", "é", "ß", "漢字", "🙂", "<|endoftext|>", "!?", "\U000191b6没", "\r\n", " "]
    made = ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(400)]
    return [*made, None, "", "a" * 20_000, " " * 3_000, "word " * 30_000, "same", "same"]


def test_ids_and_texts_equal_the_library(spark, texts):
    plain = Tokenizer.from_file(FILE)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    coded = df.withColumn("ids", encode(spark, F.col("text"), FILE)).withColumn("back", decode(spark, F.col("ids"), FILE))
    for row in coded.collect():
        assert row.ids == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_unknown_ids_add_nothing(spark):
    df = spark.createDataFrame([([64, None, -1, 10 ** 8, 65],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in df.select(decode(spark, F.col("ids"), FILE)).collect()] == ["ab", "", ""]


def test_token_files_give_back_every_document(spark, texts, tmp_path):
    plain = Tokenizer.from_file(FILE)
    rows = [(None if i == 5 else i // 2, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, part string")
    write_token_files(df, f"file://{tmp_path}/tokens", FILE, end_id=2, length=64)
    got = sorted(read_token_files(spark, f"file://{tmp_path}/tokens").collect(), key=lambda r: r.start)
    at, seen = 0, []
    for row in got:
        ids = np.frombuffer(row.ids, "<u4")
        assert row.start == at and len(ids) == row.n_tokens and ids[-1] == 2
        at += row.n_tokens
        seen.append((-1 if row.doc_id is None else row.doc_id, ids[:-1].tolist()))
    assert [s[0] for s in seen] == sorted(s[0] for s in seen)
    assert sorted(seen) == sorted((-1 if r[0] is None else r[0], plain.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"file://{tmp_path}/none", FILE, end_id=2)
    assert read_token_files(spark, f"file://{tmp_path}/none").isEmpty()


def test_a_full_memory_changes_no_ids(texts):
    plain = Tokenizer.from_file(FILE)
    small = PieceEncoder(lambda words: [plain.encode(w, add_special_tokens=False).ids for w in words], {},
                         word_splitter(), limit=9)
    for text in filter(None, texts[:200]):
        if "<|endoftext|>" not in text:
            assert np.frombuffer(small.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_once_for_ids_and_decoding(spark):
    df = spark.createDataFrame([("a b",)], "text string").select(encode(spark, F.col("text"), FILE).alias("ids"))
    plan = df.select("ids", decode(spark, F.col("ids"), FILE))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ids(text") == 1


def test_digests_and_positions_of_documents(spark, odd):
    plain = Tokenizer.from_file(FILE)
    documents = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [plain.encode(t, add_special_tokens=False).ids for _, t in documents]
    wanted = sorted((d, len(i), sha(",".join(map(str, i))), sha(t)) for (d, t), i in zip(documents, ids))
    assert sorted(map(tuple, document_token_digests(spark, odd).collect())) == wanted
    at, rows = 0, sorted(document_token_positions(spark, odd).collect(), key=lambda r: r.start)
    for row in rows:
        assert row.start == at
        at += row.n_tokens
    crc = lambda i: zlib.crc32(np.array([*i, 2], "<u4").tobytes())
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == sorted((d, len(i) + 1, crc(i)) for (d, _), i in zip(documents, ids))


def test_single_words_are_remembered_once():
    encoder = PieceEncoder(lambda words: [list(w.encode()) for w in words], {}, word_splitter())
    assert encoder.encode("one two, two") == b"".join(bytes([b, 0, 0, 0]) for b in b"one two, two")
    assert set(encoder._after_space._new) == {"two,", "two"} and set(encoder._words._new) == {"one", " two", ","}
    encoder.encode("one three")
    assert "three" in encoder._after_space._new and " three" not in encoder._words._new


def test_new_pieces_are_encoded_together(texts):
    plain, calls = Tokenizer.from_file(FILE), []
    encoder = _encoder(read_definition(FILE), word_splitter())
    encode_words, encoder._encode_words = encoder._encode_words, lambda words: calls.append(words) or encode_words(words)
    try:
        for text in [*filter(None, texts), "x a\nb c\n", "x \u3000a b", "x a\x1c b\x1f", "x \nqq rr"]:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        calls.clear()
        encoder.encode("newfirst, newsecond, new-third; newfourth.")
        assert sorted(sum(calls, [])) == [",", "newfirst"]
    finally:
        encoder._encode_words = encode_words


def test_a_second_job_goes_on_with_the_same_encoder():
    """Every job sends a copy of the splitter, and a worker has no room for an encoder per job."""
    for module in (bpe, token_files):
        first, second = (module._encoder(read_definition(FILE), pickle.loads(pickle.dumps(word_splitter()))) for _ in range(2))
        assert first is second
