"""Byte-pair encoding and decoding of whole texts.

For every prefix of a word there is exactly one token that can end its encoding. The encoder
walks over the word once, lists the vocabulary tokens that end at each position with a suffix
automaton, and keeps the one that is compatible with the last token of the prefix before it.
Following these tokens back from the end of the word gives the ids that merging pairs by rank
would give, in time linear in the word's length.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import PieceEncoder, read_definition, special_tokens
from quarry.llm.words import WordSplitter, word_splitter
from quarry.session import read_table

_NEVER = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, with its byte.

    Printable Latin-1 characters stand for themselves; the others follow from code point 256.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """A byte-level vocabulary with its merges, prepared for encoding word by word."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.specials = special_tokens(parsed)
        alphabet = byte_alphabet()
        vocab = parsed["model"]["vocab"]
        token_bytes = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items()}
        self._merge: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = vocab[left + right]
            self._merge[vocab[left], vocab[right]] = rank
            if token not in self._parts:
                self._parts[token] = vocab[left], vocab[right]
                self._rank[token] = rank
        self._fits: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, raw in token_bytes.items():
            if self._reachable(token):
                self._automaton.add_word(raw.decode("latin-1"), (token, len(raw)))
        self._automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one edge while ``token`` is put together, each with the rank that ends it."""
        edge, until = [], _NEVER
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge
            until = self._rank[token]
            token = self._parts[token][side]

    def _stays_apart(self, left: int, right: int, besides: tuple[int, int] | None = None) -> bool:
        """Whether no merge joins the two tokens' bytes across their border.

        A merge across the border wins over the one that would use up its left half only with
        a lower rank, and over the one to its right also with the same rank, as equal pairs
        merge from left to right.
        """
        first = self._edge(right, 0)  # the edges of all tokens would take more memory than the rest of the encoder
        for a, a_until in self._edge(left, 1):
            for b, b_until in first:
                rank = self._merge.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and (a, b) != besides:
                    return False
        return True

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        todo = [token]
        while todo:
            if pair := self._parts.get(todo.pop()):
                if not self._stays_apart(*pair, besides=pair):
                    return False
                todo += pair
        return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one part of a text."""
        raw = word.encode().decode("latin-1")
        last: list[int | None] = [None] * (len(raw) + 1)
        length = [0] * (len(raw) + 1)
        fits = self._fits
        for end, (token, size) in self._automaton.iter(raw):
            if last[end + 1] is not None:
                continue
            if size <= end:
                pair = (last[end + 1 - size], token)
                if (ok := fits.get(pair)) is None:
                    if len(fits) > 100_000:
                        fits.clear()
                    ok = fits[pair] = self._stays_apart(*pair)
                if not ok:
                    continue
            last[end + 1], length[end + 1] = token, size
        ids, at = [], len(raw)
        while at:
            ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encode_word, words))


@lru_cache(maxsize=1)  # an encoder with its words takes about 100 MB of a worker
def _encoder(definition: str, split: WordSplitter) -> PieceEncoder:
    table = BytePairEncoder(definition)
    return PieceEncoder(table.encode_words, table.specials, split, limit=1_200_000)


@lru_cache(maxsize=2)
def _byte_strings(definition: str) -> list[bytes]:
    parsed = json.loads(definition)
    alphabet = byte_alphabet()
    table = {i: bytes(alphabet[c] for c in t) for t, i in parsed["model"]["vocab"].items()}
    table |= {i: s.encode() for s, i in special_tokens(parsed).items()}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def _ids(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += encoder.encode(text.as_py())
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))


def _texts(strings: list[bytes], arrays: pa.ListArray) -> pa.Array:
    out = []
    for row in arrays:
        values = row.values
        known = values.drop_null().to_numpy(zero_copy_only=False) if values is not None else np.empty(0, int)
        known = known[(known >= 0) & (known < len(strings))]
        out.append(b"".join(map(strings.__getitem__, known.tolist())).decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def encode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Token ids (array<int>) of a text column, without special tokens around them.

    Null and empty texts give an empty array. A special token written out in a text gets its id.
    """
    definition, split = map(spark.sparkContext.broadcast, (read_definition(tokenizer_file), word_splitter()))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _ids(_encoder(definition.value, split.value), texts)

    return ids(text)


def decode(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """Text of an array<int> column of token ids, special tokens included.

    Null arrays give an empty text; null and unknown ids add nothing, and bytes that are not
    UTF-8 become replacement characters.
    """
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        return _texts(_byte_strings(definition.value), arrays)

    # Directly on top of encode(), Spark would run encode() once for the ids and again for the texts.
    return texts(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The ids of ``encode`` and the text that ``decode`` gives for them, as a struct (ids, decoded).

    Both come from one Python worker, where two steps would keep two of them in memory.
    """
    definition, split = map(spark.sparkContext.broadcast, (read_definition(tokenizer_file), word_splitter()))

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, max(len(texts), 1), 500):
            ids = _ids(_encoder(definition.value, split.value), texts.slice(at, 500))
            parts.append(pa.StructArray.from_arrays([ids, _texts(_byte_strings(definition.value), ids)], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return both(text)


def default_tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_digests(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``ids_sha256`` covers the decimal ids joined by commas. One row per row of ``documents``;
    a null text counts as empty.
    """
    path = tokenizer_file or default_tokenizer_file()
    coded = read_table(spark, root, "documents").select("doc_id", encode_and_decode(spark, F.col("text"), path).alias("c"))
    return coded.select("doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("c.ids", ","), 256).alias("ids_sha256"), F.sha2("c.decoded", 256).alias("decoded_sha256"))
