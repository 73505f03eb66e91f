"""Turn texts into token ids piece by piece, remembering the ids of pieces seen before.

Byte-level BPE splits a text with a fixed pattern and encodes every part on its own. A single
space after a visible character always starts a new part, so a text can be cut at its spaces
and each piece encoded once per worker. Texts with unusual white space are cut by the pattern.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from struct import pack

from quarry.llm.words import WordSplitter

_SPACE_AFTER_SPACE = re.compile(r"\s ")


def special_tokens(definition: dict) -> dict[str, int]:
    """Added tokens that a text may contain literally, with their ids.

    Raises ValueError for tokenizer files other than plain byte-level BPE.
    """
    before = definition.get("pre_tokenizer") or {}
    if (definition["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True) or definition.get("normalizer")):
        raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
    added = definition.get("added_tokens") or []
    if any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in added):
        raise ValueError("added tokens that strip or need word borders are not supported")
    return {t["content"]: t["id"] for t in added}


def read_definition(path: str) -> str:
    """The tokenizer file's text, read once where the job is planned."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    special_tokens(json.loads(text))
    return text


class Recent:
    """Remembers what ``compute`` gave for the keys asked for lately.

    When the keys held have ``limit`` characters they become the old ones; old keys that are asked
    for again are kept, and the others go at the next change. Frequent words thus stay, and rare and
    long ones make room.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], limit: int):
        self._compute, self._limit, self._held = compute, limit, 0
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def __call__(self, keys: list[str]) -> list[bytes]:
        if self._held > self._limit:
            self._old, self._new, self._held = self._new, {}, 0
        known, old = self._new, self._old
        found = list(map(known.get, keys))
        if None not in found:
            return found
        missing = [i for i, value in enumerate(found) if value is None]
        unknown = {keys[i] for i in missing}
        self._held += sum(map(len, unknown))
        new = []
        for key in unknown:
            if key in old:
                known[key] = old[key]
            else:
                new.append(key)
        known.update(zip(new, self._compute(new)))
        for i in missing:
            found[i] = known[keys[i]]
        return found


class PieceEncoder:
    """Encodes texts with ``encode_words``, a function from the parts of a text to their ids.

    Pieces of some ``limit`` characters are remembered, which changes the speed and never the ids, and words of a
    quarter of it, as most of them are asked for only with new pieces.
    ``encode_joined`` gives the ids of each of some pieces, from a text where each of them follows a space, or None
    if it can't tell them apart. It is for encoders that take one long text faster than many short ones.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
                 specials: dict[str, int], split: WordSplitter, limit: int = 2_400_000,
                 encode_joined: Callable[[list[str]], list[bytes] | None] | None = None):
        self._split = split
        self._encode_words, self._encode_joined = encode_words, encode_joined
        self._specials = {k: pack("<I", v) for k, v in specials.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") \
            if specials else None
        self._words = Recent(self._new_words, limit // 4)
        self._after_space = Recent(self._new_pieces, limit)

    def encode(self, text: str | None) -> bytes:
        """Token ids of one text as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if self._cut and any(s in text for s in self._specials):
            return b"".join(self._specials.get(part) or self._plain(part) for part in self._cut.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return b"".join(self._words(self._split(text)))
        first, *pieces = text.split(" ")
        return b"".join(self._words(self._split(first)) + self._after_space(pieces))

    def _new_words(self, words: list[str]) -> list[bytes]:
        return [pack("<%dI" % len(ids), *ids) for ids in self._encode_words(words)]

    def _new_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a space. Those of one word are remembered as pieces alone, not as words too."""
        # White space at the end of a piece would belong to the space after it.
        if self._encode_joined and pieces and not any(p[-1:].isspace() or not p for p in pieces):
            if (joined := self._encode_joined(pieces)) is not None:
                return joined
        plain = [p.isascii() and p.isalpha() for p in pieces]
        single = iter(self._new_words([" " + p for p, one in zip(pieces, plain) if one]))
        split = [[] if one else self._split(" " + p) for p, one in zip(pieces, plain)]
        ids = iter(self._words([w for words in split for w in words]))
        return [next(single) if one else b"".join(islice(ids, len(words))) for words, one in zip(split, plain)]
