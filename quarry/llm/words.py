"""Split texts into the words that byte-level BPE vocabularies encode one by one.

The split pattern names letters, digits and white space by Unicode class. Which characters these
hold depends on a library's Unicode version, so the classes are taken from the tokenizers library.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache
from itertools import groupby

#: How byte-level BPE vocabularies of this family split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same with the classes of Python's own patterns, which are faster.
_SPACE, _NO_SPACE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_FAST = re.compile(rf"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]++| ?\d++| ?(?:[^\s\w]|[_\x1c-\x1f])++|{_SPACE}+(?!{_NO_SPACE})|{_SPACE}+""")


def _ranges(characters: list[str]) -> str:
    runs = [list(run) for _, run in groupby(enumerate(map(ord, characters)), lambda p: p[1] - p[0])]
    return "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs)


class WordSplitter:
    """Splits a text by ``SPLIT_PATTERN``. Made where the job is planned and sent to its tasks."""

    def __init__(self) -> None:
        from tokenizers import Regex
        from tokenizers.normalizers import Replace

        everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        classes = {}
        for name in (r"\p{L}", r"\p{N}", r"\s"):
            others = set(Replace(Regex(name), "").normalize_str(everything))
            classes[name] = [c for c in everything if c not in others]
        letters, digits, spaces = map(_ranges, classes.values())
        self._exact = re.compile(
            rf"""'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"""
            rf"""|[{spaces}]+(?![^{spaces}])|[{spaces}]+""")
        alike = ({c for c in classes[r"\p{L}"] if c.isalpha()}
                 | {c for c in classes[r"\p{N}"] if unicodedata.category(c) == "Nd"}
                 | {c for c in classes[r"\s"] if c.isspace()})
        named = set().union(*classes.values())
        self._unusual = frozenset(c for c in everything if c not in alike and (c in named or c.isalnum())
                                  and not c.isascii())

    def __eq__(self, other: object) -> bool:
        """Each job gets a copy of its own; as copies are equal, workers go on with the encoder they have."""
        return isinstance(other, WordSplitter) and (self._exact, self._unusual) == (other._exact, other._unusual)

    def __hash__(self) -> int:
        return hash(self._exact.pattern)

    def __call__(self, text: str) -> list[str]:
        fast = text.isascii() or self._unusual.isdisjoint(text)
        return (_FAST if fast else self._exact).findall(text)


@lru_cache(maxsize=1)
def word_splitter() -> WordSplitter:
    return WordSplitter()
