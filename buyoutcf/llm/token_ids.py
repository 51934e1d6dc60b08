"""Token ids of whole texts, word by word with a cache.

The lower-casing BPE vocabulary this is written for drops white space before it
merges anything, so the ids of a text are the ids of its words in a row. Most
words of a corpus repeat: each is encoded once and then looked up.
"""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Words, and stems of words, kept per Python worker; about 200 bytes each.
CACHED_WORDS = 350_000
#: Words of these characters are their own normal form but for letter case.
_PLAIN = regex.compile(r"[!-~¡-įĲ-˿]+")
#: The vocabulary's own split of lower-cased words.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_characters() -> dict[int, str]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones
    for themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers.

    Words that differ in letter case or in the marks behind them share a stem, whose
    ids are kept apart: they outlast the words, of which there are more.
    """

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        super().__init__()
        self.cached = cached
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = {chr(b): c for b, c in _byte_characters().items()}
        self.stems: dict[str, bytes] = {}

    def _merged(self, parts: list[str]) -> bytes:
        """Ids of lower-case parts, each merged on its own."""
        ids = []
        for part in parts:
            if not part.isascii():
                part = "".join(map(self.characters.__getitem__, part.encode().decode("latin-1")))
            ids += [token.id for token in self.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.cached:
            self.clear()
        stem = word.rstrip(string.punctuation)
        if stem.isalpha() and (stem.isascii() or _PLAIN.fullmatch(stem)):
            low = stem.lower()
            found = self.stems.get(low)
            if found is None:
                if len(self.stems) >= self.cached:
                    self.stems.clear()
                found = self.stems[low] = self._merged([low])
            if len(stem) < len(word):
                found += self[word[len(stem) :]]
        elif _PLAIN.fullmatch(word) and "<|" not in word:
            found = self._merged(_PARTS.findall(word.lower()))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def text(self, text: str | None, end: int) -> bytes:
        """Ids of a whole text and one end id; null counts as empty."""
        words = map(self.__getitem__, (text or "").replace("\n", " ").split(" "))
        return b"".join(words) + end.to_bytes(4, "little")


@lru_cache(maxsize=2)
def word_ids(path: str, cached: int = CACHED_WORDS) -> WordIds:
    """One cache per vocabulary file and Python worker."""
    return WordIds(path, cached)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder of tokenizers, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
