"""Token ids of texts, word by word.

Tokenizers that drop white space and never merge across it give a word the same
ids wherever it stands. Encoding each word once and joining the stored ids is
several times faster than encoding texts whole.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np

MOST_WORDS = 150_000  # remembered words; the memory is emptied beyond that, results stay the same
# Python splits at these control characters, tokenizers do not.
CONTROLS = re.compile("[\x1c-\x1f]")
MARKS = frozenset(".,!?;:")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as they are, others from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) if b in seen else chr(0x100 + hidden.index(b)) for b in range(256)}


class WordIds(dict):
    """Maps a word to its ids as little-endian 32-bit integers; for tokenizers that lower-case and drop white space."""

    _known: dict[int, WordIds] = {}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = byte_letters()

    @classmethod
    def of(cls, tokenizer_json: str) -> WordIds:
        """One memory for each tokenizer and Python process, so that later tasks find words of earlier ones."""
        key = hash(tokenizer_json)
        if key not in cls._known:
            cls._known[key] = cls(tokenizer_json)
        return cls._known[key]

    def _letters_only(self, word: str) -> list[int] | None:
        """Ids of a word of letters alone, straight from the merge table; None if other rules may apply."""
        if not word.isascii():
            if not unicodedata.is_normalized("NFC", word) or "Σ" in word or "İ" in word:
                return None
            word = word.lower().encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(word.lower() if word.isascii() else word)]

    def __missing__(self, word: str) -> bytes:
        ids = None
        if word.isalpha():
            ids = self._letters_only(word)
        elif word[-1] in MARKS and word[:-1].isalpha():
            ids = self._letters_only(word[:-1])
            ids = ids and ids + [t.id for t in self.tokenizer.model.tokenize(word[-1])]
        if ids is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, dtype="<u4").tobytes()
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if CONTROLS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))
