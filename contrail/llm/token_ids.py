"""Token ids of texts, with a store of the words met before."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Words after which a Python worker forgets those it hasn't met since the last time; they take about 0.1 GB.
STORED_WORDS = 500_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Pieces that a byte-level tokenizer never merges across: a word of letters with the space before it,
#: a line break, anything else up to the next white space.
_PIECE = re.compile(rf" ?[{_LETTERS}]++(?=[\x00-@\[-`{{-\x7f]|\Z)|\n(?=\S)|\s*\S+|\s+")
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: Characters that count as white space in some libraries only.
_UNSURE = re.compile("[\x1c-\x1f\x85\u180e\u200b\ufeff]")

#: Byte-level vocabularies write each byte as one visible character: itself, or the next one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_SPACE = chr(_BYTES[32])


class WordStore(dict):
    """Ids of pieces of text as little-endian unsigned 32-bit integers; each piece is encoded when first met."""

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.before: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None and _WORD.fullmatch(piece):  # nothing is left to split, so the model takes it as it is
            plain = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
            tokens = self.model.tokenize(plain.replace(" ", _SPACE))
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        elif ids is None:
            ids = self._encode(piece)
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids."""
        if len(self) > STORED_WORDS:
            self.before = dict(self)
            self.clear()
        return [self._encode(text) if _UNSURE.search(text) else b"".join(map(self.__getitem__, _PIECE.findall(text)))
                for text in texts]


@lru_cache(maxsize=1)
def word_store(tokenizer_path: str) -> WordStore:
    """The store of this Python process, which serves all its tasks."""
    return WordStore(tokenizer_path)
