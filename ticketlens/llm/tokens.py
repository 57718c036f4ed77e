"""Token ids of whole texts, with the ids of recurring words remembered per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
REMEMBERED_WORDS = 1_000_000

ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MARKS = r"!-&(-/:-@\[-`{-~"  # ASCII punctuation but for the apostrophe, which may join letters to a piece
CLOSING = b".,;:!?*#$%&"
PLAIN_WORD = re.compile(f"[A-Za-z{ACCENTED}0-9{MARKS}]+")
PIECE = re.compile(f"[a-z{ACCENTED}]+|[0-9]|[{MARKS}]+")
# Words that tell whether a vocabulary splits as PIECE does.
SPELLINGS = ("The", "OTHERWISE", "thing.", "Worthless,", "Über-Größe", "(1984)", "x2y", "user_name@mail.example", "a...b&&&", "[[^]]\\")


def tokenizer_file(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _PieceIds(dict):
    """Packed ids of a word's pieces, which go straight to the vocabulary's model at first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(piece for piece, _ in split(c)) for c in ACCENTED}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        spelt = piece if piece.isascii() else piece.translate(self.spelling)
        ids = [token.id for token in self.model.tokenize(spelt)]
        self[piece] = packed = array("I", ids).tobytes()
        return packed


class _WordIds(dict):
    """Little-endian unsigned 32-bit ids by word, encoded at first use.

    With ``pieces``, a word of western letters, digits and marks is cut into these in lower case, so
    that spellings which differ in capitals or marks share the work.  Other words, and those that hold
    an added token such as an end mark, take the vocabulary's own normalising and splitting.
    """

    def __init__(self, tokenizer: Tokenizer, pieces: _PieceIds | None):
        super().__init__()
        self.tokenizer, self.pieces = tokenizer, pieces
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)  # some match after normalising

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text, letters = word.decode(), word.rstrip(CLOSING)
        direct = self.pieces is not None and not self.added.search(text)
        if direct and letters.isalpha():  # of bytes: only A-Z in either case
            marks = text[len(letters) :]
            packed = self.pieces[text[: len(letters)].lower()] + (self.pieces[marks] if marks else b"")
        elif direct and PLAIN_WORD.fullmatch(text):
            packed = b"".join(map(self.pieces.__getitem__, PIECE.findall(text.lower())))
        else:
            packed = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = packed
        return packed


class TextEncoder:
    """Encode texts with a ``tokenizers`` vocabulary.

    A vocabulary that drops white space yields the ids of a text word by word, so each distinct word
    is encoded once.  Any other vocabulary encodes the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        one = self._whole("a")
        pieces = _PieceIds(self.tokenizer) if self.tokenizer.pre_tokenizer else None
        direct = _WordIds(self.tokenizer, pieces)
        same = pieces is not None and all(direct[w.encode()] == self._whole(w) for w in (*SPELLINGS, *ACCENTED))
        self.words = _WordIds(self.tokenizer, pieces if same else None) if self._whole(" a\n a\ta ") == one * 3 else None

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if self.words is None:
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    return TextEncoder(path)
