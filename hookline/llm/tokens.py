"""Token ids of whole texts by a ``tokenizers`` vocabulary, with repeated words encoded once.

Natural text repeats its words, so a text is cut where the vocabulary's own split
pattern always cuts (before white space that follows a word, and between a letter
and ASCII punctuation), each distinct piece is encoded once per worker, and the
ids are joined. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from hookline.llm.common import worker_cache

# A run of Latin letters up to white space or ASCII punctuation, else everything up to white space.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PIECE = re.compile(rf"[ \n]*[{_LETTERS}]+(?=[ \n!-/:-@\[-`{{-~]|\Z)|[ \n]*[^ \n]+|[ \n]+")
# White space that does not cut reliably; texts holding it are encoded whole.
_OTHER_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f\x85᠎]")
# A word that the split pattern leaves whole, and made-up samples of such words.
_WORD = re.compile(rf" ?[{_LETTERS}]+")
_SAMPLES = ["a", " Words", "Über", " naïvely", " THE", "xqzjk", " Ça"]
# The printable stand-ins of bytes in byte-level vocabularies: printable bytes stand for themselves.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_STAND_INS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PLAIN)}
# Characters of distinct pieces a worker remembers, counting what each takes besides.
CACHE_CHARS = 40_000_000
_PIECE_OVERHEAD = 100


def read_vocabulary(path: str) -> str:
    """A tokenizer file's JSON, read where the job starts so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._known = _Pieces(self._encode_piece)
        # How the vocabulary's model sees a word; none, if no way gives the same ids for the samples.
        ways: tuple[Callable[[str], str], ...] = (lambda w: w, lambda w: w.strip().lower())
        want = self._encode_whole(_SAMPLES)
        self._view = next((v for v in ways if [self._encode_word(w, v) for w in _SAMPLES] == want), None)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_word(self, word: str, view: Callable[[str], str]) -> bytes:
        """Ids of one word by the model alone, without normalizing and splitting."""
        seen = view(word)
        if seen.isascii():  # letters, perhaps after a space
            units = seen.replace(" ", chr(_STAND_INS[32]))
        else:
            units = seen.encode().decode("latin-1").translate(_STAND_INS)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(units)]).tobytes()

    def _encode_piece(self, piece: str) -> bytes | None:
        """Ids of one piece; none for a piece with other white space."""
        if self._view and _WORD.fullmatch(piece):
            return self._encode_word(piece, self._view)
        return None if _OTHER_SPACE.search(piece) else self._encode_whole([piece])[0]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        out = []
        for text in texts:
            try:
                out.append(b"".join(map(self._known.__getitem__, _PIECE.findall(text or ""))))
            except TypeError:  # a piece with other white space
                out.extend(self._encode_whole([text]))
            self._known.forget_unused()
        return out


class _Pieces(dict):
    """Ids by piece. Unknown pieces are encoded when asked for; those not in use go when space runs out."""

    def __init__(self, encode: Callable[[str], bytes | None]):
        self._encode = encode
        # Pieces of the time before, from which those still in use come back.
        self._former: dict[str, bytes | None] = {}
        self._size = 0

    def __missing__(self, piece: str) -> bytes | None:
        ids = self[piece] = self._former[piece] if piece in self._former else self._encode(piece)
        self._size += len(piece) + _PIECE_OVERHEAD
        return ids

    def forget_unused(self) -> None:
        if self._size > CACHE_CHARS // 2:
            self._former, self._size = dict(self), 0
            self.clear()


def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder for a vocabulary, kept between its tasks."""
    encoders = worker_cache("encoders")
    if vocabulary not in encoders:
        encoders[vocabulary] = Encoder(vocabulary)
    return encoders[vocabulary]
