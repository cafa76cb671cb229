"""Encoding whole texts with a byte-level `tokenizers` file, each distinct word once.

A byte-level BPE tokenizer first splits a text into words and then encodes
each on its own.  A blank that follows another character always opens a new
word, and a line break between two characters is one by itself, so a text can
be cut there and the encodings of the parts joined.  Parts are encoded once per
Python worker; repeats are looked up.  Longer runs of white space are cut out
first; what can't be cut safely is left to the tokenizer as a whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

_RUN = re.compile(r"(\s{2,})")
_PUNCTUATION = ".,;:!?\"')]}"


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[int, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return dict(zip(plain, plain, strict=True)) | {b: 256 + i for i, b in enumerate(other)}


def _cut(text: str) -> list[str]:
    parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
    return parts[not parts[0] : len(parts) - (not parts[-1])] if text else []


class Encoder(dict):
    """Turns texts into token ids, as bytes of little-endian unsigned 32-bit integers.

    As a dictionary it holds the ids of all parts of texts seen so far, and encodes
    others when they are looked up.  None stands for parts whose borders aren't
    borders of words.
    """

    def __init__(self, path: str, most_words: int = 800_000):
        """`most_words`: beyond so many encoded words the collection starts afresh."""
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._bpe = self._tokenizer.model.tokenize
        self._characters = _byte_characters()
        self._blank = chr(self._characters[ord(" ")])
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._most = most_words
        self._gaps: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _gap(self, text: str) -> bytes:
        """For white space and punctuation, of which there are few kinds."""
        if text not in self._gaps:
            self._gaps[text] = self._whole(text)
        return self._gaps[text]

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._characters)
        elif word[0] == " ":
            word = self._blank + word[1:]
        return b"".join([self._bytes[token.id] for token in self._bpe(word)])

    def __missing__(self, part: str) -> bytes | None:
        word = part.rstrip(_PUNCTUATION)
        letters = word[1:] if word[:1] == " " else word
        # Latin, Greek and Cyrillic letters: surely one word.
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0530"):
            ids = self._word(word) if word == part else self[word] + self._gap(part[len(word) :])
        elif part == "\n":
            ids = self._gap(part)
        elif (bare := part.removeprefix(" ")) and bare == bare.strip() and not _RUN.search(bare):
            ids = self._whole(part)
        else:
            ids = None
        self[part] = ids
        return ids

    def _joined(self, parts: list[str]) -> bytes | None:
        try:
            return b"".join(map(self.__getitem__, parts))
        except TypeError:  # a part without safe borders
            return None

    def _around_runs(self, text: str) -> bytes:
        """A run of white space is a word without its last character; a last blank opens the next word."""
        pieces = _RUN.split(text)
        out, blank = [], ""
        for i, piece in enumerate(pieces):
            if i % 2 == 0:
                ids = self._joined(_cut(blank + piece))
                out.append(self._whole(blank + piece) if ids is None else ids)
            elif i == len(pieces) - 2 and not pieces[-1]:
                out.append(self._gap(piece))
                blank = ""
            else:
                blank = " " if piece[-1] == " " else ""
                out.append(self._gap(piece[:-1]))
                if not blank:
                    out.append(self._gap(piece[-1]))
        return b"".join(out)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for None or an empty text."""
        if len(self) > self._most:
            self.clear()
        encoded = []
        for text in texts:
            if text and "\0" in text:
                encoded.append(self._whole(text))
            else:
                ids = self._joined(_cut(text or ""))
                encoded.append(self._around_runs(text) if ids is None else ids)
        return encoded


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
