"""Token ids of whole texts, by the `tokenizers` library, with the ids of frequent words kept at hand.

A byte-level vocabulary never joins characters across a blank that precedes a word, so a text
may be cut before such blanks and its ids are those of the parts, in order. Most parts recur,
so each task encodes a part once and looks it up from then on. Vocabularies that work
differently are recognized by their settings and get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
KEPT_PARTS, KEPT_TEXT = 1 << 20, 1 << 26  # parts and characters of text after which a task starts anew
_WORD_BLANK = re.compile(r" (?=\S)")
# Letters, marks, and perhaps the next line's first word: each group is encoded on its own by a byte-level vocabulary.
_LETTERS, _MARKS = "([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)", "([.,;:!?]+)?"
_PLAIN = re.compile(f"{_LETTERS}{_MARKS}(?:(\n){_LETTERS}{_MARKS})?")

# Byte-level vocabularies write a byte as its Latin-1 character if that is visible, others as U+0100 onwards.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOLS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}
_BLANK_SYMBOL = chr(_SYMBOLS[0x20])


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens of its own."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            self.by_parts = _cuts_before_blanks(json.load(f))
        self.model = self.tokenizer.model
        self.forget()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty text."""
        texts = [t or "" for t in texts]
        if not self.by_parts:
            return self._whole(texts)
        self.read += sum(map(len, texts))
        if len(self.first) + len(self.later) > KEPT_PARTS or self.read > KEPT_TEXT:
            self.forget()
        parts = [self._parts(t) for t in texts]
        begins = [p.pop(0) for p in parts]
        self._learn(self.first, set(begins), "")
        self._learn(self.later, set().union(*parts), " ")
        ids = self.later.__getitem__
        return [self.first[begin] + b"".join(map(ids, rest)) for begin, rest in zip(begins, parts)]

    def forget(self) -> None:
        """Free the parts kept so far: workers outlive their tasks, and what runs next needs the memory."""
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.read = 0

    def _parts(self, text: str) -> list[str]:
        if "  " in text or text.endswith(" ") or not _only_word_blanks(text):
            return _WORD_BLANK.split(text)
        return text.split(" ")

    def _learn(self, known: dict[str, bytes], parts: set[str], before: str) -> None:
        """Add the ids of new parts; a plain word shares those of its letters with its other spellings."""
        first, odd = self.first, []
        for part in parts.difference(known):
            plain = _PLAIN.fullmatch(part)
            if not plain:
                odd.append(part)
                continue
            stem, marks, line_end, word, more = plain.groups()
            ids = known.get(stem) or known.setdefault(stem, self._piece(before + stem))
            for piece in (marks, line_end, word, more):
                if piece:
                    ids += first.get(piece) or first.setdefault(piece, self._piece(piece))
            known[part] = ids
        known.update(zip(odd, self._whole([before + p for p in odd])))

    def _piece(self, piece: str) -> bytes:
        """The ids of characters that the vocabulary's own splitting keeps together."""
        # ASCII letters are their own symbols.
        word = piece[1:] if piece[0] == " " else piece
        if word.isascii() and word.isalpha():
            symbols = word if word is piece else _BLANK_SYMBOL + word
        else:
            symbols = piece.encode().decode("latin-1").translate(_SYMBOLS)
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encodings]


def _only_word_blanks(text: str) -> bool:
    """Whether no blank stands before other white space."""
    return not _BLANK_THEN_SPACE.search(text)


_BLANK_THEN_SPACE = re.compile(r"(?<= )[^\S ]")


def _cuts_before_blanks(settings: dict) -> bool:
    before = settings.get("pre_tokenizer") or {}
    added = [t["content"] for t in settings.get("added_tokens", [])]
    plain = not any(" " in t or s for t, s in zip(added, _strips(settings)))
    return (
        settings.get("normalizer") is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
        and before.get("use_regex", True) and plain
        and not settings.get("truncation") and not settings.get("padding")
    )


def _strips(settings: dict) -> list[bool]:
    return [t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in settings.get("added_tokens", [])]


@lru_cache(maxsize=2)
def encoder(file: str | None = None) -> Encoder:
    """This process's encoder for a tokenizer file; by default the byte-level one in TOKENIZER_DIR."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
