"""Subword ids of whole texts, with a memo of words.

A tokenizer that drops white space encodes each white-space-delimited word
on its own, so a text's ids are its words' ids in a row. Natural text repeats
words, and looking up a known word costs a hundredth of encoding it.
"""

from __future__ import annotations

import os
import struct
import unicodedata

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"
MEMO_WORDS = 1_200_000
MEMO_WORD_LENGTH = 48
#: Python's str.split() also splits at these, which Unicode doesn't class as white space.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"

#: Marks that a tokenizer splits from the letters before them.
TRAILING_MARKS = ".,;:!?"
#: Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

_encoders: dict[str, "SubwordEncoder"] = {}


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class SubwordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer itself would."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo: dict[str, bytes] = {}
        marks = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip)]
        self.mark, self.mark_id = marks[-1] if marks else ("", -1)
        self.by_word = bool(marks) and self._plain("a b\n c") == b"".join(map(self._plain, "abc"))
        probes = ["Abc", "caf\u00e9", "Stra\u00dfe,", "cafe\u0301.", "THEN!?"]
        self.by_letters = self.by_word and all(self._letters(w) == self._plain(w) for w in probes)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes | None:
        """The ids of letters with marks after them, straight from the merge table; None for any other word."""
        core = word.rstrip(TRAILING_MARKS)
        plain = core.lower() if core.isascii() else unicodedata.normalize("NFC", core).lower()
        if not plain.isalpha() or "\u03a3" in core:  # a last sigma's lower case depends on its place
            return None
        if plain not in self.memo:
            letters = plain if plain.isascii() else plain.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
            self.memo[plain] = struct.pack(f"<{len(ids)}I", *ids)
        marks = word[len(core) :]
        if marks and marks not in self.memo:
            self.memo[marks] = self._plain(marks)
        return self.memo[plain] + (self.memo[marks] if marks else b"")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call, a special token between them."""
        ids = np.array(self.tokenizer.encode(self.mark.join(words), add_special_tokens=False).ids, "<u4")
        ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)).tolist()
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.memo[word] = raw[4 * start : 4 * end]
            start = end + 1

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(c in text for c in SEPARATOR_CONTROLS) or self.mark in text:
            return self._plain(text)
        words = text.split()
        new = set(words).difference(self.memo)
        if new:
            if max(map(len, new)) > MEMO_WORD_LENGTH:
                return self._plain(text)
            if len(self.memo) + len(new) > MEMO_WORDS:
                self.memo.clear()
                new = set(words)
            rest = []
            for word in new:
                ids = self._letters(word) if self.by_letters else None
                if ids is None:
                    rest.append(word)
                else:
                    self.memo[word] = ids
            if rest:
                self._learn(rest)
        return b"".join(map(self.memo.__getitem__, words))


def encoder(path: str | None = None) -> SubwordEncoder:
    """One encoder per Python worker, kept between its tasks."""
    path = vocabulary_path(path)
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    return _encoders[path]
