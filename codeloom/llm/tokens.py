"""Token ids of texts, encoded piece by piece with a cache.

A byte-level tokenizer splits text before it looks anything up. Where a single space or line end stands
between two non-blanks, it never joins what lies before it to what follows, nor a line end to the next word.
Texts are cut there and each distinct piece is encoded once, which gives the same ids as encoding the whole text, several times faster. Tokenizers that
work otherwise encode whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from codeloom.llm.words import Words

ID_TYPE = "<u4"
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")
_OTHER_BLANK = re.compile(r"[^\S \n]|\0")
_OTHER_ASCII_BLANKS = "\0\t\v\f\r\x1c\x1d\x1e\x1f"


def _even(text: str) -> bool:
    """Whether the text is made of words between single spaces or line ends."""
    if not text or text[0] in " \n" or text[-1] in " \n" or any(two in text for two in ("  ", " \n", "\n ", "\n\n")):
        return False
    if text.isascii():
        return not any(blank in text for blank in _OTHER_ASCII_BLANKS)
    return not _OTHER_BLANK.search(text)


class KnownWords:
    """Ids of words by the hash of the word: those of ``hashes[i]`` are ``sizes[i]`` values of ``ids`` from ``begins[i]`` on."""

    def __init__(self):
        self.hashes, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=ID_TYPE)
        self.begins, self.sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 for unknown ones."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        order = np.argsort(hashes)
        sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes[order])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), dtype=ID_TYPE)])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.begins, self.sizes = np.insert(self.begins, at, begins[order]), np.insert(self.sizes, at, sizes[order])

    def keep(self, hashes: np.ndarray) -> None:
        """Forget all words but those of ``hashes``."""
        at = np.sort(self.find(hashes))
        at = at[at >= 0]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        self.ids = self.ids[np.repeat(self.begins[at] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.hashes, self.begins, self.sizes = self.hashes[at], ends - sizes, sizes


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_pieces = max_pieces
        self.pieces: dict[str, bytes] = {}
        self.known = KnownWords()
        kind = self.tokenizer.pre_tokenizer
        cuts = self.tokenizer.normalizer is None and type(kind).__name__ == "ByteLevel" and kind.use_regex and not kind.add_prefix_space

        self.cuts = cuts
        if cuts:
            # Letters alone are never split before the merges, so a plain line split serves for whole lists of words.
            self.letters = Tokenizer.from_file(tokenizer_file)
            self.letters.pre_tokenizer = Sequence([CharDelimiterSplit("\n"), ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.tokenizer.get_vocab()
            self.id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
            self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=ID_TYPE).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces. Words go in one call; the bytes that each id stands for tell where a word ends."""
        words = [p for p in pieces if p.removeprefix(" ").isalpha()]
        if words:
            ids = self.letters.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype=ID_TYPE)
            ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
            data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.pieces.update(zip(words, (data[a:b] for a, b in pairwise(cuts)), strict=True))
        rest = list(pieces.difference(self.pieces))
        self.pieces.update(zip(rest, self._encode(rest), strict=True))

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        if len(self.pieces) > self.max_pieces:
            self.pieces = {}
        self._learn(set(pieces).difference(self.pieces))
        return list(map(self.pieces.__getitem__, pieces))

    def _encode_words(self, words: Words, at: np.ndarray, before: np.ndarray) -> list[bytes]:
        """The ids of the words at the positions ``at``, each with the blank before it."""
        text, spaced = words.data, before[at] == ord(" ")
        spans = zip((words.starts[at] - spaced).tolist(), words.ends[at].tolist(), strict=True)
        pieces = [text[a:b].decode() for a, b in spans]
        # A full stop or comma after a letter is a piece of its own, and so is a line end before a word.
        stops = [i for i, p in enumerate(pieces) if p[-1] in ".," and p[-2:-1].isalpha()]
        marks = self._lookup([pieces[i][-1] for i in stops])
        for i in stops:
            pieces[i] = pieces[i][:-1]
        ids = self._lookup(pieces)
        for i, mark in zip(stops, marks, strict=True):
            ids[i] += mark
        line_end = self._lookup(["\n"])[0]
        for i in np.flatnonzero(before[at] == ord("\n")):
            ids[i] = line_end + ids[i]
        return ids

    def _encode_even(self, texts: list[str]) -> list[bytes]:
        """Encode texts of evenly spaced words: each new word once, then the ids of all words by one gather."""
        words = Words(texts)
        before = np.frombuffer(words.data, dtype=np.uint8)[words.starts - 1]
        before[words.first[:-1]] = 0
        codes, hashes = pd.factorize(words.hashes + before)
        new = np.flatnonzero(self.known.find(hashes) < 0)
        if len(new):
            at = np.zeros(len(hashes), dtype=np.int64)
            at[codes[::-1]] = np.arange(len(codes))[::-1]
            if len(self.known.hashes) + len(new) > self.max_pieces:
                self.known.keep(hashes)
            self.known.add(hashes[new], self._encode_words(words, at[new], before))
        slots = self.known.find(hashes)
        sizes, begins = self.known.sizes[slots], self.known.begins[slots]
        each = sizes[codes]
        ends = np.cumsum(each)
        out = self.known.ids[np.repeat(begins[codes] - ends + each, each) + np.arange(ends[-1])]
        bounds = np.concatenate([[0], ends])[words.first].tolist()
        return [out[a:b].tobytes() for a, b in pairwise(bounds)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; None counts as an empty text."""
        if not self.cuts:
            return self._encode([t or "" for t in texts])
        out = [b""] * len(texts)
        even = [i for i, t in enumerate(texts) if t and _even(t)]
        if even:
            for i, ids in zip(even, self._encode_even([texts[i] for i in even]), strict=True):
                out[i] = ids
        for i in set(range(len(texts))).difference(even):
            out[i] = b"".join(self._lookup(_CUT.split(texts[i]))) if texts[i] else b""
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker and file, so its cache outlives a task."""
    return Encoder(tokenizer_file)
