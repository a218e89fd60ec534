"""Words and word sequences of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. These separators are single bytes in UTF-8, so texts are cut into words on their bytes, without a
Python step per word. Operators use the hashes to find candidates and compare whole content afterwards
wherever a collision could change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[~_IS_WORD] = 0
_VALUES_LOWER = _VALUES.copy()
_VALUES_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(MULTIPLIER, 5 << 19), _powers(_INVERSE, 5 << 19)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of a list of texts.

    ``hashes`` has one value per word; the words of text ``i`` are ``first[i]`` up to ``first[i + 1]``.
    ``starts`` and ``ends`` are their byte positions in ``data``, which holds all texts. None counts as an
    empty text. With ``lower``, A-Z hash like a-z.
    """

    def __init__(self, texts: list[str | None], lower: bool = False):
        encoded = [b"" if t is None else t.encode() for t in texts]
        self.data = b" ".join([*encoded, b""])
        raw = np.frombuffer(self.data, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = _IS_WORD[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self._values = _VALUES_LOWER if lower else _VALUES
        self.hashes = self._hash(raw)

    def _hash(self, raw: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        n = len(raw)
        up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(MULTIPLIER, n), _powers(_INVERSE, n))
        sums = np.add.reduceat(self._values[raw] * up[:n], self.starts)
        return mix(sums * down[self.starts])

    def prefixes(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes of each word; shorter words count whole."""
        if not len(self.starts):
            return self.hashes
        stops = np.minimum(self.starts + size, self.ends)
        raw = np.frombuffer(self.data, dtype=np.uint8)
        up, down = (_UP, _DOWN) if len(raw) <= len(_UP) else (_powers(MULTIPLIER, len(raw)), _powers(_INVERSE, len(raw)))
        sums = np.add.reduceat(self._values[raw] * up[: len(raw)], np.ravel(np.column_stack([self.starts, stops])))[::2]
        return mix(sums * down[self.starts] + np.uint64(size))

    def sequences(self, size: int) -> np.ndarray:
        """A hash for the ``size`` words that start at each word, also across texts; use ``n_sequences``."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.zeros(n, dtype=np.uint64)
        for j in range(size):
            out *= MULTIPLIER
            out += self.hashes[j : j + n]
        return mix(out)

    def __len__(self) -> int:
        return len(self.first) - 1


def slices(lengths: list[int], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``most`` characters, so that arrays stay small; longer texts stand alone."""
    start = size = 0
    for i, n in enumerate(lengths):
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about two million bytes of text; Python then never holds more at once."""
    for batch in batches:
        for a, b in slices(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            yield batch.slice(a, b - a)
