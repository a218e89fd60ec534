"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Patterns find assignments (``password = ...``), access keys and long hexadecimal strings. Other long strings
without white space are candidates. For each, the encoding is inferred from its characters, and four tests
compare it with random text in that encoding: chi-squared tests of its character classes and of how evenly it
uses the alphabet, the number of changes between classes, and the correlation of neighbouring characters.
A secret also has to be unlike ordinary names and words, which rarely change class. The probability of as many
changes in an ordinary name is held against a false-discovery limit for all candidates of a text. The limit is
shared out by weight: longer strings carry more evidence and get more, and strings get less the worse they fit
random text.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_DIGITS, _LOWER, _UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
#: Shares of digits, lower-case letters, upper-case letters and signs in random text of an encoding, and its alphabet.
#: Alphabets of one case are in lower case; ``-`` and ``_`` stand for ``+`` and ``/`` in some.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), (10 / 16, 6 / 16), _DIGITS + "abcdef"),
    (re.compile(r"[A-Z2-7]+"), (6 / 32, 26 / 32), "234567" + _LOWER),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), (10 / 36, 26 / 36), _DIGITS + _LOWER),
    (re.compile(r"[A-Za-z0-9]+"), (10 / 62, 26 / 62, 26 / 62), _DIGITS + _LOWER + _UPPER),
    (re.compile(r"[A-Za-z0-9+/_-]+"), (10 / 64, 26 / 64, 26 / 64, 2 / 64), _DIGITS + _LOWER + _UPPER + "+/"),
)
_SAME_SIGN = str.maketrans("-_", "+/")
#: How often neighbouring characters of ordinary names differ in class.
NAME_CHANGES = 0.12


def _classes(s: str) -> list[int]:
    return [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in s]


def _chi_squared(counts: list[int], shares: Sequence[float]) -> float:
    """Bound on the log probability that random text is at least as far from the expected shares."""
    n, free = sum(counts), len(shares) - 1
    x = sum((c - n * p) ** 2 / (n * p) for c, p in zip(counts, shares, strict=True))
    return 0.0 if x <= free else (free - x + free * math.log(x / free)) / 2


def _normal(deviations: float) -> float:
    """Bound on the log probability of at least so many standard deviations to either side."""
    return min(0.0, math.log(2) - deviations**2 / 2)


def even_use(s: str, alphabet: str) -> float:
    """Whether ``s`` uses all of ``alphabet`` alike, as a log probability; short strings pool characters until each pool expects five."""
    size = len(alphabet)
    pools = max(2, min(size, len(s) // 5))
    # Every pool takes characters from all over the alphabet, so that it does not repeat the test of classes.
    counts = Counter(s.translate(_SAME_SIGN) if size == 64 else s if size == 62 else s.lower())
    pooled = [sum(counts[c] for c in alphabet[k::pools]) for k in range(pools)]
    return _chi_squared(pooled, [len(alphabet[k::pools]) / size for k in range(pools)])


def random_fit(s: str) -> float:
    """The log probability that random text in the encoding of ``s`` fares as badly in the worst of the four tests."""
    shares, alphabet = next((shares, alphabet) for pattern, shares, alphabet in ENCODINGS if pattern.fullmatch(s))
    n, classes = len(s), _classes(s)
    if len(shares) == 2:
        classes = [min(c, 1) for c in classes]
    counts = [classes.count(k) for k in range(len(shares))]
    same = sum((c / n) ** 2 for c in counts)
    changes = sum(a != b for a, b in zip(classes, classes[1:], strict=False))
    runs = (changes - (n - 1) * (1 - same)) / math.sqrt(max(1e-9, (n - 1) * same * (1 - same)))
    codes = [ord(c) for c in s]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False)) / spread if spread else 1.0
    worst = min(_chi_squared(counts, shares), even_use(s, alphabet), _normal(runs), _normal(serial * math.sqrt(n)))
    return min(0.0, worst + math.log(4))


def name_fit(s: str) -> float:
    """The log probability that an ordinary name of this length changes character class as often as ``s``."""
    classes = _classes(s)
    n, changes = len(s) - 1, sum(a != b for a, b in zip(classes, classes[1:], strict=False))
    if changes <= n * NAME_CHANGES:
        return 0.0
    ways = math.lgamma(n + 1) - math.lgamma(changes + 1) - math.lgamma(n - changes + 1)
    first = ways + changes * math.log(NAME_CHANGES) + (n - changes) * math.log1p(-NAME_CHANGES)
    total = part = 1.0
    for k in range(changes, n):
        part *= (n - k) / (k + 1) * NAME_CHANGES / (1 - NAME_CHANGES)
        total += part
        if part <= total * 1e-17:
            break  # the rest is smaller still
    return min(0.0, first + math.log(total))


def find_secrets(text: str | None, false_share: float = 0.01) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind; None counts as an empty text.

    Positions count code points, the end is exclusive. Pattern matches of one kind never overlap. Random
    strings that touch a pattern match are left to it.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    strings = [m for m in _CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for _, a, b in found)]
    total = sum(len(m[0]) for m in strings)
    # Weighted step-up rule: the largest rank whose weighted probability stays under its part of the limit.
    # Weights are a string's share of the length times its fit to random text; they add up to the number of strings at most.
    scored = sorted((name_fit(m[0]) - random_fit(m[0]) - math.log(len(m[0]) * len(strings) / total), m.span()) for m in strings)
    last = max((i for i, (p, _) in enumerate(scored, start=1) if p <= math.log(false_share * i / len(strings))), default=0)
    found += [("random", *span) for _, span in scored[:last]]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch], dtype=object)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the secrets of its whole text; one row per row of ``docs``, empty where none."""
    return docs.select("doc_id", F.pandas_udf(_spans, SPANS)("text").alias("spans"))
