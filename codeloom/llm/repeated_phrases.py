"""Removal of passages that repeat across or within documents.

A passage is ``PASSAGE`` consecutive words. Any two equal passages hold the same smallest hashed phrase of
``PHRASE`` words, so only phrases that recur can lie in a passage that does. The steps are:

1. Documents are dealt to shards, and each shard lists the smallest phrase of every passage.
2. Spark confirms the phrases that recur anywhere.
3. Each shard compiles its own confirmed phrases to an Aho-Corasick automaton over words and streams its
   documents through it. It locates every passage whose smallest phrase is confirmed.
4. Spark finds the first document of every located passage.
5. Each shard removes the words of the located passages that also start earlier. It looks at no others.

A shard's automaton never exceeds its own text. A passage that a third of all documents share leaves a shard once,
not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeloom.llm.words import Words, mix, slices

PASSAGE, PHRASE = 20, 6
SHARD_BYTES = 8 << 20


def _ordered(table: pa.Table) -> tuple[list[int | None], list[str | None]]:
    """Documents of a shard by doc_id, nulls first, then by text."""
    order = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if table["doc_id"].null_count == 0 else None
    if order is not None:
        return order["doc_id"].to_pylist(), order["text"].to_pylist()
    rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    return [r[0] for r in rows], [r[1] for r in rows]


def _read(texts: list[str | None]) -> Iterator[tuple[int, Words, np.ndarray]]:
    """The words of a few texts at a time, the number of the first text, and where passages start."""
    for a, b in slices([len(t or "") for t in texts]):
        words = Words(texts[a:b])
        text = np.repeat(np.arange(b - a), np.diff(words.first))
        n = max(0, len(text) - PASSAGE + 1)
        yield a, words, np.flatnonzero(text[:n] == text[PASSAGE - 1 :])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _phrases(table: pa.Table) -> pa.Table:
    """The smallest phrase of every passage of a shard: its hash, a place where it stands, whether there are more."""
    _, texts = _ordered(table)
    width = PASSAGE - PHRASE + 1
    hashes, rows, places = [], [], []
    for first, words, starts in _read(texts):
        if not len(starts):
            continue
        phrases = words.sequences(PHRASE)
        least = np.zeros(len(phrases), dtype=np.uint64)
        least[starts] = _least(phrases, width)[starts]
        chosen = np.zeros(len(phrases), dtype=bool)
        for j in range(width):
            chosen[j:] |= phrases[j:] == least[: len(least) - j]
        at = np.flatnonzero(chosen)
        text = np.searchsorted(words.first, at, side="right") - 1
        hashes.append(phrases[at])
        rows.append(text + first)
        places.append(at - words.first[text])
    if not hashes:
        return pa.Table.from_pydict({"phrase": [], "shard": [], "row": [], "at": [], "twice": []}, schema=PHRASES)
    each, at, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
    return pa.Table.from_pydict({
        "phrase": each.view(np.int64), "shard": np.full(len(each), table["shard"][0].as_py()),
        "row": np.concatenate(rows)[at], "at": np.concatenate(places)[at], "twice": n > 1,
    }, schema=PHRASES)


PHRASES = pa.schema([("phrase", pa.int64()), ("shard", pa.int32()), ("row", pa.int32()), ("at", pa.int32()), ("twice", pa.bool_())])
PASSAGES = pa.schema([("passage", pa.int64()), ("check", pa.int32()), ("doc_id", pa.int64()), ("located", pa.binary())])


def _keys(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A passage's 96 bits: two hashes of its words that mix them differently."""
    whole = words.sequences(PASSAGE)[starts]
    half = words.sequences(PASSAGE // 2)
    return whole.view(np.int64), mix(half[starts] ^ (half[starts + PASSAGE // 2] << np.uint64(1))).astype(np.uint32).view(np.int32)


LETTERS = 6


def _letters(words: Words) -> str:
    """Every word as six letters of a 16-letter alphabet: the automaton is fast where few branches leave a node."""
    return (words.hashes >> np.uint64(40)).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()


def _runs(places: np.ndarray) -> bytes:
    """Ascending numbers as runs of consecutive ones: where each run starts and ends."""
    ends = np.flatnonzero(np.diff(places) != 1)
    first, last = np.concatenate([[0], ends + 1]), np.concatenate([ends, [len(places) - 1]])
    return np.column_stack([places[first], places[last] + 1]).astype(np.int64).tobytes() if len(places) else b""


def _locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    """Every passage of a shard whose smallest phrase is confirmed.

    There is one row per passage with its first document in the shard, and one row without a passage that lists the
    places of all occurrences, counted in words from the start of the shard.
    """
    if not phrases.num_rows or not docs.num_rows:
        return PASSAGES.empty_table()
    ids, texts = _ordered(docs)
    rows, places = phrases["row"].to_numpy(), phrases["at"].to_numpy()
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for first, words, _ in _read(texts):
        letters = _letters(words)
        a, b = np.searchsorted(rows, [first, first + len(words)])
        for at in (LETTERS * (words.first[rows[a:b] - first] + places[a:b])).tolist():
            automaton.add_word(letters[at : at + LETTERS * PHRASE])
    automaton.make_automaton()
    found: list[tuple[np.ndarray, ...]] = []
    passed = 0
    for first, words, starts in _read(texts):
        letters, n = _letters(words), max(0, len(words.hashes) - PHRASE + 1)
        ends = np.fromiter((end for end, _ in automaton.iter(letters)), dtype=np.int64) + 1
        known = np.zeros(n, dtype=bool)
        known[ends[ends % LETTERS == 0] // LETTERS - PHRASE] = True
        if len(starts):
            # A passage can recur only if its smallest phrase does.
            phrases = words.sequences(PHRASE)
            least = _least(phrases, PASSAGE - PHRASE + 1)
            least_known = _least(np.where(known, phrases, np.uint64(0xFFFFFFFFFFFFFFFF)), PASSAGE - PHRASE + 1)
            starts = starts[least[starts] == least_known[starts]]
        text = np.searchsorted(words.first, starts, side="right") - 1
        found.append((*_keys(words, starts), text + first, starts + passed))
        passed += len(words.hashes)
    passage, check, row, places = (np.concatenate(x) for x in zip(*found, strict=True))
    _, once = np.unique(passage, return_index=True)
    firsts = pa.Table.from_pydict({
        "passage": passage[once], "check": check[once], "doc_id": pa.array(ids, pa.int64()).take(pa.array(row[once])),
        "located": pa.nulls(len(once), pa.binary()),
    }, schema=PASSAGES)
    everywhere = pa.Table.from_pydict({"passage": [None], "check": [docs["shard"][0].as_py()], "doc_id": [ids[0]], "located": [_runs(places)]}, schema=PASSAGES)
    return pa.concat_tables([firsts, everywhere])


KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def _located(texts: list[str | None], runs: np.ndarray) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of a few texts at a time, and where the located passages start in them.

    No run reaches from one text into the next, because a text's last words start no passage.
    """
    passed = 0
    for a, b in slices([len(t or "") for t in texts]):
        words = Words(texts[a:b])
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        inside = runs[(runs[:, 0] >= passed) & (runs[:, 0] < passed + len(words.hashes))] - passed
        edges[inside[:, 0]] += 1
        edges[inside[:, 1]] -= 1
        yield words, np.flatnonzero(np.cumsum(edges))
        passed += len(words.hashes)


def _remove(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Drop the words of located passages that start earlier, in this shard or in another.

    ``found`` holds the places of the shard's located passages and names those that a document of another shard has first.
    """
    if not docs.num_rows:
        return pa.Table.from_pydict({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
    ids, texts = _ordered(docs)
    runs = np.frombuffer(b"".join(r for r in found["located"].to_pylist() if r), dtype=np.int64).reshape(-1, 2)
    parts = [_keys(words, starts) for words, starts in _located(texts, runs)]
    passage, check = (np.concatenate(x) for x in zip(*parts, strict=True))
    _, first, same = np.unique(passage, return_index=True, return_inverse=True)
    again = np.ones(len(passage), dtype=bool)
    again[first] = False
    known = np.sort(found["passage"].drop_null().to_numpy())
    if len(known):
        elsewhere = np.isin(passage[first], known)
        again |= elsewhere[same]
    n_words, n_removed, kept, done = [], [], [], 0
    for words, starts in _located(texts, runs):
        drop = starts[again[done : done + len(starts)]]
        done += len(starts)
        cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        cover[drop] += 1
        cover[drop + PASSAGE] -= 1
        left = np.cumsum(cover)[:-1] == 0
        for i, j in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
            n = int(left[i:j].sum())
            own = words.data[words.starts[i] : words.ends[j - 1]].split() if j > i else []
            kept.append(b" ".join(own if n == j - i else [w for w, keep in zip(own, left[i:j].tolist(), strict=True) if keep]).decode())
            n_words.append(j - i)
            n_removed.append(j - i - n)
    return pa.Table.from_pydict({"doc_id": pa.array(ids, pa.int64()), "n_words": n_words, "n_removed": n_removed, "kept_text": kept})


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: every document without the passages that start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; a null doc_id comes first,
    and rows that share a doc_id go by their text. Passages are judged on the input. A null text has no words,
    and texts shorter than a passage stay whole. Kept words are joined by single spaces.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(total // shard_bytes + 1)).cast("int")
    sharded = docs.select(shard.alias("shard"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    phrases = sharded.groupBy("shard").applyInArrow(_phrases, "phrase long, shard int, row int, at int, twice boolean")
    sightings = Window.partitionBy("phrase")
    recurring = phrases.withColumn("n", F.count("*").over(sightings)).filter("n > 1 or twice").select("shard", "row", "at")
    located = sharded.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _locate, "passage long, check int, doc_id long, located binary"
    )
    # A shard names one document per passage and no two shards share a doc_id, so doc_id alone gives the order.
    places = Window.partitionBy("passage", "check").orderBy("doc_id")
    found = located.withColumn("n", F.row_number().over(places)).filter("n > 1 or passage is null").select(shard.alias("shard"), "passage", "located")
    return sharded.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(_remove, KEPT)
