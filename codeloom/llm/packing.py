"""Packing documents into training sequences by best-fit decreasing, repeated where a lower bound shows a gap.

Pieces are dealt to partitions. Each is packed on its own: longest piece first, into the fullest sequence
that still has room. Dual-feasible functions give a number of sequences that no packing of the partition can
go below. A partition that reaches it is done. Partitions with a gap, and sequences left half empty at the end
of a partition, give up their unfilled sequences. Their pieces are dealt anew and packed again, as long as
this saves a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.llm.tokens import encoder
from codeloom.llm.words import text_batches
from codeloom.workspace import cut_lineage

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the encoded documents, each followed by ``end_id``, in pieces of at most ``capacity`` ids.

    Only documents over ``capacity`` are cut; their first piece takes what is left over after whole ones.
    A null text counts as empty, so it still has one piece with the end id. ``start`` counts the ids of the
    document before the piece, and the checksum covers the piece as little-endian 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer_file).encode(batch["text"].to_pylist()), strict=True):
                data = ids + end
                n = len(data) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    crc = zlib.crc32(data[4 * start : 4 * stop])
                    rows.append({"doc_id": doc_id, "piece": piece, "start": start, "length": stop - start, "ids_crc32": crc})
            yield pa.RecordBatch.from_pylist(rows, schema=PIECES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, longest first into the fullest sequence with room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some sequence has room r left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s, used = capacity, used, used + 1
        sequence[i], offset[i] = s, capacity - room
        if left := room - length:
            by_room[left].append(s)
            rooms |= 1 << left
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of sequences.

    For every threshold, a dual-feasible function counts pieces that leave less room than the threshold as a
    whole sequence, ignores pieces below it, and takes the others as they are.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sums = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    above = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])
    t = np.arange(capacity // 2 + 1)
    return int((above[capacity - t + 1] + -(-(sums[capacity - t + 1] - sums[t]) // capacity)).max())


def _pack(pieces: DataFrame, capacity: int, rows: int, turn: int) -> DataFrame:
    """Deal pieces to partitions of about ``rows`` and pack each; ``again`` marks sequences to give up."""
    n = max(1, -(-pieces.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        frame = table.to_pandas(types_mapper=pd.ArrowDtype).sort_values(["doc_id", "piece", "ids_crc32"], kind="stable").reset_index(drop=True)
        lengths = frame["length"].to_numpy(np.int64)
        sequence, offset = best_fit(lengths, capacity)
        used = np.bincount(sequence, weights=lengths)
        gap = len(used) > least_sequences(lengths, capacity)
        again = (used < capacity) if gap else (used < capacity // 2)
        frame["offset"], frame["again"] = offset, again[sequence]
        frame["sequence_id"] = sequence + (((turn << 24) + int(frame["dealt"][0])) << 32)
        return pa.Table.from_pandas(frame.drop(columns="dealt"), preserve_index=False)

    columns = [f"{c} {t}" for c, t in pieces.dtypes]
    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(n)).alias("dealt")
    return pieces.select("*", dealt).groupBy("dealt").applyInArrow(pack, ", ".join([*columns, "offset long", "again boolean", "sequence_id long"]))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``doc_id, piece, start, length, ids_crc32``; offsets leave no gaps.

    Lengths lie between 1 and ``capacity``. Repeated rows are packed as often as they occur. Whole sequences
    need no packing. An empty table stays empty.
    """
    packed, turn = cut_lineage(_pack(cut_lineage(pieces), capacity, rows, 0)), 0
    while True:
        loose = packed.filter("again")
        before = loose.agg(F.count_distinct("sequence_id")).first()[0]
        if before < 2:
            break
        turn += 1
        repacked = cut_lineage(_pack(loose.select(pieces.columns), capacity, rows, turn))
        if repacked.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        packed = packed.filter("not again").unionByName(repacked)
    return packed.drop("again")
