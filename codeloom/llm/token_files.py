"""Token ids in binary shards with keyed access through a minimal perfect hash.

A shard is one row of a Parquet table: the ids of consecutive documents as one raw payload, where each
document ends, and an index from document key to position. The index has no collisions and no free slots: a
key hashes into a bit table, and keys that meet there go on to the next, smaller table. The number of set bits
before a key's bit is its slot. The slot holds a fingerprint, which tells unknown keys apart, and the position.
Looking up a key takes the same few steps however many documents a shard holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeloom.llm.tokens import ID_TYPE, encoder
from codeloom.llm.words import mix, text_batches
from codeloom.workspace import cut_lineage

SHARD = pa.schema([
    ("shard", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_ids", pa.int64()),
    ("id_type", pa.string()), ("ids", pa.binary()), ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("bits", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("positions", pa.binary()),
])
SHARD_DDL = (
    "shard long, first_key long, last_key long, n_ids long, id_type string, ids binary, keys array<long>, "
    "ends array<long>, bits array<binary>, fingerprints binary, positions binary"
)


#: Seed of the fingerprints, beyond any number of bit tables.
FINGERPRINT = 1 << 20


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(2 * seed + 1))


class KeyIndex:
    """Position by key; ``bits`` are the bit tables, ``fingerprints`` and ``positions`` go by slot."""

    def __init__(self, bits: list[np.ndarray], fingerprints: np.ndarray, positions: np.ndarray):
        self.bits, self.fingerprints, self.positions = bits, fingerprints, positions
        self.before = [np.cumsum(b) - b for b in bits]
        self.first = np.cumsum([0, *(int(b.sum()) for b in bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct keys by their position in ``keys``."""
        bits, left = [], keys
        while len(left):
            at = _hash(left, len(bits)) % np.uint64(len(left))
            counts = np.bincount(at.astype(np.int64), minlength=len(left))
            bits.append((counts == 1).astype(np.int64))
            left = left[counts[at.astype(np.int64)] > 1]
        index = cls(bits, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int32))
        slots = index._slots(keys)
        index.fingerprints[slots] = _hash(keys, FINGERPRINT).astype(np.uint32)
        index.positions[slots] = np.arange(len(keys))
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no table has its bit set."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.bits):
            at = (_hash(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at] == 1
            slots[open_[hit]] = self.first[level] + self.before[level][at[hit]]
            open_ = open_[~hit]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 for keys whose fingerprint differs."""
        slots = self._slots(keys)
        if not len(self.positions):
            return slots
        known = (slots >= 0) & (self.fingerprints[slots] == _hash(keys, FINGERPRINT).astype(np.uint32))
        return np.where(known, self.positions[slots], -1)


def _distinct(keys: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of an ascending list with nulls first, and where each begins."""
    nulls = keys.count(None)
    values, at = np.unique(np.array(keys[nulls:], dtype=np.int64), return_index=True)
    return values, at + nulls


def _shard(number: int, keys: list[int | None], ids: list[bytes], id_type: str) -> pa.RecordBatch:
    flat = np.frombuffer(b"".join(ids), dtype=ID_TYPE)
    values, begins = _distinct(keys)
    index = KeyIndex.build(values)
    row = {
        "shard": number, "first_key": keys[0], "last_key": keys[-1], "n_ids": len(flat), "id_type": id_type,
        "ids": flat.astype(id_type).tobytes(), "keys": keys, "ends": np.cumsum([len(i) // 4 for i in ids]).tolist(),
        "bits": [np.packbits(b.astype(bool)).tobytes() + len(b).to_bytes(8, "little") for b in index.bits],
        "fingerprints": index.fingerprints.tobytes(), "positions": begins[index.positions].astype("<i4").tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], schema=SHARD)


def _index(shard: dict) -> KeyIndex:
    bits = [np.unpackbits(np.frombuffer(b[:-8], np.uint8), count=int.from_bytes(b[-8:], "little")).astype(np.int64) for b in shard["bits"]]
    return KeyIndex(bits, np.frombuffer(shard["fingerprints"], np.uint32), np.frombuffer(shard["positions"], "<i4"))


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, shard_chars: int = 4 << 20) -> None:
    """Encode the whole text of every document, append ``end_id``, and write shards in ascending order of ``doc_id``.

    A null text counts as empty. Documents without a doc_id come first and are left out of the index; of
    documents that share one, the index leads to the first. An empty table gives a table without shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        id_type = "<u2" if tokens.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else ID_TYPE
        end = np.array([end_id], dtype=ID_TYPE).tobytes()
        number, keys, ids, chars = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in text_batches(batches):
            texts = batch["text"].to_pylist()
            for key, text, encoded in zip(batch["doc_id"].to_pylist(), texts, tokens.encode(texts), strict=True):
                if chars > shard_chars and (key is None or key != keys[-1]):
                    yield _shard(number, keys, ids, id_type)
                    number, keys, ids, chars = number + 1, [], [], 0
                keys.append(key)
                ids.append(encoded + end)
                chars += len(text or "")
        if keys:
            yield _shard(number, keys, ids, id_type)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_DDL).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document of the shards, found through the index of its shard."""
    for batch in batches:
        for shard in batch.to_pylist():
            keys, ends = shard["keys"], np.array(shard["ends"], dtype=np.int64)
            values, begins = _distinct(keys)
            at = np.arange(len(keys))
            at[begins] = _index(shard).find(values)
            ids = np.frombuffer(shard["ids"], dtype=shard["id_type"]).astype(ID_TYPE)
            starts = np.where(at > 0, ends[at - 1], 0)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard["shard"]] * len(keys), pa.int64()), "doc_id": pa.array(keys, pa.int64()), "begin": starts,
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends[at], strict=True)], pa.binary()),
            })


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids as little-endian 32-bit integers, and how many ids precede them in all shards."""
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a few numbers per shard
    bases = cut_lineage(shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")))
    documents = shards.mapInArrow(_documents, "shard long, doc_id long, begin long, ids binary")
    return documents.join(bases, "shard").select("doc_id", (F.col("base") + F.col("begin")).alias("start"), "ids")


def find_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``doc_id, ids`` of the given keys; unknown keys have no row. Only shards whose key range holds a key are read."""
    wanted = np.unique(np.array(keys, dtype=np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                at = _index(shard).find(wanted)
                known = at >= 0
                ends, ids = shard["ends"], np.frombuffer(shard["ids"], dtype=shard["id_type"]).astype(ID_TYPE)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(wanted[known], pa.int64()),
                    "ids": pa.array([ids[ends[p - 1] if p else 0 : ends[p]].tobytes() for p in at[known]], pa.binary()),
                })

    within = F.exists(F.array(*[F.lit(int(k)) for k in wanted]), lambda k: k.between(F.coalesce("first_key", F.lit(-(1 << 63))), F.col("last_key")))
    return spark.read.schema(SHARD_DDL).parquet(path).filter(within).mapInArrow(find, "doc_id long, ids binary")
