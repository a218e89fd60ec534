"""Exact Jaccard join of documents on word shingles, in a metric space cut into regions.

Jaccard distance is a metric, but two unrelated documents are at distance 1 from each other and from nearly every
third, so whole documents can't serve as the first pivots: all would be equally near. The first cut therefore uses
rare shingles, in two exact steps. A document with too many shingles that no other one has can't link and drops out;
a fixed share of all shingles, chosen by hash, is enough to see that. The others sort their shingles from rare to
common. Two that link have one of their first few in common, and documents with such a shingle share a region.
Passages that many documents quote come last in that order and bring none together.

Inside a region, whole documents are the pivots. Each document belongs to the nearer of two far pivots. Those for
which the pivots are less than two link distances apart lie near the border and go to both sides, which by the
triangle inequality keeps every linked pair together. The sides are cut again until one component is left or
every pair that could link has been measured. Documents with equal sets take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.operators.components import connected_components
from codeloom.llm.words import Words, mix, slices, text_batches
from codeloom.workspace import cut_lineage

#: Documents that one task joins; larger regions are dealt to tasks in pairs of blocks.
REGION = 4000
#: Parts that the shingles are dealt to by hash when those of a single document are counted.
PARTS = 512
#: From this similarity on, whole classes of shingles separate better than single rare ones.
CLASSES_FROM = 90
_SPARE = 2


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, A-Z lower-cased; a text with fewer words is one shingle."""
    for a, b in slices([len(t or "") for t in texts]):
        words = Words(texts[a:b], lower=True)
        shingles = words.sequences(size)
        for i, j in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
            if j - i >= size:
                yield np.unique(shingles[i : j - size + 1])
            elif j > i:
                whole = np.uint64(j - i)
                for h in words.hashes[i:j]:
                    whole = mix(np.array([whole ^ h]))[0]
                yield np.array([whole])
            else:
                yield shingles[:0]


def _sampled(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles are in the share, by lowest hash, that the first cut counts: twice what two linked sets can differ in."""
    return (shingles >> np.uint64(32)) < np.uint64(min(100, 2 * (100 - percent)) * (1 << 32) // 100)


def _deal(sets: list[np.ndarray], percent: int) -> list[bytes]:
    """The sampled shingles of all sets in ``PARTS`` parts, each value with the number of its set in the low half."""
    flat = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) for s in sets])
    taken = _sampled(flat, percent)
    flat, owners = flat[taken], owners[taken]
    part = (flat >> np.uint64(32)) % np.uint64(PARTS)
    order = np.argsort(part, kind="stable")
    values = (flat[order] << np.uint64(32)) | owners[order]
    return [v.tobytes() for v in np.split(values, np.searchsorted(part[order], np.arange(1, PARTS, dtype=np.uint64)))]


def prefix_length(n: int, percent: int) -> int:
    """Of ``n`` shingles in an order common to all sets, how many to keep so that any two linked sets share one."""
    return n * (100 - percent) // 100 + 1


def _level(n: int) -> tuple[int, int]:
    """The size class of a set and the largest size in it; classes grow by half."""
    level, top = 0, 8
    while n > top:
        level, top = level + 1, top * 3 // 2
    return level, top


def region_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets with at least ``percent`` % similarity share one."""
    keys = []
    for level, top in sorted({_level(len(shingles)), _level(len(shingles) * 100 // percent)}):
        differ = 2 * top * (100 - percent) // (100 + percent)  # the most shingles that only one of the two has
        if not differ:
            continue  # only equal sets can link
        n = differ + 1 + _SPARE
        classes = ((shingles >> np.uint64(20)) % np.uint64(n)).astype(np.int64)
        order = np.argsort(classes, kind="stable")
        held, at = np.unique(classes[order], return_index=True)
        content = np.add.reduceat(mix(shingles[order]), at)
        if n - len(held) > _SPARE:  # fewer empty classes can't be all that two sets agree on
            held = np.concatenate([held, np.setdiff1d(np.arange(n), held)])
            content = np.concatenate([content, np.zeros(n - len(content), dtype=np.uint64)])
        keys.append(mix(content + (held * 64 + level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def link_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one in its component of links."""
    leader = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(flat.max() + 1, dtype=np.int32)
    window = 2 * (1 - percent / 100) + 1e-9

    def measure(pivot: int, rows: np.ndarray) -> np.ndarray:
        """Distances from the pivot; sets within reach join its component."""
        own = flat[ends[pivot] - sizes[pivot] : ends[pivot]]
        mark[own] = 1
        common = np.add.reduceat(mark[flat], ends - sizes)[rows]
        mark[own] = 0
        union = sizes[rows] + sizes[pivot] - common
        joined = np.unique(np.append(leader[rows[100 * common >= percent * union]], leader[pivot]))
        if len(joined) > 1:
            leader[np.isin(leader, joined)] = joined[0]
        return 1 - common / union

    regions = [np.arange(len(sets))]
    while regions:
        rows = regions.pop()
        if len(rows) < 2 or (leader[rows] == leader[rows[0]]).all():
            continue
        first, rest = rows[0], rows[1:]
        near = measure(first, rest)
        second = rest[near.argmax()]
        far = measure(second, rest)
        left, right = rest[(near <= far + window) & (rest != second)], rest[(far <= near + window) & (rest != second)]
        # Both pivots are done. If most documents lie near the border, a cut would only double the work.
        regions += [left, right] if len(left) + len(right) < 1.1 * len(rest) else [rest[rest != second]]
    return leader


def similar_documents(docs: DataFrame, percent: int = 90, size: int = 3, region: int = REGION) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their shingle sets of ``size`` words are at least ``percent`` % similar, and the
    component is the smallest doc_id reachable by links. Null and empty texts have no shingles and link with
    nothing. A row without a doc_id takes the component of its set, if any. Other columns are ignored.
    The result is exact at any ``percent``.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = list(shingle_sets(batch.column(1).to_pylist(), size))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_digest(s) if len(s) else None for s in sets], pa.string()),
                "parts": pa.array([_deal(sets, percent), *[None] * (len(sets) - 1)] if sets else [], pa.list_(pa.binary())),
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiled = rows.mapInArrow(profile, "doc_id long, n_shingles long, set_id string, parts array<binary>")
    profiles = cut_lineage(profiled.withColumn("row", F.monotonically_increasing_id()))
    single = F.coalesce("single", F.lit(0))
    able = profiles.join(_single_shingles(profiles), "row", "left").filter(single * 100 <= F.col("n_shingles") * (100 - percent))
    # Rows can share a doc_id, so the number of a row stands for its set.
    first = able.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    classes = cut_lineage(first.select("set_id", "first.doc_id", F.col("first.row").alias("node")))
    members = cut_lineage(rows.join(classes, "doc_id").select("node", "set_id", "text"))
    regions = connected_components(_near_pairs(members, percent, size))
    leaders = connected_components(_links(members, regions, percent, size, region))
    linked = classes.join(leaders, "node")
    found = linked.join(linked.groupBy("component").agg(F.min("doc_id").alias("least")), "component").select("set_id", "least")
    found = classes.join(found, "set_id", "left").select("set_id", F.coalesce("least", "doc_id").alias("component"))
    return profiles.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """One document of each group of similar ones, that with the smallest doc_id, with the columns of ``docs``.

    Rows without a doc_id stay, as do all rows that share the doc_id of one that stays.
    """
    groups = similar_documents(docs, percent, size).filter("doc_id is not null").groupBy(F.col("doc_id").alias("dropped"))
    dropped = groups.agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("all")).filter("all").select("dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def _digest(shingles: np.ndarray) -> str:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest()


def _own_sets(table: pa.Table | pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Node and shingles of each row whose text has the set that the node stands for."""
    nodes, texts, digests = (table.column(c).to_pylist() for c in ("node", "text", "set_id"))
    return ((i, s) for i, s, d in zip(nodes, shingle_sets(texts, size), digests, strict=True) if _digest(s) == d)


def _single_shingles(profiles: DataFrame) -> DataFrame:
    """``row, single``: how many of its sampled shingles no other row has, or fewer where hashes collide."""

    def count(table: pa.Table) -> pa.Table:
        firsts, parts = table.column("first").to_pylist(), [np.frombuffer(p, np.uint64) for p in table.column("part").to_pylist()]
        _, at, times = np.unique(np.concatenate(parts) >> np.uint64(32), return_index=True, return_counts=True)
        at = np.sort(at[times == 1])
        ends = np.searchsorted(at, np.cumsum([len(p) for p in parts]))
        starts = np.cumsum([0, *[len(p) for p in parts]])
        found = [np.bincount((p[at[i:j] - s] & np.uint64(0xFFFFFFFF)).astype(np.int64)) for p, s, i, j in zip(parts, starts, [0, *ends], ends, strict=False)]
        return pa.Table.from_pydict({"first": firsts, "counts": [np.minimum(f, 255).astype(np.uint8).tobytes() for f in found]}, schema=pa.schema([("first", pa.int64()), ("counts", pa.binary())]))

    def add(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c, np.uint8) for c in table.column("counts").to_pylist()]
        total = np.zeros(max(map(len, counts)), dtype=np.int64)
        for c in counts:
            total[: len(c)] += c
        return pa.Table.from_pydict({"row": table.column("first")[0].as_py() + np.arange(len(total)), "single": total})

    dealt = profiles.filter("parts is not null").select(F.col("row").alias("first"), F.posexplode("parts").alias("k", "part"))
    counted = dealt.groupBy("k").applyInArrow(count, "first long, counts binary")
    return counted.groupBy("first").applyInArrow(add, "row long, single long")


def _near_pairs(members: DataFrame, percent: int, size: int) -> DataFrame:
    """``a, b``: pairs that connect all nodes with a rare shingle in common."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = dict(_own_sets(batch, size))
            if percent >= CLASSES_FROM:
                for node, shingles in sets.items():
                    keys = region_keys(shingles, percent).view(np.int64)
                    yield pa.RecordBatch.from_pydict({"node": np.full(len(keys), node), "key": keys, "spare": np.zeros(len(keys), dtype=np.int64)})
                continue
            least = [prefix_length(len(s), percent) for s in sets.values()]
            # Sets are sorted. One with few sampled shingles is filled up with the next hashes.
            taken = [max(n, int(_sampled(s, percent).sum())) for n, s in zip(least, sets.values(), strict=True)]
            if sets:
                yield pa.RecordBatch.from_pydict({
                    "node": np.repeat(np.array(list(sets), dtype=np.int64), taken),
                    "key": np.concatenate([s[:n] for n, s in zip(taken, sets.values(), strict=True)]).view(np.int64),
                    "spare": np.repeat(np.array(taken) - least, taken),
                })

    keyed = members.mapInArrow(spread, "node long, key long, spare long")
    shared = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    # From rare to common, shingles of a single node come first; they take places but bring nothing together.
    common_first = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("key"))
    kept = keyed.join(shared, "key").withColumn("place", F.row_number().over(common_first)).filter("place > spare")
    return kept.filter("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()


def _links(members: DataFrame, regions: DataFrame, percent: int, size: int, region: int) -> DataFrame:
    """``a, b``: links that connect the components of every region."""

    def link(table: pa.Table) -> pa.Table:
        kept = dict(_own_sets(table, size))
        nodes = np.array(sorted(kept), dtype=np.int64)
        leader = nodes[link_region([kept[i] for i in nodes.tolist()], percent)] if len(nodes) else nodes
        return pa.Table.from_pydict({"a": nodes[leader != nodes], "b": leader[leader != nodes]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    blocks = regions.groupBy("component").agg(F.ceil(F.count("*") * 2 / region).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    # A region of one block is one task; of a larger one, every pair of blocks is.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1), lambda j: j != own)))
    dealt = regions.join(blocks, "component").select("component", "node", own.alias("own"), other.alias("other")).select(
        "component", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    return dealt.join(members, "node").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
