"""Shortest paths from many vertices at once, as matrices of vertices by sources.

Sources are dealt to parts and vertices to blocks. One row of the state holds, for one part and one block, how many
shortest paths lead from each source to each vertex, and over how many links. A step multiplies every such matrix by the
links that leave its block; the products meet at the blocks that the links lead to. So a task holds a few matrices of
bounded size however large the graph is, and no row is made for a single source and link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.workspace import cut_lineage

#: About how many sources a part has, how many vertices a block has, and how many links are multiplied at once.
PART_SOURCES = 64
BLOCK_VERTICES = 8192
GROUP_LINKS = 50_000

STATE = "part int, block int, sources int, hops binary, paths binary, passed binary, grew boolean"
_SENT = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("at", pa.binary()), ("sums", pa.binary())])


def _matrix(state: pa.Table, name: str, kind: str = "<f8") -> np.ndarray:
    return np.frombuffer(state[name][0].as_py(), dtype=kind).reshape(-1, state["sources"][0].as_py())


def _replaced(state: pa.Table, grew: bool, **matrices: np.ndarray) -> pa.Table:
    for name, matrix in matrices.items():
        state = state.set_column(state.column_names.index(name), name, pa.array([matrix.tobytes()], pa.binary()))
    return state.set_column(state.column_names.index("grew"), "grew", pa.array([grew]))


class PathSearch:
    """Breadth-first searches over ``links(src, dst)``, which has both directions of every link."""

    def __init__(self, links: DataFrame, n_vertices: int):
        blocks = -(-n_vertices // BLOCK_VERTICES)
        block = F.pmod(F.xxhash64("package"), F.lit(blocks)).cast("int")
        place = F.row_number().over(Window.partitionBy("block").orderBy("package")) - 1
        self.vertices = cut_lineage(links.select(F.col("src").alias("package")).distinct().withColumn("block", block).withColumn("at", place))
        start = self.vertices.select(F.col("package").alias("src"), "block", F.col("at").alias("start"))
        end = self.vertices.select(F.col("package").alias("dst"), F.col("block").alias("to_block"), F.col("at").alias("end"))
        groups = 1 + links.count() // (GROUP_LINKS * blocks * blocks)
        placed = links.join(start, "src").join(end, "dst").withColumn("group", F.pmod(F.xxhash64("dst"), F.lit(groups)))
        pairs = F.array_sort(F.collect_list(F.struct("end", "start"))).alias("links")
        self.links = cut_lineage(placed.groupBy("block", "to_block", "group").agg(pairs).drop("group"))
        self.blocks = blocks

    def _step(self, state: DataFrame, parts: int, level: int, back: bool) -> DataFrame:
        """Send values of the vertices at ``level`` over all links and take them in one level further, or one level back."""

        def send(state: pa.Table, links: pa.Table) -> pa.Table:
            if not len(state) or not len(links):
                return _SENT.empty_table()
            reached, paths = _matrix(state, "hops", "<i4") == level, _matrix(state, "paths")
            if not reached.any():
                return _SENT.empty_table()
            values = np.where(reached, paths, 0.0)
            if back:
                values = np.divide(1 + _matrix(state, "passed"), paths, out=np.zeros_like(paths), where=reached)
            ends, sums = [], []
            for pairs in links["links"]:
                end, start = (column.to_numpy() for column in pairs.values.flatten())
                first = np.flatnonzero(np.diff(end, prepend=-1))
                ends.append(end[first].astype("<i4").tobytes())
                sums.append(np.add.reduceat(values[start], first, axis=0).tobytes())
            part = pa.array([state["part"][0].as_py()] * len(links), pa.int32())
            return pa.table([part, links["to_block"].cast(pa.int32()), pa.array(ends, pa.binary()), pa.array(sums, pa.binary())], schema=_SENT)

        def take(state: pa.Table, sent: pa.Table) -> pa.Table:
            hops, paths = _matrix(state, "hops", "<i4"), _matrix(state, "paths")
            total = np.zeros_like(paths)
            for at, sums in zip(sent["at"], sent["sums"], strict=True):
                total[np.frombuffer(at.as_py(), "<i4")] += np.frombuffer(sums.as_py(), "<f8").reshape(-1, paths.shape[1])
            if back:
                return _replaced(state, False, passed=np.where(hops == level - 1, paths * total, _matrix(state, "passed")))
            new = (hops < 0) & (total > 0)
            return _replaced(state, bool(new.any()), hops=np.where(new, level + 1, hops).astype("<i4"), paths=np.where(new, total, paths))

        tasks = parts * self.blocks
        state = state.repartition(tasks, "part", "block")
        copies = self.links.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(tasks, "part", "block")
        sent = state.groupBy("part", "block").cogroup(copies.groupBy("part", "block")).applyInArrow(send, "part int, block int, at binary, sums binary")
        sent = sent.repartition(tasks, "part", "block")
        return cut_lineage(state.groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInArrow(take, STATE))

    def passed(self, sources: DataFrame, n_sources: int) -> DataFrame:
        """``package, passed``: the shares of shortest paths from ``sources(package)`` that pass through each vertex, summed.

        Brandes (2001): count paths level by level, then hand shares back from the farthest level to the nearest.
        """
        parts = max(1, -(-n_sources // PART_SOURCES))
        part = F.pmod(F.xxhash64("package", F.lit(1)), F.lit(parts)).cast("int").alias("part")
        members = self.vertices.join(sources.select("package"), "package", "left_semi").groupBy(part).agg(
            F.array_sort(F.collect_list(F.struct("block", "at"))).alias("members")
        )
        sizes = self.vertices.groupBy("block").agg(F.count(F.lit(1)).alias("size"))

        def begin(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    hops = np.full((row["size"], len(row["members"])), -1, dtype="<i4")
                    for i, source in enumerate(row["members"]):
                        if source["block"] == row["block"]:
                            hops[source["at"], i] = 0
                    paths = (hops == 0).astype("<f8")
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([row["part"]], pa.int32()), "block": pa.array([row["block"]], pa.int32()), "sources": pa.array([hops.shape[1]], pa.int32()),
                        "hops": [hops.tobytes()], "paths": [paths.tobytes()], "passed": [np.zeros_like(paths).tobytes()], "grew": [True],
                    })

        def sums(batches):
            for batch in batches:
                for i in range(len(batch)):
                    state = pa.Table.from_batches([batch.slice(i, 1)])
                    total = _matrix(state, "passed").sum(axis=1)
                    yield pa.RecordBatch.from_pydict({"block": pa.array([state["block"][0].as_py()] * len(total), pa.int32()), "at": pa.array(np.arange(len(total)), pa.int32()), "passed": total})

        state, level = cut_lineage(members.crossJoin(sizes).repartition(parts * self.blocks, "part", "block").mapInArrow(begin, STATE)), 0
        while not state.where("grew").isEmpty():
            state, level = self._step(state, parts, level, back=False), level + 1
        for farthest in range(level - 1, 1, -1):
            state = self._step(state, parts, farthest, back=True)
        shares = state.mapInArrow(sums, "block int, at int, passed double").groupBy("block", "at").agg(F.sum("passed").alias("passed"))
        return self.vertices.join(shares, ["block", "at"]).select("package", "passed")
