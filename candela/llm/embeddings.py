"""Near-duplicate embeddings by collision-counting projections.

Vectors are projected on many random lines. On each line a vector's window reaches a
fixed distance to both sides; two vectors collide on a line if one lies in the window
centred on the other. Pairs with enough collisions, a number calibrated so that pairs at the
threshold reach it, are verified by their exact cosine. Counting is confined to cells of vectors that lie
on the same side of several further lines, for several sets of lines: windows alone hold a fixed share of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.components import connected_components, spanning_links
from candela.llm.tables import key_groups, split_hot_groups, stored


@dataclass(frozen=True)
class Calibration:
    """How many lines and cells a corpus needs so that few pairs at the threshold are missed."""

    cosine: float
    cell_bits: int
    tables: int
    lines: int
    half_window: float
    collisions: int

    @staticmethod
    def of(vectors: int, cosine: float = 0.95, miss: float = 0.001, lines: int = 24, cell_rows: int = 64) -> Calibration:
        """Cells hold about ``cell_rows`` vectors however many there are; cells and counts each miss a pair at the threshold with probability ``miss``."""
        bits = max(1, math.ceil(math.log2(max(2, vectors / cell_rows))))
        same_cell = (1 - math.acos(cosine) / math.pi) ** bits
        tables = math.ceil(math.log(miss) / math.log(1 - same_cell))
        spread = math.sqrt(2 - 2 * cosine)  # of the difference of two projections
        hit = math.erf(1.5 / math.sqrt(2))
        tail, count = 0.0, -1
        while tail <= miss:
            count += 1
            tail += math.comb(lines, count) * hit**count * (1 - hit) ** (lines - count)
        return Calibration(cosine, bits, tables, lines, 1.5 * spread, count)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Cell number of each unit vector in each table."""
        sides = unit @ np.random.default_rng(1).standard_normal((unit.shape[1], self.tables * self.cell_bits)) > 0
        return sides.reshape(len(unit), self.tables, self.cell_bits) @ (1 << np.arange(self.cell_bits, dtype=np.int64))

    def collided(self, unit: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether each pair of rows shares enough windows."""
        directions = np.random.default_rng(2).standard_normal((unit.shape[1], self.lines))
        counts = np.zeros((len(unit), len(other)), np.uint8)
        for a, b in zip((unit @ directions).T, (other @ directions).T, strict=True):
            counts += np.abs(a[:, None] - b) <= self.half_window
        return counts >= self.collisions


def _unit(raw: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    values = np.frombuffer(b"".join(raw.to_pylist()), np.float64).reshape(-1, size)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def packed_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector as bytes); the vector is null if it has no direction.

    That is so for null, empty and zero vectors and those with a null or non-finite component. Vectors are scaled by
    their largest component, so very large or small ones keep their direction.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch["embedding"]:
                values = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0)
                top = np.abs(values).max(initial=0)
                packed.append((values / top + 0.0).tobytes() if 0 < top < np.inf else None)
            yield pa.record_batch({"vec_id": batch["vec_id"], "vector": pa.array(packed, pa.binary())})

    columns = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return columns.mapInArrow(pack, "vec_id long, vector binary")


def near_vectors(vectors: DataFrame, calibration: Calibration, max_group: int = 1024) -> DataFrame:
    """(a, b, n) for vectors with links: n counts linked rows of other vectors, b is a vector that a is connected to.

    A pair that shares several cells is counted in the first of them only. Cells of more than ``max_group`` vectors are
    compared in parts.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.fromiter((len(x.as_py()) // 8 for x in batch["vector"]), np.int64, len(batch))
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                cells = calibration.cells(_unit(rows["vector"], size))
                for table in range(calibration.tables):
                    yield pa.record_batch({"id": rows["id"], "copies": rows["copies"], "vector": rows["vector"], "table": pa.array(np.full(len(rows), table), pa.int32()),
                                           "size": pa.array(np.full(len(rows), size), pa.int32()), "cell": cells[:, table]})

    def compare(group: pa.Table) -> pa.RecordBatch:
        ids, copies, part = (group[c].to_numpy() for c in ("id", "copies", "part"))
        size, table, low, high = (group[c][0].as_py() for c in ("size", "table", "part_a", "part_b"))
        unit = _unit(group["vector"], size)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        near = calibration.collided(unit[left], unit[right])
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        first = a < b if low == high else np.ones(len(a), bool)
        a, b = a[first], b[first]
        linked = np.concatenate([np.einsum("ij,ij->i", unit[a[i : i + 65536]], unit[b[i : i + 65536]]) >= calibration.cosine for i in range(0, len(a), 65536)] or [np.empty(0, bool)])
        a, b = a[linked], b[linked]
        if table and len(a):
            cells = calibration.cells(unit)[:, :table]
            new = np.ones(len(a), bool)
            for earlier in cells.T:
                new &= earlier[a] != earlier[b]
            a, b = a[new], b[new]
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        member, root = spanning_links(a, b, len(ids))
        to = np.arange(len(ids))
        to[member] = root
        some = np.flatnonzero(n)
        return pa.record_batch({"a": ids[some], "b": ids[to[some]], "n": n[some].astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (compare(group) for group in key_groups(batches, "unit") if len(group) > 1)

    cells = vectors.mapInArrow(place, "id long, copies long, vector binary, table int, size int, cell long")
    units = split_hot_groups(cells, ["table", "size", "cell"], "id", max_group).withColumn("unit", F.xxhash64("table", "size", "cell", "part_a", "part_b"))
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(count, "a long, b long, n long")


def embedding_groups(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Near-duplicate groups, one row per input row: (vec_id, n_links, component_id, kept).

    Vectors link if their cosine, in double precision, is at least ``cosine``. n_links counts the other rows linked
    directly, component_id is the smallest vec_id reachable over links, itself included, and kept marks the
    row with that id. Vectors without a direction link with nothing; so do rows with a null vec_id, whose component is null.
    An empty table gives no rows.
    """
    rows = stored(packed_vectors(embeddings), "vectors")
    vectors = stored(rows.dropna().groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = stored(near_vectors(vectors, Calibration.of(vectors.count(), cosine)), "vector-links")
    components = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = (vectors.join(links, F.col("id") == F.col("a"), "left").join(components, F.col("id") == F.col("node"), "left")
              .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    known = F.col("vec_id").isNotNull()
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
