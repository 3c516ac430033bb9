"""Near-duplicate embeddings through spherical-cap filters, and their exact links.

A filter is a direction on the unit sphere; a vector passes it if their inner product exceeds a
threshold. The directions form a product code: each joins one codeword for the first half of the
components with one for the second half, so a vector's passing directions can be listed from its
products with the few codewords. Similar vectors pass common filters, dissimilar ones hardly ever.
Filters first gather short sketches of the vectors, which rule out most links for certain; whole
vectors follow only to filters where a link is possible, and are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.cells import in_blocks, join_labels, whole_cells
from gridledger.llm.components import connected_components
from gridledger.llm.scratch import written


class CapFilters:
    """Directions of a product code, ``codewords`` squared of them, for vectors of one length.

    A vector's cap threshold is its inner product with its ``passes``-th nearest direction, so
    every vector passes equally many filters wherever it lies.
    """

    def __init__(self, size: int, codewords: int = 1024, passes: int = 32, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.cut, self.passes = (size + 1) // 2, passes
        # A random rotation first: it spreads what single components hold over both halves.
        self.turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        codes = rng.standard_normal((size, codewords))
        self.codes = [half / np.maximum(np.linalg.norm(half, axis=0), 1e-300) for half in (codes[:self.cut], codes[self.cut:])]
        # The i-th best codeword of one half and the j-th of the other are beaten by i * j - 1 other pairs.
        self.ranks = np.array([(i, j) for i in range(passes) for j in range(passes) if (i + 1) * (j + 1) <= passes]).T

    def passed(self, units: np.ndarray) -> np.ndarray:
        """The filters that each unit vector passes, one row per vector."""
        turned = units @ self.turn
        sums, names = 0.0, 0
        for part, code, rank in zip((turned[:, :self.cut], turned[:, self.cut:]), self.codes, self.ranks):
            scores = part @ code
            best = _highest(scores, self.passes)
            sums = sums + np.take_along_axis(scores, best, 1)[:, rank]
            names = names * code.shape[1] + best[:, rank]
        return np.take_along_axis(names, _highest(sums, self.passes), 1)


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of each row's ``count`` highest scores, highest first."""
    best = np.sort(np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[:, :count], axis=1)
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1)


def _slices(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[i:i + size] for i in range(0, len(rows), size))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows, in double precision."""
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def sketches(units: np.ndarray) -> np.ndarray:
    """Unit vectors in four bits a component, as rows of bytes that begin with their step and greatest error."""
    step = (np.abs(units).max(axis=1) / 7).astype(np.float32)
    whole = np.clip(np.rint(units / step[:, None]), -7, 7)
    error = np.linalg.norm(units - whole * step[:, None], axis=1) * (1 + 1e-6) + 1e-6
    digits = np.pad(whole + 8, ((0, 0), (0, whole.shape[1] % 2)), constant_values=8).astype(np.uint8)
    return np.hstack([np.stack([step, error.astype(np.float32)], axis=1).view(np.uint8), digits[:, ::2] * 16 + digits[:, 1::2]])


def bounding(rows: np.ndarray) -> np.ndarray:
    """Vectors whose inner products, less one, are never below the cosines of the vectors behind two sketches.

    With errors e and f, a cosine exceeds the product of the rounded vectors by e + f + e * f at
    most, which is (1 + e) * (1 + f) - 1: one more component each.
    """
    step, error = np.ascontiguousarray(rows[:, :8]).view(np.float32).astype(np.float64).T
    digits = np.stack([rows[:, 8:] >> 4, rows[:, 8:] & 15], axis=2).reshape(len(rows), -1)
    return np.hstack([(digits - 8.0) * step[:, None], 1 + error[:, None]])


def _near_pairs(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one group whose inner product is ``least`` or more: small groups side by side, large ones by matrix product."""
    small = ends - starts <= 32
    end = np.repeat(np.where(small, ends, starts), ends - starts)
    row, gap = np.arange(len(rows)), 1
    while len(row := row[row + gap < end[row]]):
        for some in _slices(row, 50_000):
            near = np.einsum("ij,ij->i", rows[some], rows[some + gap]) >= least
            yield some[near], some[near] + gap
        gap += 1
    for start, stop in zip(starts[~small], ends[~small]):
        for i in range(start, stop, 512):
            a, b = np.nonzero(np.triu(rows[i:min(i + 512, stop)] @ rows[i:stop].T >= least, 1))
            yield a + i, b + i


def _pairs_in_cells(table: pa.Table, rows: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs of rows that are to be compared, from a table sorted by cell and blocks."""
    cell, block, low, high = (table[c].to_numpy() for c in ("cell", "block", "low", "high"))
    bounds = np.flatnonzero((np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    for a, b in _near_pairs(rows, np.append(0, bounds), np.append(bounds, len(rows)), least):
        apart = (low[a] == high[a]) | (block[a] != block[b])
        yield a[apart], b[apart]


def _filters_of(filters: CapFilters):
    """The filters that each vector passes, one row each, with its sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                table = pa.Table.from_batches([batch.slice(start, 1000)])
                units = _units(_matrix(table["vector"]))
                passed, coarse = filters.passed(units), sketches(units)
                ids = np.repeat(table["vec_id"].to_numpy(), passed.shape[1])
                ends = np.arange(len(ids) + 1, dtype=np.int32) * coarse.shape[1]
                held = pa.py_buffer(np.repeat(coarse, passed.shape[1], axis=0))
                sketch = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), held])
                yield from pa.table({"vec_id": ids, "cell": passed.ravel(), "sketch": sketch}).to_batches(10_000)

    return run


def _possible_links(least_cosine: float):
    """Rows, sorted by filter, whose sketch doesn't rule out a link to another row of the filter."""
    def compare(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
        possible = np.zeros(len(table), bool)
        for a, b in _pairs_in_cells(table, bounding(rows), least_cosine + 1):
            possible[a] = possible[b] = True
        return table.select(["cell", "vec_id", "block", "low", "high"]).filter(pa.array(possible))

    return whole_cells(compare)


def _links_in_filters(filters: CapFilters, least_cosine: float):
    """How many vectors each row is linked to, and links that connect them all, from rows sorted by filter.

    Two vectors may meet in several filters; they are counted in the first that both pass.
    """
    def meet_first(lists: np.ndarray, a: np.ndarray, b: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Whether no earlier filter than ``cell`` is passed by both rows of a pair; ``lists`` are in order.

        Near rows pass mostly the same filters, so few steps along the lists settle most pairs.
        """
        first, left = np.ones(len(a), bool), np.arange(len(a))
        for place in range(lists.shape[1]):
            left = left[lists[a[left], place] < cell[left]]
            met = (lists[b[left]] == lists[a[left], place, None]).any(axis=1)
            first[left[met]] = False
            left = left[~met]
        return first

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, cell = (table[c].to_numpy() for c in ("vec_id", "copies", "cell"))
        units, labels, links = _units(_matrix(table["vector"])), np.arange(len(ids)), np.zeros(len(ids), np.int64)
        lists, listed = np.zeros((len(ids), filters.passes), np.int64), np.zeros(len(ids), bool)
        for a, b in _pairs_in_cells(table, units, least_cosine):
            join_labels(labels, a, b)
            linked = np.zeros(len(ids), bool)
            linked[a] = linked[b] = True
            for rows in _slices(np.flatnonzero(linked & ~listed), 1000):
                lists[rows], listed[rows] = np.sort(filters.passed(units[rows]), axis=1), True
            for i, j in zip(_slices(a, 50_000), _slices(b, 50_000)):
                first = meet_first(lists, i, j, cell[i])
                np.add.at(links, i[first], copies[j[first]])
                np.add.at(links, j[first], copies[i[first]])
        some = np.flatnonzero((links > 0) | (labels != np.arange(len(ids))))
        return pa.table({"vec_id": ids[some], "links": links[some], "near": ids[labels[some]]})

    return whole_cells(compare)


def near_duplicates(embeddings: DataFrame, least_cosine: float = 0.9, block_rows: int = 2048) -> DataFrame:
    """Links and groups of near-duplicate vectors.

    Returns one row for every row of ``embeddings``: vec_id, n_links (other vectors at
    ``least_cosine`` or more), component_id (the smallest vec_id that links reach, itself
    included) and kept (vec_id = component_id). Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing; so do vectors of different lengths. Equal vectors
    are compared once and counted as often as they occur. Other columns are ignored.
    """
    vector = F.col("embedding")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = written(embeddings.select("vec_id", F.when(fit, vector).alias("vector"))
                   .withColumn("print", F.when(F.col("vector").isNotNull(), F.unhex(F.sha2(F.to_json("vector"), 256)))), "vectors")
    distinct = written(rows.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("print").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")
    found, keys = None, ["cell", "low", "high"]
    for size in sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect()):
        filters = CapFilters(size)
        same = distinct.where(F.size("vector") == size).select("vec_id", "copies", "vector")
        passed = same.select("vec_id", "vector").mapInArrow(_filters_of(filters), "vec_id long, cell long, sketch binary")
        dealt = in_blocks(passed, "cell", "vec_id", block_rows).repartition(*keys).sortWithinPartitions(*keys)
        possible = written(dealt.mapInArrow(_possible_links(least_cosine), "cell long, vec_id long, block int, low int, high int"), "possible")
        meeting = possible.join(same, "vec_id").repartition(*keys).sortWithinPartitions(*keys)
        links = meeting.mapInArrow(_links_in_filters(filters, least_cosine), "vec_id long, links long, near long")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = written(found, "near")
    groups = connected_components(found, "vec_id", "near")
    counts = found.groupBy(F.col("vec_id").alias("node_id")).agg(F.sum("links").alias("links"))
    by_print = (distinct.join(counts, distinct.vec_id == counts.node_id, "left").join(groups, distinct.vec_id == groups.node, "left")
                .select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    linked = rows.select("vec_id", "print").join(by_print, "print", "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
