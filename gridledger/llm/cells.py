"""Comparing rows that share a cell: bounded blocks of crowded cells, and linking without listing pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.scratch import written


def in_blocks(rows: DataFrame, cell: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal the rows of crowded cells into blocks so that every two rows of a cell still meet.

    A cell of more than ``block_rows`` rows is cut into blocks by a hash of ``row_id``, and a copy
    of each row goes to every pair of blocks that its own is part of. Adds ``block``, ``low`` and
    ``high``: rows with equal (cell, low, high) are to be compared; where low < high, only rows
    of different blocks. A group holds about twice ``block_rows`` rows at most.
    """
    crowded = written(rows.groupBy(cell).count().where(F.col("count") > block_rows).select(
        cell, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "crowded")
    dealt = rows.join(crowded, cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop(
        "blocks", "other")


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of rows ``a[i]`` and ``b[i]`` for all i; ``labels`` holds each row's smallest group member."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            nearer = labels[labels]
            if np.array_equal(nearer, labels):
                break
            labels[:] = nearer


def join_by_weight(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` joined with a written table of one row per key, where a few keys may hold most of the rows.

    ``count`` names the column of ``per_key`` that says how many rows a key has. Keys with more
    than a 10,000th of all rows, of which there can't be more than 10,000, are broadcast, so that
    their rows stay where they are; only those of the others are shuffled. Keys are never null.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    heavy = F.broadcast(per_key.where(F.col(count) > total / 10_000))
    light = rows.join(heavy.select(keys), keys, "left_anti").join(per_key.where(F.col(count) <= total / 10_000), keys)
    return rows.join(heavy, keys).unionByName(light)


def whole_cells(compare: Callable[[pa.Table], pa.Table], by: tuple[str, ...] = ("cell", "low", "high")):
    """A ``mapInArrow`` function that hands ``compare`` whole groups of rows sorted by ``by``.

    A group that a batch cuts off is carried into the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table[c].to_numpy() for c in by])
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            rest = table.slice(cut)
            if cut:
                yield from compare(table.slice(0, cut).combine_chunks()).to_batches()
        if rest is not None and len(rest):
            yield from compare(rest.combine_chunks()).to_batches()

    return run
