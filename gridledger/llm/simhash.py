"""Near-duplicate documents by SimHash fingerprints, found through vantage-point trees.

A fingerprint is cut into as many parts as there are trees, such that two fingerprints within the
allowed distance differ by at most ``radius`` bits in one part at least. Each part has a
vantage-point tree: at every level a few further bits are compared with that level's vantage
point, and the branch is their Hamming distance. By the triangle inequality the distances of two
near parts differ by no more than the bits in which they differ, over all levels together; so a
fingerprint needs to look only into its own leaf and into the leaves whose distances lie within
``radius`` of its own. All other branches are pruned without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridledger.llm.cells import in_blocks, join_labels, whole_cells
from gridledger.llm.components import connected_components
from gridledger.llm.scratch import written

BITS = 64
# Vantage points: the hexadecimal digits of pi's fraction, one word for each tree.
VANTAGE = 0x243F6A8885A308D3


def fingerprint_of(text: str | None, words: int) -> int:
    """SimHash of the word shingles of one text as a signed 64-bit number; 0 if it has no words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    count = max(len(tokens) - words + 1, 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = (xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    ones = np.zeros(BITS, np.int64)
    while len(some := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles.

    ASCII letters are lower-cased, words are runs without ASCII white space, and every occurrence
    of a shingle counts. A text of fewer words is one shingle; null and empty texts give 0.
    """
    @pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t, words) for t in batch], dtype="int64")

    return simhash(text)


def _digit(part_bits: int, levels: int, radius: int) -> int:
    """Bits that one level takes in a leaf's number, so that steps of ``radius`` don't run into the next level."""
    return (part_bits // levels + 2 * radius).bit_length()


def _leaf(part: Column, vantage: int, part_bits: int, levels: int, radius: int) -> Column:
    """The leaf of a fingerprint part: its distances to the vantage point, level by level, in one number."""
    bits, width, leaf = part_bits // levels, _digit(part_bits, levels, radius), F.lit(0).cast("long")
    away = part.bitwiseXOR(F.lit(vantage).cast("long"))
    for level in range(levels):
        segment = F.shiftrightunsigned(away, level * bits).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
        leaf = leaf + F.shiftleft((F.bit_count(segment) + radius).cast("long"), width * level)
    return leaf


def _steps(levels: int, radius: int, width: int) -> list[int]:
    """Differences between leaves within ``radius``; of each pair of opposite ones, the positive."""
    near = (d for d in product(range(-radius, radius + 1), repeat=levels) if 0 < sum(map(abs, d)) <= radius)
    return sorted(code for d in near if (code := sum(x << (width * i) for i, x in enumerate(d))) > 0)


def _links_in_cells(max_bits: int):
    """Links between near fingerprints of one cell, as a forest: enough to connect them, not every pair."""
    def compare(table: pa.Table) -> pa.Table:
        cells = np.stack([table[c].to_numpy() for c in ("cell", "low", "high")])
        prints, docs = table["fingerprint"].to_numpy().view(np.uint64), table["doc_id"].to_numpy()
        at_home, block = table["home"].to_numpy(zero_copy_only=False), table["block"].to_numpy()
        n = len(docs)
        ends = np.append(np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1, n)
        end = np.repeat(ends, np.diff(ends, prepend=0))
        between = cells[1] != cells[2]
        labels, row, gap = np.arange(n), np.flatnonzero(at_home), 1
        while len(row := row[row + gap < end[row]]):
            other = row + gap
            near = np.bitwise_count(prints[row] ^ prints[other]) <= max_bits
            near &= ~between[row] | (block[row] != block[other])
            if near.any():
                join_labels(labels, row[near], other[near])
            gap += 1
        linked = np.flatnonzero(labels != np.arange(n))
        return pa.table({"a": docs[linked], "b": docs[labels[linked]]})

    return whole_cells(compare)


def near_links(prints: DataFrame, max_bits: int = 3, levels: int = 8, block_rows: int = 2048) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` differing bits of each other.

    ``prints`` holds distinct fingerprints with a distinct doc_id each. The links form the same
    groups as all near pairs would, without listing every pair of a group.
    """
    trees = 2
    part_bits, radius = BITS // trees, max_bits // trees
    looks = []
    for tree in range(trees):
        part = F.shiftrightunsigned("fingerprint", tree * part_bits).bitwiseAND(F.lit((1 << part_bits) - 1).cast("long"))
        vantage = VANTAGE >> (tree * part_bits) & ((1 << part_bits) - 1)
        looks.append(F.struct(F.lit(tree).alias("tree"), _leaf(part, vantage, part_bits, levels, radius).alias("leaf")))
    steps = F.array(*[F.lit(s).cast("long") for s in [0, *_steps(levels, radius, _digit(part_bits, levels, radius))]])
    rows = (prints.select("doc_id", "fingerprint", F.inline(F.array(*looks)))
            .select("doc_id", "fingerprint", "tree", "leaf", F.explode(steps).alias("step"))
            .select("doc_id", "fingerprint", ((F.col("leaf") + F.col("step")) * trees + F.col("tree")).alias("cell"),
                    (F.col("step") == 0).alias("home")))
    dealt = in_blocks(rows, "cell", "doc_id", block_rows)
    keys = ["cell", "low", "high"]
    ordered = dealt.repartition(*keys).sortWithinPartitions(*keys, F.desc("home"))
    return ordered.mapInArrow(_links_in_cells(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id that can be reached
    over fingerprints differing in at most ``max_bits`` bits; a document without near-duplicates
    is its own group. Null and empty texts have fingerprint 0 and are linked like any other. Rows
    without doc_id get the group of their fingerprint's other documents, or null if there are
    none. Repeated rows are kept. Other columns of ``docs`` are ignored.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    groups = connected_components(near_links(distinct, max_bits), "a", "b")
    by_print = distinct.join(groups, distinct.doc_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(by_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest doc_id stays.

    Where several rows have that doc_id, one stays for each different fingerprint. Rows without
    doc_id stay only if no other row has their fingerprint; of those that share one, one stays.
    """
    groups = near_duplicates(docs, words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id"), F.col("fingerprint").alias("kept_print")).distinct()
    rows = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint"), F.struct("*").alias("doc"))
    # Null-safe on both: otherwise a null check on the fingerprint would compute it a second time.
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & F.col("fingerprint").eqNullSafe(F.col("kept_print"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "fingerprint"]).select("doc.*")
