"""Ranked lexical search: a sharded inverted index searched by block-max MaxScore.

Each shard of documents lists, for every term that a query uses, the documents holding it, in
compressed blocks that say how much a document in them can score at most. A search takes a query's
lists in the order of their highest possible scores. Once the lists that are left can't lift a new
document into the best k, they serve only to complete documents found before, and a block is
decompressed only if it can still lift one of these. The best of all shards are merged.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.scratch import written

# Letters A-Z (lower-cased first), a-z, digits and everything outside of ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
BLOCK = 128
INDEX = "shard long, term binary, docs long, words long, last array<int>, most array<int>, least array<int>, cuts array<int>, data binary"


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, about a megabyte of text at a time."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        gap = NO_TERM.search(data, at + (1 << 20))
        end = gap.start() if gap else len(data)
        yield TERM.findall(data[at:end].lower())
        at = end


def impact(tf: np.ndarray, words: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What ``tf`` occurrences in a document of ``words`` terms add to a score, before the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * words * docs // total))


def _index(asked: list[bytes], shard_docs: int):
    """Inverted lists of the terms in ``asked``, for shards of up to ``shard_docs`` documents of one task."""
    numbers = {term: i for i, term in enumerate(asked)}

    def shard(name: int, ids: list[int], words: list[int], found: list[tuple[int, int, int]]) -> pa.Table:
        ids, words = np.array(ids, np.int64), np.array(words, np.int64)
        rows = [(name, None, int((words > 0).sum()), int(words.sum()), [], [], [], [], zlib.compress(np.stack([ids, words]).tobytes(), 1))]
        term, doc, tf = np.array(found, np.int64).reshape(-1, 3).T
        order = np.argsort(term, kind="stable")
        term, doc, tf = term[order], doc[order], tf[order]
        starts = np.flatnonzero(np.append(True, np.diff(term) != 0)) if len(term) else []
        for low, high in zip(starts, np.append(starts[1:], len(term)).astype(int)):
            blocks = range(low, high, BLOCK)
            packed = [zlib.compress(np.stack([doc[i:min(i + BLOCK, high)], tf[i:min(i + BLOCK, high)]]).astype(np.int32).tobytes(), 1) for i in blocks]
            rows.append((name, asked[term[low]], int(high - low), 0, doc[[min(i + BLOCK, high) - 1 for i in blocks]].tolist(),
                         np.maximum.reduceat(tf[low:high], np.arange(0, high - low, BLOCK)).tolist(),
                         np.minimum.reduceat(words[doc[low:high]], np.arange(0, high - low, BLOCK)).tolist(),
                         np.cumsum([0, *map(len, packed)]).tolist(), b"".join(packed)))
        ints = pa.list_(pa.int32())
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), ints, ints, ints, ints, pa.binary()]
        names = ["shard", "term", "docs", "words", "last", "most", "least", "cuts", "data"]
        return pa.table({n: pa.array(column, kind) for n, column, kind in zip(names, zip(*rows), kinds)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, words, found = TaskContext.get().partitionId() << 24, [], [], []
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                count, held = 0, Counter()
                for terms in terms_of(text.as_py()):
                    count += len(terms)
                    held.update(filter(numbers.__contains__, terms))
                found.extend((numbers[term], len(ids), tf) for term, tf in held.items())
                ids.append(-2 ** 63 if doc is None else doc)
                words.append(count)
                if len(ids) == shard_docs:
                    yield from shard(number, ids, words, found).to_batches()
                    number, ids, words, found = number + 1, [], [], []
        if ids:
            yield from shard(number, ids, words, found).to_batches()

    return run


class Postings:
    """One term's list in a shard, decompressed block by block."""

    def __init__(self, weight: int, last, most, least, cuts, data: bytes, docs: int, total: int):
        self.weight, self.last, self.cuts, self.data = weight, np.asarray(last), cuts, data
        self.bounds = weight * impact(np.asarray(most, np.int64), np.asarray(least, np.int64), docs, total)
        self.bound = int(self.bounds.max())

    def blocks(self, some) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term frequencies of the blocks in ``some``."""
        parts = [np.frombuffer(zlib.decompress(self.data[self.cuts[i]:self.cuts[i + 1]]), np.int32).reshape(2, -1) for i in some]
        return tuple(np.concatenate(parts, axis=1).astype(np.int64))


def best(lists: list[Postings], ids: np.ndarray, words: np.ndarray, k: int, docs: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a shard with the ``k`` highest scores above 0, ties to the smaller id, and these scores."""
    lists = sorted(lists, key=lambda x: -x.bound)
    left = np.cumsum([0, *(x.bound for x in reversed(lists))])[::-1]
    scores, needed, found = np.zeros(len(ids), np.int64), 1, None

    def kth(values: np.ndarray) -> int:
        return max(1, int(np.partition(values, -k)[-k])) if len(values) >= k else 1

    for i, term in enumerate(lists):
        if found is None and left[i] >= needed:
            doc, tf = term.blocks(range(len(term.last)))
        else:
            # Only documents found before can still be among the best, and only if this block allows it.
            found = np.flatnonzero(scores) if found is None else found
            found = found[scores[found] + left[i] >= needed]
            block = np.searchsorted(term.last, found)
            inside = block < len(term.last)
            some, block = found[inside], block[inside]
            open_ = scores[some] + term.bounds[block] + left[i + 1] >= needed
            if not open_.any():
                continue
            doc, tf = term.blocks(np.unique(block[open_]))
            held = np.isin(doc, some[open_], assume_unique=True)
            doc, tf = doc[held], tf[held]
        scores[doc] += term.weight * impact(tf, words[doc], docs, total)
        needed = max(needed, kth(scores if found is None else scores[found]))
    top = np.flatnonzero(scores >= needed)
    top = top[np.lexsort((ids[top], -scores[top]))][:k]
    return top, scores[top]


def _search(queries: list[tuple[int, list[bytes]]], weights: dict[bytes, int], k: int, docs: int, total: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["term"] is None)
        ids, words = np.frombuffer(zlib.decompress(head["data"]), np.int64).reshape(2, -1)
        lists = {r["term"]: Postings(weights[r["term"]], *(r[c] for c in ("last", "most", "least", "cuts", "data")), docs, total)
                 for r in rows if r["term"] is not None}
        out = []
        for number, terms in queries:
            top, scores = best([lists[t] for t in terms if t in lists], ids, words, k, docs, total)
            out.extend((number, None if doc == -2 ** 63 else doc, score) for doc, score in zip(ids[top].tolist(), scores.tolist()))
        numbers, found, scores = zip(*out) if out else ((), (), ())
        return pa.table({"query": pa.array(numbers, pa.int64()), "doc_id": pa.array(found, pa.int64()), "score": pa.array(scores, pa.int64())})

    return run


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, shard_docs: int = 1 << 15, block_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` documents that score highest for each query: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. A score adds up, over the query's
    different terms, the term's weight by the share of documents holding it, times an impact that
    grows with its occurrences and shrinks with the document's length. Only scores above 0 count;
    equal ones are ranked by doc_id, null first. Texts of queries with the same item_id are one
    query. Null and empty texts have no terms. Each row of ``docs`` is a document, repeated or not.
    Queries are taken in blocks of about ``block_bytes`` of text; each block reads all documents once.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    results = [_ranked_block(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), k, shard_docs) for i in range(blocks)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _ranked_block(docs: DataFrame, queries: DataFrame, k: int, shard_docs: int) -> DataFrame:
    asked: dict[int | None, set[bytes]] = {}
    for row in queries.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        asked.setdefault(row[0], set()).update(*terms_of(row[1]))
    items, vocabulary = list(asked), sorted(set().union(*asked.values()))
    index = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index(vocabulary, shard_docs), INDEX), "index")
    held = {r.term if r.term is None else bytes(r.term): r for r in index.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect()}
    count, total = (held[None].docs, max(held[None].words, 1)) if held else (0, 1)
    weights = {term: math.floor(1000 * math.log((2 * count + 2) / (2 * row.docs + 1))) for term, row in held.items() if term is not None}
    searches = [(i, sorted(terms)) for i, terms in enumerate(asked.values())]
    found = index.groupBy("shard").applyInArrow(_search(searches, weights, k, count, total), "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame(list(enumerate(items)), "query long, item_id long")
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
