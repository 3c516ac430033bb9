"""Passages that repeat anywhere in a corpus, byte by byte, through suffix arrays of the places where they can.

Every window of ``length`` bytes has an anchor: the short string in it with the smallest hash.
Equal windows have equal anchors, so all occurrences of a repeated passage meet at its anchors.
Of an anchor's occurrences only those in different surroundings need their texts compared. Each
such group gets an enhanced suffix array (suffixes in order, with the lengths of the prefixes that
neighbours share). A scan with a stack lists the intervals of its common-prefix tree; an interval
whose suffixes follow different bytes can't be extended to the left and is a maximal repeat, with
all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.cells import join_by_weight, whole_cells
from gridledger.llm.scratch import written

PLACE_BITS = np.uint64(20)
_TEXT = ["doc_id", "text_print"]
_CONTEXT = ["anchor", "context"]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of joined strings from those of their parts."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the ascending ``lengths``, the hashes of all strings of that many bytes in ``data``."""
    one = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
    hashed, size, out = one[data], 1, []
    for length in lengths:
        while 2 * size <= length:
            hashed, size = _joined(hashed[:-size], hashed[size:]), 2 * size
        rest = length - size
        out.append(_joined(hashed[:len(hashed) - rest], hashed[rest:]) if rest else hashed)
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size, count = 1, len(values) - width + 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:count], values[width - size:])


def _anchored(data: np.ndarray, pieces: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: piece, start, bytes, bytes before the anchor, hashes of anchor and run.

    ``pieces`` has the bounds of the texts that are joined in ``data``, fewer than 2 ** 20 bytes.
    """
    short = length // 4
    anchors, windows = _hashes(data, short, length)
    # The place breaks ties between equal strings, in favour of the first.
    ranks = (anchors >> PLACE_BITS << PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    chosen = (_smallest(ranks, length - short + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts, counts = pieces[:, 0], pieces[:, 1] - pieces[:, 0] - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[piece]
    change = (np.diff(chosen[at]) != 0) | (np.diff(piece) != 0)
    first, last = at[np.append(True, change)], at[np.append(change, True)]
    context = _joined(windows[first], windows[last] ^ (last - first).astype(np.uint64))
    return piece[np.append(True, change)], first, last - first + length, chosen[first] - first, anchors[chosen[first]], context


def _places(length: int, most: int = 1 << 18):
    """Each text's runs of windows; equal runs of one text make one row with all their starts."""
    def rows_of(texts: list[tuple[int, int, bytes]], table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(text for _, _, text in texts), np.uint8)
        ends = np.cumsum([len(text) for _, _, text in texts])
        row, offset = (np.array([text[i] for text in texts]) for i in (0, 1))
        bounds = np.stack([np.append(0, ends[:-1]), ends], axis=1)
        piece, first, size, before, anchor, context = _anchored(data, bounds, length)
        start, row = first - bounds[piece, 0] + offset[piece], row[piece]
        order = np.lexsort((start, context, anchor, row))
        keys = np.stack([row.astype(np.uint64), anchor, context])[:, order]
        new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        head = order[new]
        starts = pa.ListArray.from_arrays(np.append(new, len(order)).astype(np.int32), start[order].astype(np.int32))
        return pa.table({**{c: table[c].take(pa.array(row[head])) for c in _TEXT}, "anchor": anchor[head].view(np.int64),
                         "context": context[head].view(np.int64), "size": size[head].astype(np.int32),
                         "before": before[head].astype(np.int32), "starts": starts})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, texts, size = pa.Table.from_batches([batch]), [], 0
            for i, text in enumerate(batch["text"]):
                text = text.as_py().encode()
                for start in range(0, len(text) - length + 1, most):
                    texts.append((i, start, text[start:start + most + length - 1]))
                    size += len(texts[-1][2])
                    if size >= most:
                        yield from rows_of(texts, table).to_batches()
                        texts, size = [], 0
            if texts:
                yield from rows_of(texts, table).to_batches()

    return run


def maximal_repeats(texts: list[bytes], length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``length`` bytes in ``texts``: how long each is, and (text, start) of all occurrences."""
    array, shared, diverse = _suffixes(texts, length)
    return [(size, array[low:high + 1]) for size, low, high in _intervals(shared, diverse, length)]


def _suffixes(texts: list[bytes], length: int) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """The enhanced suffix array of all suffixes that can start a maximal repeat.

    Returns the suffixes as (text, start) in order, the bytes that each shares with the one before
    it, and whether the two follow different bytes. Left out are suffixes whose first ``length``
    bytes occur once, or always after the same byte: their repeats start further left.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    if len(data) < length or not counts.any():
        return [], np.zeros(0, np.int64), np.zeros(0, bool)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[text] + start
    windows = _hashes(data, length)[0][at]
    # What stands before a text is unknown and differs from everything.
    left = np.where(start > 0, data[at - 1].astype(np.int64), -1 - text)
    order = np.argsort(windows, kind="stable")
    new = np.append(True, np.diff(windows[order].view(np.int64)) != 0)
    group = np.cumsum(new) - 1
    varied = np.zeros(group[-1] + 1, bool)
    varied[group[1:][~new[1:] & (left[order][1:] != left[order][:-1])]] = True
    some = order[varied[group]]
    joined = data.tobytes()
    ends = (begins + sizes)[text]
    some = np.array(sorted(some.tolist(), key=lambda i: joined[at[i]:ends[i]]), np.int64)
    shared = np.zeros(len(some), np.int64)
    for i in range(1, len(some), 5000):
        a, b = some[i - 1:i + 4999][:len(some[i:i + 5000])], some[i:i + 5000]
        most = np.minimum(ends[a] - at[a], ends[b] - at[b])
        steps = np.arange(most.max())
        last = len(data) - 1
        differ = data[np.minimum(at[a][:, None] + steps, last)] != data[np.minimum(at[b][:, None] + steps, last)]
        shared[i:i + 5000] = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), most), most)
    diverse = np.append(False, left[some][1:] != left[some][:-1]) if len(some) else np.zeros(0, bool)
    return list(zip(text[some].tolist(), start[some].tolist())), shared, diverse


def _intervals(shared: np.ndarray, diverse: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (shared bytes, first, last) of the common-prefix tree that can't be extended to the left, inner ones first."""
    changes = np.cumsum(diverse)
    stack = [(0, 0)]
    for i, size in enumerate([*shared.tolist()[1:], 0], 1):
        low = i - 1
        while size < stack[-1][0]:
            inner, low = stack.pop()
            if inner >= length and changes[i - 1] > changes[low]:
                yield inner, low, i - 1
        if size > stack[-1][0]:
            stack.append((size, low))


def _repeats_of_groups(length: int):
    """The repeated parts of each context, from contexts sorted by ``cell``: where the longest repeat at a place starts and ends."""
    def compare(table: pa.Table) -> pa.Table:
        cell, texts = table["cell"].to_numpy(), table["bytes"].to_pylist()
        size = np.cumsum([len(t) for t in texts])
        group = np.cumsum(np.append(False, np.diff(cell) != 0))
        # Whole groups, about a megabyte at a time.
        part = (size[np.searchsorted(group, group)] >> 20)
        bounds = np.append(np.flatnonzero(np.append(True, np.diff(part) != 0)), len(texts))
        rows, starts, ends = [], [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            array, shared, diverse = _suffixes(texts[low:high], length)
            longest = np.zeros(len(array), np.int64)
            for inner, first, last in _intervals(shared, diverse, length):
                longest[first:last + 1] = np.maximum(longest[first:last + 1], inner)
            for (text, start), long in zip(array, longest.tolist()):
                if long:
                    rows.append(low + text)
                    starts.append(start)
                    ends.append(start + long)
        shift = table["shift"].to_numpy()[rows] if rows else np.zeros(0, np.int64)
        return pa.table({**{c: table[c].take(pa.array(rows, pa.int64())) for c in _CONTEXT},
                         "from": pa.array(shift + np.array(starts, np.int64), pa.int32()),
                         "to": pa.array(shift + np.array(ends, np.int64), pa.int32())})

    return whole_cells(compare, ("cell",))


def _halves(units: DataFrame, length: int) -> DataFrame:
    """Each context's windows in two halves, by their distance from the anchor, with what all windows of a half share as cell."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    half = units.withColumn("half", F.explode(F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))))
    first = F.greatest(F.lit(0), F.col("before") - F.col("half.high"))
    last = F.least(F.octet_length("bytes") - length, F.col("before") - F.col("half.low"))
    half = half.where("half.low <= half.high").withColumns({"first": first, "last": last}).where("first <= last")
    core = F.substring(F.col("bytes"), F.col("before") - F.col("half.low") + 1, length + F.col("half.low") - F.col("half.high"))
    return half.select(*_CONTEXT, F.xxhash64(core, "half").alias("cell"), (F.col("shift") + F.col("first")).cast("int").alias("shift"),
                       (F.col("before") - F.col("first")).cast("int").alias("before"), F.col("half.low").alias("low"), F.col("half.high").alias("high"),
                       F.substring(F.col("bytes"), F.col("first") + 1, F.col("last") - F.col("first") + length).alias("bytes"))


def _repeated_parts(units: DataFrame, length: int, group_rows: int) -> DataFrame:
    """Parts (from, to) of contexts that another context of their cell repeats.

    A cell of more than ``group_rows`` contexts is split by longer and longer common strings until
    its parts are small or have but one text; no pair of contexts is left out.
    """
    found = None
    while True:
        units = written(units, "units")
        cells = units.groupBy("cell").agg(F.count("*").alias("rows"), F.min(F.xxhash64("bytes")).alias("least"),
                                          F.max(F.xxhash64("bytes")).alias("greatest")).where("rows > 1")
        cells = written(cells.select("cell", "rows", (F.col("least") == F.col("greatest")).alias("same")), "cells")
        known = join_by_weight(units, cells, ["cell"], "rows")
        whole = known.where("same").select(*_CONTEXT, F.col("shift").alias("from"), (F.col("shift") + F.octet_length("bytes")).alias("to"))
        small = known.where(f"NOT same AND rows <= {group_rows}").select(*_CONTEXT, "cell", "shift", "bytes")
        parts = small.repartition("cell").sortWithinPartitions("cell").mapInArrow(
            _repeats_of_groups(length), "anchor long, context long, from int, to int").unionByName(whole)
        found = parts if found is None else found.unionByName(parts)
        if cells.where(f"NOT same AND rows > {group_rows}").isEmpty():
            return found
        units = _halves(known.where(f"NOT same AND rows > {group_rows}"), length)


def _merged(spans: DataFrame) -> DataFrame:
    """Per text the runs of bytes that ``spans`` cover, sorted and apart from each other."""
    text = Window.partitionBy(*_TEXT).orderBy("from", "to")
    before = F.max("to").over(text.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", (F.coalesce(before, F.lit(-1)) < F.col("from")).cast("int")).withColumn(
        "run", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy(*_TEXT, "run").agg(F.min("from").alias("start"), F.max("to").alias("end"))
    return runs.groupBy(*_TEXT).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("repeats"))


def _rest(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside of sorted ``spans``."""
    data = F.encode(text, "UTF-8")
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"])),
                      F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text))),
                      lambda start, end: F.decode(F.substring(data, start + 1, end - start), "ISO-8859-1"))
    return F.when(F.size(spans) > 0, F.encode(F.array_join(gaps, ""), "ISO-8859-1")).otherwise(data)


def without_repeats(docs: DataFrame, length: int = 400, group_rows: int = 4096) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` with its repeated passages and what is left without them.

    A byte is repeated if a string of ``length`` bytes that covers it starts anywhere else too, in
    the same text or another row's. Strings are those of the UTF-8 text of single rows, as given.
    Adds ``repeats``, sorted runs of repeated bytes as start and end (exclusive), and ``kept``, the
    remaining bytes joined. Null texts count as empty; texts shorter than ``length`` stay whole. Repeated rows repeat
    each other. Rows may share ids or have none, and other columns may have any names.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_print"), text.alias("text"))
    places = rows.where(F.octet_length("text") >= length).mapInArrow(
        _places(length), "doc_id long, text_print long, anchor long, context long, size int, before int, starts array<int>")
    places = written(places, "places")

    anchors = places.groupBy("anchor").agg(F.sum(F.size("starts")).alias("times"), F.count("*").alias("rows"),
                                           F.min("context").alias("least"), F.max("context").alias("greatest")).where("times > 1")
    anchors = written(anchors.select("anchor", "rows", (F.col("least") == F.col("greatest")).alias("same")), "anchors")
    known = written(join_by_weight(places, anchors, ["anchor"], "rows"), "repeated").withColumnRenamed("rows", "anchor_rows")
    spans = lambda found: found.select(*_TEXT, F.explode("starts").alias("at"), "from", "to").select(
        *_TEXT, (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"))
    whole = known.where("same").withColumns({"from": F.lit(0), "to": F.col("size")})

    # Of equal contexts one is compared with the others; its text is cut out of one document that holds it.
    contexts = written(known.where("NOT same").groupBy(*_CONTEXT).agg(
        F.sum(F.size("starts")).alias("times"), F.count("*").alias("rows"), F.first("size").alias("size"), F.first("before").alias("before"),
        F.min(F.struct(*_TEXT, F.element_at("starts", 1).alias("start"))).alias("at")), "contexts")
    asked = contexts.select("at.*", F.struct(*_CONTEXT, "size", "before", "at.start").alias("part")).groupBy(
        F.col("doc_id").alias("held_id"), F.col("text_print").alias("held_print")).agg(F.collect_list("part").alias("parts"))
    holds = F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("text_print") == F.col("held_print"))
    cut = lambda p: F.struct(*[p[c].alias(c) for c in (*_CONTEXT, "before")],
                             F.substring(F.encode("text", "UTF-8"), p["start"] + 1, p["size"]).alias("bytes"))
    units = rows.join(asked, holds).select(F.explode(F.transform("parts", cut)).alias("part")).select("part.*").dropDuplicates(_CONTEXT)
    units = units.select(*_CONTEXT, F.col("anchor").alias("cell"), F.lit(0).alias("shift"), "before",
                         F.lit(0).alias("low"), F.lit(length - length // 4).alias("high"), "bytes")
    parts = _repeated_parts(units, length, group_rows).unionByName(
        contexts.where("times > 1").select(*_CONTEXT, F.lit(0).alias("from"), F.col("size").alias("to")))
    by_context = parts.groupBy(*_CONTEXT).agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    by_context = written(by_context.join(contexts.select(*_CONTEXT, "rows"), _CONTEXT), "parts")
    some = join_by_weight(known.where("NOT same"), by_context, _CONTEXT, "rows").select("*", F.inline("parts"))

    repeats = _merged(spans(whole).unionByName(spans(some))).select(
        F.col("doc_id").alias("held_id"), F.col("text_print").alias("held_print"), "repeats")
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_print"))
    spans_of = F.coalesce("repeats", F.array().cast("array<struct<start:int,end:int>>"))
    return keyed.join(repeats, holds, "left").select("doc", spans_of.alias("repeats")).select(
        "doc", "repeats", _rest(F.coalesce("doc.text", F.lit("")), F.col("repeats")).alias("kept"))
