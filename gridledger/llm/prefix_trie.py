"""Conversations as a trie of their turns, with totals of every subtree.

A node stands for the conversations that start with the same turns. Its identity is a running hash
of these turns, so the trie comes from grouping, not from walking conversations. Nodes with the
same members form a chain, which one row describes. The forest of chains is cut where a node has
many members: what lies below forms components of bounded size, what lies above is small. Each
component is split at its centroid, again and again; the centroid's total is added along the path
to the component's top, so that the work stays balanced however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from gridledger.llm.cells import join_by_weight, whole_cells
from gridledger.llm.scratch import written

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
CHAIN = ["conv_id", "n_convs"]


def numbered(rows: DataFrame, key: str, order: list) -> DataFrame:
    """``rows`` with ``position``, from 1 within each ``key`` in the given order, and the ``part`` of the table they lie in.

    The table is sorted in ranges, so a key with very many rows is spread over several parts; only
    the few keys that cross a border between parts need to know how many rows came before.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[key].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            position = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys)))) + 1
            if keys[0] == last:
                position[:starts[1] if len(starts) > 1 else len(keys)] += seen
            last, seen = keys[-1], int(position[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position), pa.array(np.full(len(keys), part, np.int32))],
                                             [*batch.schema.names, "position", "part"])

    schema = StructType([*rows.schema.fields]).add("position", LongType()).add("part", IntegerType())
    local = written(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(count, schema), "numbered")
    before = _before(local.groupBy(key, "part").agg(F.max("position").alias("before")), key, before=F.sum)
    return local.join(before, [key, "part"], "left").withColumn("position", F.col("position") + F.coalesce("before", F.lit(0))).drop("before")


def _before(parts: DataFrame, key: str, **combine) -> DataFrame:
    """What the parts before each part of a key hold together. Few keys have several: at most one per border between parts."""
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.select(key, "part", F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy("part")).alias("later"),
                        *[add(name).over(earlier).alias(name) for name, add in combine.items()])
    return F.broadcast(sums.where("later").drop("later"))


def _steps(turns: DataFrame) -> DataFrame:
    """Each turn of each conversation with the node that it leads to and the characters before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit("by"), role).alias("b"), F.length(text).cast("long").alias("chars"))
    placed = numbered(rows, "conv_id", [F.col("turn").asc_nulls_first(), "a", "b"]).withColumns({
        "a": F.xxhash64("position", "a", "b"), "b": F.xxhash64("b", "position", "a")})
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    sums = {"node_a": ("a", F.bit_xor), "node_b": ("b", F.bit_xor), "chars_to": ("chars", F.sum)}
    steps = placed.select("*", *[add(c).over(so_far).alias(name) for name, (c, add) in sums.items()])
    parts = placed.groupBy("conv_id", "part").agg(*[add(c).alias(f"before_{name}") for name, (c, add) in sums.items()])
    steps = steps.join(_before(parts, "conv_id", **{f"before_{name}": add for name, (_, add) in sums.items()}), ["conv_id", "part"], "left")
    before = {name: F.coalesce(f"before_{name}", F.lit(0).cast("long")) for name in sums}
    node = {name: F.col(name).bitwiseXOR(before[name]) for name in NODE}
    return steps.select(
        "conv_id", F.col("position").alias("depth"), *[node[name].alias(name) for name in NODE],
        *[node[name].bitwiseXOR(F.col(own)).alias(parent) for name, own, parent in zip(NODE, "ab", PARENT)],
        "chars", (F.col("chars_to") + before["chars_to"] - F.col("chars")).alias("chars_before"))


def subtree_totals(parents: list[int], *values: list[int]) -> list[list[int]]:
    """Each node's sum of every list of ``values`` over its subtree, by centroid decomposition.

    ``parents`` has each node's parent, which comes before it, or -1. A component is split at its
    centroid, the lowest node with more than half of the nodes below it. What lies below the
    centroid counts for it and for all nodes up to the component's top; the parts that remain
    when it is taken out are components of at most half the size.
    """
    totals, sums, size, top = [list(v) for v in values], [list(v) for v in values], [0] * len(parents), list(range(len(parents)))
    whole = defaultdict(list)
    for node, parent in enumerate(parents):
        top[node] = top[parent] if parent >= 0 else node
        whole[top[node]].append(node)
    open_ = list(whole.values())
    while open_:
        nodes = open_.pop()
        for node in nodes:
            size[node] = 1
            for own, total in zip(values, sums):
                total[node] = own[node]
        for node in reversed(nodes[1:]):
            size[parents[node]] += size[node]
            for total in sums:
                total[parents[node]] += total[node]
        centroid = next(node for node in reversed(nodes) if 2 * size[node] > len(nodes))
        for own, below, total in zip(values, sums, totals):
            node, total[centroid] = centroid, total[centroid] + below[centroid] - own[centroid]
            while node != nodes[0]:
                node = parents[node]
                total[node] += below[centroid]
        parts = defaultdict(list)
        for node in nodes:
            if node != centroid:
                top[node] = node if node == nodes[0] or parents[node] == centroid else top[parents[node]]
                parts[top[node]].append(node)
        open_.extend(parts.values())
    return totals


def _rolled_up(chains: DataFrame, component: list[str]) -> DataFrame:
    """``leaves`` and ``saved`` of each chain's whole subtree within its component."""
    def roll(table: pa.Table) -> pa.Table:
        ids = {chain: i for i, chain in enumerate(zip(*(table[c].to_pylist() for c in CHAIN)))}
        parents = [ids.get(chain, -1) for chain in zip(*(table[f"parent_{c}"].to_pylist() for c in CHAIN))]
        leaves, saved = subtree_totals(parents, table["leaves"].to_pylist(), table["saved"].to_pylist())
        return pa.table({**{c: table[c] for c in CHAIN}, "leaves": pa.array(leaves, pa.int64()), "saved": pa.array(saved, pa.int64())})

    # A chain's parent has more members, so it comes first.
    rows = chains.repartition(*component).sortWithinPartitions(*component, F.desc("n_convs"))
    columns = [*component, *CHAIN, *[f"parent_{c}" for c in CHAIN], "leaves", "saved"]
    return rows.select(columns).mapInArrow(whole_cells(roll, tuple(component)), "conv_id long, n_convs long, leaves long, saved long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, joined by commas, from rows sorted by node and id."""
    last, digest = None, None
    for batch in batches:
        a, b = (batch[c].to_numpy() for c in NODE)
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else []
        done = []
        for low, high in zip(starts, [*starts[1:], len(a)]):
            ids = ",".join(map(str, batch["conv_id"][low:high].to_pylist())).encode()
            if (a[low], b[low]) == last:
                digest.update(b"," + ids)
                continue
            if last:
                done.append((*last, digest.hexdigest()))
            last, digest = (a[low], b[low]), hashlib.sha256(ids)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*last, digest.hexdigest())], [*NODE, "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, members: int = 10_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, equal ones by a hash of what they say; null roles and
    texts count as empty, turns without conv_id are left out. ``conversations`` may name further
    ones (conv_id) that have no turns. Columns: conv_id (smallest member), depth (turns; the root has 0), parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (nodes without children in the
    subtree), saved_chars (what sharing this subtree's turns saves over repeating them for every
    member) and ends_sha256 (digest of the ids of members that end here). Subtrees of nodes with
    up to ``members`` conversations, or the root of the number of turns if that is more, are summed
    up in one task each; the nodes above them are so few that one more task does.
    """
    steps = written(_steps(turns), "steps")
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.node_a", "end.node_b")
    if conversations is not None:
        none = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(none.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE]))
    last = written(last, "ends")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0L AS node_a", "0L AS node_b", "0L AS depth", "conv_id", "n_convs", "0L AS chars", "0L AS chars_before", "NULL AS parent_a", "NULL AS parent_b")
    nodes = steps.groupBy(*NODE).agg(F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                     *[F.first(c).alias(c) for c in ("chars", "chars_before", *PARENT)])
    nodes = written(nodes.unionByName(root), "nodes")
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for n, p in zip(NODE, PARENT)]).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "families")

    above = nodes.where("n_children > 0").select(
        *[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], *[F.col(c).alias(f"parent_{c}") for c in CHAIN], F.col("n_children").alias("siblings"))
    linked = join_by_weight(nodes.where("depth > 0"), above, PARENT, "siblings").unionByName(nodes.where("depth = 0").selectExpr(
        "*", "CAST(NULL AS long) AS parent_conv_id", "CAST(NULL AS long) AS parent_n_convs", "0L AS siblings"))
    linked = written(linked.drop(*PARENT, "siblings"), "linked")

    # A node with one member heads nothing but the rest of that conversation: one leaf, nothing saved.
    single = linked.where("n_convs = 1 AND parent_n_convs > 1").groupBy(*[F.col(f"parent_{c}").alias(c) for c in CHAIN]).agg(F.count("*").alias("singles"))
    chains = linked.where("n_convs > 1").groupBy(*CHAIN).agg(
        F.count("*").alias("length"), F.min(F.struct("depth", *[f"parent_{c}" for c in CHAIN])).alias("top"),
        (F.min("n_children") == 0).cast("long").alias("ends"), (F.sum("chars") * (F.col("n_convs") - 1)).alias("saved"), F.min("chars_before").alias("chain_before"))
    chains = written(chains.join(single, CHAIN, "left").select(
        *CHAIN, "length", *[F.col(f"top.parent_{c}").alias(f"parent_{c}") for c in CHAIN], "saved", "chain_before",
        (F.col("ends") + F.coalesce("singles", F.lit(0))).alias("leaves")), "chains")

    # More than ``most`` members at each node: there are at most 1 / ``most`` as many such nodes as turns.
    most = max(members, math.isqrt(steps.count()))
    crowded = F.broadcast(nodes.where(F.col("n_convs") > most).select(NODE))
    reached = steps if last.count() > most else last.limit(0).withColumn("depth", F.lit(0))
    tops = reached.join(crowded, NODE, "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", *NODE)).alias("component")).select(
        "conv_id", F.col("component.node_a").alias("top_a"), F.col("component.node_b").alias("top_b"))
    low = written(_rolled_up(chains.where(F.col("n_convs") <= most).join(tops, "conv_id", "left").fillna(0, ["top_a", "top_b"]), ["top_a", "top_b"]), "low")
    hung = low.join(chains.where(F.col("parent_n_convs") > most).select(*CHAIN, *[f"parent_{c}" for c in CHAIN]), CHAIN).groupBy(
        *[F.col(f"parent_{c}").alias(c) for c in CHAIN]).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    high = chains.where(F.col("n_convs") > most).join(hung, CHAIN, "left").withColumns({
        c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}).withColumn("top", F.lit(0).cast("long"))
    totals = written(low.unionByName(_rolled_up(high, ["top"])).join(chains.select(*CHAIN, "length", "chain_before"), CHAIN), "totals")

    shared = join_by_weight(linked.where("n_convs > 1"), totals, CHAIN, "length").withColumn(
        "saved", F.col("saved") - (F.col("n_convs") - 1) * (F.col("chars_before") - F.col("chain_before")))
    alone = linked.where("n_convs = 1").withColumns({"leaves": F.lit(1).cast("long"), "saved": F.lit(0).cast("long")})
    columns = [*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "leaves", "saved"]
    digests = last.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id").mapInArrow(
        _digests, "node_a long, node_b long, ends_sha256 string")
    return shared.select(columns).unionByName(alone.select(columns)).join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
