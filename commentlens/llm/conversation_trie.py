"""Prefix tree of conversations: who shares which opening turns, and what sharing saves.

Conversations are sorted by their turns and dealt out in ranges.  For each stretch of a range
a double-array trie is packed: the turns of the stretch are numbered densely, and the child of
state s for turn t is state BASE[s] + t, which CHECK confirms by holding s.  One walk of all
conversations through the two arrays counts the nodes.

Only nodes on the first and last conversation of a stretch can go on in another one.  Those
upper nodes are merged over all stretches; everything below any other node is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.session import materialize

STRETCH_TURNS = 200_000
TRIES = 32
FREE = -1

NODES = ("node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved long, size long, parent_conv_id long, is_open boolean, above array<binary>, ends array<long>")


class DoubleArray(NamedTuple):
    base: np.ndarray
    check: np.ndarray


def pack(parents: np.ndarray, turns: np.ndarray, depths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The trie of nodes given by the number of their parent's row (-1: root) and their turn, level
    by level, siblings together; and the state of each row."""
    states = np.zeros(len(turns), np.int64)
    base, check = [0], [0]
    low = 1  # no state below is free
    cuts = np.append(np.flatnonzero(np.diff(parents, prepend=-2)), len(turns)) if len(turns) else np.zeros(1, int)
    parents, turns = parents.tolist(), turns.tolist()
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        owner = 0 if parents[a] < 0 else int(states[parents[a]])
        labels = turns[a:b]
        least = min(labels)
        while low < len(check) and check[low] != FREE:
            low += 1
        at = low
        if b - a > 1:
            for _ in range(TRIES):
                if all(at + t - least >= len(check) or check[at + t - least] == FREE for t in labels):
                    break
                at += 1
            else:
                at = len(check)
        shift = at - least
        missing = shift + max(labels) + 1 - len(check)
        if missing > 0:
            check.extend([FREE] * missing)
            base.extend([0] * missing)
        base[owner] = shift
        for row, t in enumerate(labels, a):
            check[shift + t] = owner
            states[row] = shift + t
    return DoubleArray(np.array(base), np.array(check)), states


def _levels(turns: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent row, turn and depth of each node of sorted conversations, level by level."""
    lengths = np.diff(first)
    at, found, rows = np.full(len(lengths), -1), [], 0
    for depth in range(int(lengths.max(initial=0))):
        going = np.flatnonzero(lengths > depth)
        above, turn = at[going], turns[first[going] + depth]
        new = np.ones(len(going), bool)
        new[1:] = (above[1:] != above[:-1]) | (turn[1:] != turn[:-1])
        found.append((above[new], turn[new], np.full(int(new.sum()), depth + 1)))
        at[going] = rows + np.cumsum(new) - 1
        rows += int(new.sum())
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def count_stretch(conv_ids: np.ndarray, turns: np.ndarray, first: np.ndarray, keys: list[bytes],
                  sizes: np.ndarray) -> pa.RecordBatch:
    """The nodes of sorted conversations.  Conversation i has the turns from ``first[i]`` on to
    ``first[i + 1]``; ``keys`` and ``sizes`` belong to the turns' numbers."""
    parents, labels, depths = _levels(turns, first)
    trie, states = pack(parents, labels, depths)
    n, size = len(trie.check), np.zeros(len(trie.check), np.int64)
    size[states] = sizes[labels]
    convs, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    is_open = np.zeros(n, bool)
    at, lengths = np.zeros(len(conv_ids), np.int64), np.diff(first)
    for depth in range(int(lengths.max(initial=0)) + 1):
        going = np.flatnonzero(lengths >= depth)
        if depth:
            to = trie.base[at[going]] + turns[first[going] + depth - 1]
            if (trie.check[to] != at[going]).any():
                raise AssertionError("a turn leads to a state of another node")
            at[going] = to
        np.add.at(convs, at[going], 1)
        np.minimum.at(least, at[going], conv_ids[going])
        is_open[at[going[(going == 0) | (going == len(conv_ids) - 1)]]] = True

    names: dict[int, bytes] = {0: b"\0" * 16}
    for state, label in zip(states.tolist(), labels.tolist()):
        names[state] = hashlib.md5(names[int(trie.check[state])] + keys[label]).digest()
    children = np.bincount(trie.check[states], minlength=n)
    children -= np.bincount(trie.check[states[is_open[states]]], minlength=n)
    leaves = np.where(is_open, 0, children == 0).astype(np.int64)
    saved = np.where(is_open, 0, (convs - 1) * size)
    for depth in range(int(depths.max(initial=0)), 0, -1):
        closed = states[(depths == depth) & ~is_open[states]]
        np.add.at(leaves, trie.check[closed], leaves[closed])
        np.add.at(saved, trie.check[closed], saved[closed])

    ends: dict[int, list[int]] = {}
    for state, conv in zip(at.tolist(), conv_ids.tolist()):
        ends.setdefault(state, []).append(conv)
    depth_of = np.zeros(n, np.int64)
    depth_of[states] = depths
    out = np.append(0, states)
    above = []
    for state in out.tolist():
        path = [names[state]] if is_open[state] else None
        while path and state:
            state = int(trie.check[state])
            path.append(names[state])
        above.append(path)
    parent = trie.check[out]
    columns = [
        [names[s] for s in out.tolist()], [names[p] if s else None for s, p in zip(out.tolist(), parent.tolist())],
        depth_of[out], least[out], convs[out], children[out], leaves[out], saved[out], size[out],
        pa.array(least[parent], mask=is_open[parent]), is_open[out], above, [ends.get(s, []) for s in out.tolist()]]
    kinds = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 7, pa.bool_(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) if isinstance(c, np.ndarray) else c if isinstance(c, pa.Array)
                                       else pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [field.split()[0] for field in NODES.split(", ")])


def _stretch_nodes(batches: Iterator[pa.RecordBatch], stretch: int) -> Iterator[pa.RecordBatch]:
    """Node rows of sorted conversations (conv_id, keys, sizes), for each stretch of that many turns."""
    held, size = [], 0

    def counted():
        rows = pa.concat_batches(held)
        keys = rows.column("keys")
        first = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
        numbered = keys.flatten().dictionary_encode()
        turns = numbered.indices.to_numpy().astype(np.int64)
        sizes = np.zeros(len(numbered.dictionary), np.int64)
        sizes[turns] = rows.column("sizes").flatten().to_numpy()
        return count_stretch(rows.column("conv_id").to_numpy(), turns, first, numbered.dictionary.to_pylist(), sizes)

    for batch in batches:
        turns = np.cumsum(batch.column("keys").value_lengths().to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            before = turns[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(turns, before + stretch - size, "right")))
            held.append(batch.slice(start, stop - start))
            size += int(turns[stop - 1] - before)
            start = stop
            if size >= stretch or start < batch.num_rows:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 stretch: int = STRETCH_TURNS) -> tuple[DataFrame, DataFrame]:
    """All nodes of the prefix tree, and (node, conv_id) of the node where each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name (conv_id) further ones
    without turns.  Turns are ordered by number, null first, ties by role and text.  A null role or
    text is an empty one; rows without a conversation id are left out; a repeated row is a turn of its own.

    A node has its depth, the smallest id among its conversations (``conv_id``) and its parent's,
    ``n_convs``, ``n_children``, the leaves below it, and ``saved``: the characters that need
    not be stored twice in its subtree.  Without conversations there are no nodes.  One
    conversation's turns are kept together, as short keys; texts are not moved.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    entry = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                     F.unhex(F.md5(F.concat(F.md5(role), text))).alias("key"), F.length(text).alias("size"))
    rows = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("t"))
    paths = materialize(paths.select(F.col("conv_id").cast("long"), F.col("t.key").alias("keys"),
                                     F.col("t.size").cast("array<long>").alias("sizes")), "conversation-paths")
    nodes = materialize(paths.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
                        .mapInArrow(lambda rows: _stretch_nodes(rows, stretch), NODES), "prefix-nodes")

    upper = nodes.filter("is_open").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "size", "above")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    shared = upper.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    upper = upper.join(shared, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    upper = materialize(upper.drop("more"), "upper-nodes")
    below = upper.select(F.explode("above").alias("node"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("l"),
                         (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("s"))
    below = below.groupBy("node").agg(F.sum("l").alias("n_leaves"), F.sum("s").alias("saved"))
    upper = upper.drop("n_leaves", "saved").join(below, "node")

    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    closed = nodes.filter("not is_open")
    known = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    under_upper = closed.filter("parent_conv_id is null").select(columns).unionByName(upper.select(columns))
    out = under_upper.join(known, "parent", "left").select(*columns, "parent_conv_id").unionByName(
        closed.filter("parent_conv_id is not null").select(*columns, "parent_conv_id"))
    return out, nodes.select("node", F.explode("ends").alias("conv_id"))
