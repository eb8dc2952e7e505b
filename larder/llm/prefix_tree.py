"""The prefix tree of conversations, from the common prefixes of sorted neighbours.

Every conversation becomes a sequence of turn digests.  Equal sequences are merged, the rest are sorted, so that those below
one node stand together.  Within a block of sorted sequences, union-find takes the links between neighbours by descending
length of their common prefix: each merge of two components makes (or widens) the branching node at that depth, and closes the
unbranched stretches above which the merged components stood.

Nodes that reach into a neighbouring block are contracted to their part of the totals, named by their prefix.  All totals
are sums and minima, as a node, a child or a leaf counts in the block where it begins, so the parts of such nodes are merged
by one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import stored
from larder.runtime import bounded_broadcast, ship_package

#: Bytes of a turn's digest.
UNIT = 16
#: Turns of the sequences that a task holds at once, and ids joined to one piece of text.
BLOCK_TURNS = 200_000
PIECE_IDS = 4_096

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
         " ends binary, name binary, parent binary")


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two sequences share."""
    low, high = 0, min(len(a), len(b)) // UNIT
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * UNIT:middle * UNIT] == b[low * UNIT:middle * UNIT]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_names(sequence: bytes, depth: int) -> list[bytes]:
    """Names of a sequence's prefixes of 0 to ``depth`` turns."""
    running, names = hashlib.md5(), []
    for k in range(depth + 1):
        names.append(running.digest())
        running.update(sequence[k * UNIT:(k + 1) * UNIT])
    return names


class Component:
    """Neighbouring sequences below one node, with the node's totals over their block."""

    __slots__ = ("low", "high", "depth", "members", "least", "leaves", "children", "saved", "ends", "orphans")

    def __init__(self, at: int, depth: int, members: int, least: int, ends: bytes, is_leaf: bool):
        self.low = self.high = at
        self.depth, self.members, self.least, self.leaves, self.ends = depth, members, least, int(is_leaf), ends
        self.children, self.saved, self.orphans = 0, 0, []

    def absorb(self, other: Component) -> None:
        """Take in the right neighbour, whose node is the same."""
        self.high, self.least, self.ends = other.high, min(self.least, other.least), self.ends or other.ends
        for total in ("members", "leaves", "children", "saved"):
            setattr(self, total, getattr(self, total) + getattr(other, total))
        small, self.orphans = sorted((self.orphans, other.orphans), key=len)
        self.orphans.extend(small)


def block_nodes(rows: list[tuple], before: int, after: int) -> list[list]:
    """Rows of ``NODES`` for sorted, distinct sequences (turns, words per turn, members, least id, hash of ids).

    ``before`` and ``after`` are the turns shared with the sequences next to the block, -1 if there are none.
    """
    turns, last = [r[0] for r in rows], len(rows) - 1
    shared = [before, *map(common_turns, turns, turns[1:]), after]
    first_names, last_names = prefix_names(turns[0], before), prefix_names(turns[-1], after)
    parts = [Component(k, len(t) // UNIT, *rows[k][2:], shared[k + 1] < len(t) // UNIT) for k, t in enumerate(turns)]
    out: list[list] = []

    def rise(part: Component, depth: int) -> None:
        """Write the nodes of ``part`` that are deeper than ``depth``."""
        words = rows[part.low][1]
        while part.depth > depth:
            k = part.depth
            begun = part.low == 0 and k <= before
            name = first_names[k] if begun else last_names[k] if part.high == last and k <= after else None
            part.saved += (part.members - (not begun)) * (int(words[k - 1]) if k else 0)
            for child in part.orphans:
                child[2], child[9] = (part.least, None) if name is None else (None, name)
            node = [part.least, k, None, part.members, part.children, part.leaves, part.saved, part.ends, name, None]
            out.append(node)
            part.depth, part.children, part.ends, part.orphans = k - 1, int(not begun), None, [node]

    above = list(range(len(rows)))

    def root(k: int) -> int:
        while above[k] != k:
            above[k] = k = above[above[k]]
        return k

    for edge in np.argsort(-np.array(shared[1:-1], np.int64), kind="stable").tolist():
        left, right = root(edge), root(edge + 1)
        rise(parts[left], shared[edge + 1])
        rise(parts[right], shared[edge + 1])
        parts[left].absorb(parts[right])
        above[right] = left
    rise(parts[root(0)], -1)
    return out


def forest(neighbours: dict[int, tuple[int, int]]):
    """Nodes of each partition's sorted sequences; ``neighbours`` holds the turns its ends share with the partitions around it."""
    fields = [f.split() for f in NODES.split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = neighbours.get(TaskContext.get().partitionId(), (-1, -1))
        rows, held = [], 0

        def tables(nodes: list[list]) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(nodes), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes[k:k + 50_000]), kinds)], schema=kinds)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > BLOCK_TURNS:
                    reach = common_turns(rows[-1][0], row[0])
                    yield from tables(block_nodes(rows, before, reach))
                    rows, held, before = [], 0, reach
                rows.append(row)
                held += 1 + len(row[1])
        if rows:
            yield from tables(block_nodes(rows, before, after))
    return run


def partition_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's number with its first and its last sequence."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first, last = first if first is not None else batch.column(0)[0].as_py(), batch.column(0)[-1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "first": [first], "last": [last]})


def shared_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each partition, in order, how many turns its first sequence shares with the last one before it; -1 if there is none."""
    previous = None
    for batch in batches:
        found = []
        for first, last in zip(*(batch.column(k).to_pylist() for k in (1, 2))):
            found.append(-1 if previous is None else common_turns(previous, first))
            previous = last
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["part", "shared"])


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows (name, id): ids joined by commas, in pieces, with the piece's first id."""
    now, ids = None, []

    def piece() -> tuple:
        return now, ids[0], ",".join(map(str, ids))

    for batch in batches:
        done = []
        for name, number in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (name != now or len(ids) == PIECE_IDS):
                done.append(piece())
                ids = []
            now = name
            ids.append(number)
        yield _pieces(done)
    yield _pieces([piece()] if ids else [])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.string(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=["sequence", "first", "ids"])


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted pieces (name, first id, ids): the SHA-256 of each name's whole list."""
    now, running = None, None
    for batch in batches:
        done = []
        for name, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if name == now:
                running.update(b",")
            else:
                if running:
                    done.append((now, running.digest()))
                now, running = name, hashlib.sha256()
            running.update(ids.encode())
        yield _hashes(done)
    yield _hashes([(now, running.digest())] if running else [])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], names=["sequence", "ends"])


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Returns conv_id (the smallest conversation that begins so), depth (its turns), parent_conv_id (conv_id of the beginning
    that is one turn shorter), n_convs, n_children, n_leaves (longest beginnings below it), saved_tokens (words that need no
    second pass when each beginning below it is read once) and ends_sha256 (SHA-256 of the comma-joined, ascending ids of the
    conversations that end here).

    Turns are ordered by ``turn``, null first; turns with equal numbers, repeated rows among them, all count, in an order that
    their content decides.  A null role or text counts as empty.  Rows without a conversation id belong to none and are left
    out.  ``ids`` (conv_id) may name conversations without any turn.  Other columns are ignored; without any conversation the
    result is empty.  One conversation's digests, 20 bytes a turn, must fit a task's memory.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    ordered = digests.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))).alias("all"))
    told = ordered.select("conv_id", F.unhex(F.array_join("all.digest", "")).alias("turns"), F.col("all.words").alias("words"))
    if ids is not None:
        silent = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(told, "conv_id", "left_anti")
        told = told.unionByName(silent.select("conv_id", F.lit(b"").alias("turns"), F.array().cast("array<int>").alias("words")))
    told = stored(told.withColumn("sequence", F.md5("turns")))

    pieces = told.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    pieces = pieces.mapInArrow(join_ids, "sequence string, first long, ids string")
    ends = pieces.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(hash_ids, "sequence string, ends binary")
    distinct = told.groupBy("sequence").agg(F.first("turns").alias("turns"), F.first("words").alias("words"), F.count("*").alias("members"),
                                            F.min("conv_id").alias("least"))
    sequences = stored(distinct.join(ends, "sequence").select("turns", "words", "members", "least", "ends").repartitionByRange("turns").sortWithinPartitions("turns"))

    edges = sequences.select("turns").mapInArrow(partition_ends, "part long, first binary, last binary")
    met = edges.repartition(1).sortWithinPartitions("part").mapInArrow(shared_ends, "part long, shared long").collect()  # two numbers per partition
    reach = [r["shared"] for r in met] + [-1]
    nodes = stored(sequences.mapInArrow(forest({r["part"]: (reach[k], reach[k + 1]) for k, r in enumerate(met)}), NODES))

    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = stored(nodes.where("name is not null").groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *totals, F.max("ends").alias("ends"), F.max("parent").alias("parent")))
    every = nodes.where("name is null").drop("name").unionByName(split.drop("name"), allowMissingColumns=True)
    parents = bounded_broadcast(split.select(F.col("name").alias("parent"), F.col("conv_id").alias("of_parent")))
    return every.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
