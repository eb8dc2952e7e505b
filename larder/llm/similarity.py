"""Exact Jaccard join of shingle sets by their rarest elements, and the groups that its links form.

Put the elements of all sets in one order.  Two sets whose Jaccard similarity reaches the threshold share most elements, so
they also share one of their first few: of a set of ``n`` elements, one more than it may lack of the other.  Only these
elements name buckets, and candidates are the pairs within a bucket.

Any order finds all links.  With rare elements first, dissimilar sets seldom meet, although they may share a common passage.
How common an element is comes from a count over all texts, in a table of fixed size where a few elements share a place.

In a crowded bucket a few pivots meet all others first; members that their links have joined need no further comparison, and
further pivots follow until every remaining pair has been compared.  Candidates are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import component_roots, stored
from larder.llm.flat_text import blocks, mix, small_batches, word_hashes
from larder.runtime import bounded_broadcast, ship_package

SKETCH = 128
PIVOTS = 16
#: Places of the table that counts elements, and how many of them travel in one row.
PLACES = 1 << 21
PART = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words; of all its words, if it has fewer."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    for _, data, starts in blocks(texts):
        words, before = word_hashes(data, starts)
        runs = max(0, len(words) - width + 1)
        hashed = mix(sum((words[k:k + runs] * factors[k] for k in range(width)), np.zeros(runs, np.uint64)))
        for a, b in zip(before, before[1:]):
            if b - a >= width:
                yield np.unique(hashed[a:b - width + 1])
            else:
                yield mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]


def set_key(elements: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    return int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def sketch(elements: np.ndarray) -> np.ndarray:
    """Counts of the elements by hash class, modulo 256."""
    return np.bincount((elements >> np.uint64(40)).astype(np.int64) % SKETCH, minlength=SKETCH).astype(np.uint8)


def place_of(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(PLACES - 1)).astype(np.int64)


def signatures(elements: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The rarest elements of a non-empty, sorted set by ``counts``; similar sets share at least one."""
    number = len(elements) - -(-percent * len(elements) // 100) + 1
    order = counts[place_of(elements)].astype(np.uint64) << np.uint64(32) | elements >> np.uint64(32)
    return elements[np.argsort(order, kind="stable")[:number]]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(x.split() for x in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def first_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows (bucket, member): pairs of each bucket's first ``PIVOTS`` members with all later ones (bucket null),
    and all members of larger buckets (b null)."""
    held = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    now, rank, last, pivots = None, 0, None, []
    for batch in chain(batches, [None]):
        sig, key = held[:2] if batch is None else (np.concatenate([held[k], batch.column(k).to_numpy()]) for k in (0, 1))
        same = sig[1:] == sig[:-1]
        shared = np.concatenate([[held[2]], same])[:len(sig)] | np.concatenate([same, [False]])[:len(sig)]
        upto = len(sig) - (batch is not None and len(sig) > 0)  # the last row's bucket may go on
        held = sig[upto:], key[upto:], bool(same[-1]) if len(same) else held[2]
        keep = np.flatnonzero(shared[:upto])
        pairs, crowded = set(), []
        for bucket, member in zip(sig[keep].tolist(), key[keep].tolist()):
            if bucket != now:
                now, rank, last, pivots = bucket, 0, None, []
            if member == last:
                continue
            pairs.update([(p, member) for p in pivots])
            if rank < PIVOTS:
                pivots.append(member)
            elif rank == PIVOTS:
                crowded += [(bucket, p) for p in pivots]
            if rank >= PIVOTS:
                crowded.append((bucket, member))
            last, rank = member, rank + 1
        yield _batch("bucket long, a long, b long", [None] * len(pairs) + [x for x, _ in crowded],
                     [a for a, _ in pairs] + [x for _, x in crowded], [b for _, b in pairs] + [None] * len(crowded))


def differences(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many elements the sets of each pair differ at least."""
    return np.minimum(sketches - others, others - sketches).sum(axis=-1, dtype=np.int64)


def near(n: np.ndarray, m: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs sizes and ``differences`` leave possible; this never errs, as sketches differ by less than sets do."""
    return (apart * (100 + percent) <= (100 - percent) * (n + m)) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))


def later_candidates(low: int, high: int, percent: int, nearest: bool):
    """From sorted rows (bucket, member, group, n, sketch): near pairs of each bucket's members ranked ``low`` to ``high`` with
    later members of other groups, in memory for ``high - low`` pivots; of each later member only the ``nearest`` pair, if set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rank, pivots = None, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, member, group, n = (batch.column(k).to_numpy() for k in range(4))
            sketches = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, SKETCH)
            cuts, pairs = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])), set()
            for a, b in zip(cuts, cuts[1:]):
                if bucket[a] != now:
                    now, rank, pivots = bucket[a], 0, [x[:0] for x in (member, group, n, sketches)]
                for at in range(a, b, 64):
                    rows = slice(at, min(at + 64, b))
                    ranks = rank + np.arange(rows.stop - at)
                    new = (ranks >= low) & (ranks < high)
                    first = np.concatenate([np.zeros(len(pivots[0]), np.int64), ranks[new] + 1])  # a pivot meets the rows after it
                    pivots = [np.concatenate([p, x[rows][new]]) for p, x in zip(pivots, (member, group, n, sketches))]
                    i, j = np.nonzero((group[rows][:, None] != pivots[1]) & (ranks[:, None] >= first))
                    found = np.zeros((3, 0), np.int64)
                    for part in range(0, len(i), 50_000):
                        x, y = i[part:part + 50_000] + at, j[part:part + 50_000]
                        apart = differences(sketches[x], pivots[3][y])
                        found = np.concatenate([found, np.stack([x, y, apart])[:, near(n[x], pivots[2][y], apart, percent)]], axis=1)
                    if nearest:
                        found = found[:, np.lexsort(found[[2, 0]])]
                        found = found[:, np.unique(found[0], return_index=True)[1]]
                    pairs.update(zip(pivots[0][found[1]].tolist(), member[found[0]].tolist()))
                    rank += rows.stop - at
            yield _batch("a long, b long", [a for a, _ in pairs], [b for _, b in pairs])
    return run


def _elements(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint64) for x in column]


def _sides(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the named columns of both sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs.select("a", "b", *[f"{c}_{side}" for side in "ab" for c in columns])


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that sizes and sketches rule out."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, SKETCH) for k in (3, 5))
                yield batch.select([0, 1]).filter(pa.array(near(batch.column(2).to_numpy(), batch.column(4).to_numpy(), differences(x, y), percent)))

    return _sides(pairs, sets, "n", "sketch").mapInArrow(close, "a long, b long")


def verified(pairs: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets reach the similarity."""
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_elements(batch.column(2)), _elements(batch.column(3))):
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return _sides(pairs, elements, "elements").mapInArrow(exact, "a long, b long")


def spelled(texts: DataFrame, pairs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """The elements of all sets in ``pairs``, from one document each."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            found = [(set_key(x), x.tobytes()) for x in shingle_sets(batch.column(0), width) if len(x)]
            yield _batch("set long, elements binary", *(zip(*found) if found else ([], [])))

    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct())
    owners = bounded_broadcast(stored(needed.join(sets, "set").select("doc_id").distinct()))
    found = texts.join(owners, "doc_id", "left_semi").select("text").mapInArrow(spell, "set long, elements binary")
    return stored(found.join(needed, "set", "left_semi").dropDuplicates(["set"]))


def connected(pairs: DataFrame, roots: DataFrame, texts: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """``roots`` (see ``component_roots``) with the links among ``pairs`` added.

    Each set is compared with its first partner before the others: most then stand in one component and need no more.
    """
    elements = spelled(texts, pairs, sets, width)
    for first_only in (True, False):
        for side in "ab":
            own = roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
            pairs = pairs.join(own, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
        apart = pairs = pairs.where("root_a != root_b").select("a", "b")
        if first_only:
            apart = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        roots = component_roots(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(verified(apart, elements, percent)))
    return roots


COUNTS = "part long, places binary, counts binary"


def packed(counts: np.ndarray) -> pa.RecordBatch:
    """``counts`` of all places in parts: which places are taken, one bit each, and the counts of these."""
    taken = counts.reshape(-1, PART) > 0
    parts = np.flatnonzero(taken.any(axis=1))
    return _batch(COUNTS, parts, [np.packbits(taken[k]).tobytes() for k in parts], [counts[k * PART:(k + 1) * PART][taken[k]].tobytes() for k in parts])


def add_packed(total: np.ndarray, part: int, places: bytes, counts: bytes) -> None:
    """Add a row of ``packed`` to the counts of all places."""
    total[part * PART:(part + 1) * PART][np.unpackbits(np.frombuffer(places, np.uint8)).view(bool)] += np.frombuffer(counts, np.uint32)


def element_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many elements of the sets of all ``texts`` fall on each place of a table.

    A task passes on only the places that its own texts take, so many small tasks write no more than a few large ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES, np.uint32)
        for batch in small_batches(batches, 0):
            elements = np.concatenate([*shingle_sets(batch.column(0), width), np.zeros(0, np.uint64)])
            counts += np.bincount(place_of(elements), minlength=PLACES).astype(np.uint32)
        yield packed(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES, np.uint32)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                add_packed(counts, *row)
        yield packed(counts)

    total = np.zeros(PLACES, np.uint32)
    for row in texts.select("text").mapInArrow(count, COUNTS).repartition("part").mapInArrow(add, COUNTS).collect():
        add_packed(total, *row)
    return total


def all_links(texts: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, width: int) -> DataFrame:
    """``roots`` (see ``component_roots``) with every link among ``sets`` (set, n, sketch, doc_id) of ``texts`` (doc_id, text) added."""
    counts = element_counts(texts, width)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            found = [(signatures(x, percent, counts), set_key(x)) for x in shingle_sets(batch.column(0), width) if len(x)]
            if found:
                yield _batch("bucket long, member long", np.concatenate([s for s, _ in found]).view(np.int64), np.repeat([k for _, k in found], [len(s) for s, _ in found]))

    ordered = texts.select("text").mapInArrow(sign, "bucket long, member long").repartition("bucket").sortWithinPartitions("bucket", "member")
    found = stored(ordered.mapInArrow(first_candidates, "bucket long, a long, b long"))
    pairs = stored(close_pairs(found.where("b is not null").select("a", "b").distinct(), sets, percent))
    roots = connected(pairs, roots, texts, sets, percent, width)

    rest, low, high, nearest = found.where("b is null").select("bucket", F.col("a").alias("member")).distinct(), PIVOTS, 1_024, True
    while not rest.isEmpty():
        grouped = stored(rest.join(roots, F.col("member") == F.col("node"), "left").select("bucket", "member", F.coalesce("root", "member").alias("group")))
        sizes = grouped.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("size"))
        unsettled = grouped.join(sizes.where(f"x < y and size > {low}"), "bucket")
        rows = unsettled.join(sets, F.col("member") == F.col("set")).select("bucket", "member", "group", "n", "sketch")
        met = rows.repartition("bucket").sortWithinPartitions("bucket", "member").mapInArrow(later_candidates(low, high, percent, nearest), "a long, b long")
        more = stored(met.distinct())
        if not more.isEmpty():
            roots = connected(more, roots, texts, sets, percent, width)
        if nearest:  # most members are joined now; the same pivots then meet all that are not
            rest, nearest = unsettled.select("bucket", "member"), False
        else:
            rest, low, high, nearest = unsettled.where(f"size > {high}").select("bucket", "member"), high, high * 4, True
    return roots


def similarity_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 4) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest id that links lead to.

    A document's set holds its distinct runs of ``width`` lower-cased words (all words, if there are fewer); two documents
    link when their sets' Jaccard similarity is ``percent`` or more.  Null and blank texts have empty sets and link with
    nothing.  Rows that repeat an id are told apart by their text.  Rows without an id belong to their text's group, which
    is null if no row of it has an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows = [(len(x), set_key(x), sketch(x).tobytes()) if len(x) else (0, None, None) for x in shingle_sets(batch.column(1), width)]
            yield _batch("doc_id long, n long, set long, sketch binary", batch.column(0), *(zip(*rows) if rows else ([], [], [])))

    members = stored(texts.mapInArrow(describe, "doc_id long, n long, set long, sketch binary"))
    sets = members.where("set is not null").groupBy("set").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("doc_id"))
    roots = all_links(texts, sets, spark.createDataFrame([], "node long, root long"), percent, width)
    grouped = members.join(roots, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("root", "set"))
    smallest = grouped.where("set is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))
