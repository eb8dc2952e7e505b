"""Near-duplicate groups by one-permutation hashing, banded buckets and star-shaped candidates.

A text's set holds its runs of words.  One hash deals the elements to ``BINS`` bins, and each bin keeps its smallest element.
An empty bin copies the first non-empty one in an order of its own, the same for all texts ("optimal densification"), so
every bin of two sets agrees with the probability of their Jaccard similarity.  ``ROWS`` bins make a band, and sets that
agree in a band share a bucket.

A bucket's members are compared with one centre only, so candidates grow with the members and not with their square.  A
link between two members that are both far from the centre would be lost; so in buckets that still hold several groups,
every member then meets the most similar member of another group, until a round joins nothing.  Links are confirmed on the
full sets.

At a similarity of 0.85, 32 bands of 8 bins miss one pair in 26,000, and a member's most similar stranger may hide a link to
the next one.  So an exact join by rare elements follows; it only has to verify pairs that are not in one group yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import component_roots, stored
from larder.llm.flat_text import mix
from larder.llm.similarity import all_links, set_key, shingle_sets, sketch, spelled, verified
from larder.runtime import ship_package

BINS = 256
ROWS = 8
#: Members of a crowded bucket that are compared in one go; larger buckets are dealt at random, anew in each round.
BLOCK = 1_024
#: Pairs whose signatures agree less than the threshold by this many standard deviations are no candidates.
SLACK = 5


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` densified minima for each non-empty, sorted set of 64-bit hashes."""
    elements, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    bins = (elements >> np.uint64(56)).astype(np.int64)
    first = np.concatenate([[True], (row[1:] != row[:-1]) | (bins[1:] != bins[:-1])])  # sorted, so a bin's first is its least
    out, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    out[row[first], bins[first]], filled[row[first], bins[first]] = elements[first], True
    texts, empty = np.nonzero(~filled)
    attempt = 0
    while len(texts):
        attempt += 1
        donor = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt << 16)) % np.uint64(BINS)).astype(np.int64)[empty]
        found = filled[texts, donor]
        out[texts[found], empty[found]] = out[texts[found], donor[found]]
        texts, empty = texts[~found], empty[~found]
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket name per band and row of ``signatures``."""
    bands = mix(minima.reshape(len(minima), -1, ROWS)) * mix(np.arange(1, ROWS + 1, dtype=np.uint64))
    return mix(bands.sum(axis=2) + mix(np.arange(BINS // ROWS, dtype=np.uint64) + np.uint64(1 << 32))).view(np.int64)


def describe(width: int):
    """From (doc_id, text): the set's size and name, its signature cut to a byte per bin, its sketch for the exact join, and its
    buckets; null for empty sets."""
    kinds = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("sketch", pa.binary()), ("classes", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, start, held = [], 0, 0
            for at, elements in enumerate(shingle_sets(batch.column(1), width), 1):
                sets.append(elements)
                held += len(elements)
                if at == batch.num_rows or len(sets) == 512 or held > 500_000:
                    full = [x for x in sets if len(x)]
                    minima = signatures(full) if full else np.zeros((0, BINS), np.uint64)
                    rows = iter(zip(map(set_key, full), minima.astype(np.uint8), map(sketch, full), band_keys(minima)))
                    found = [next(rows) if len(x) else None for x in sets]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, len(sets)).cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([f and f[0] for f in found], pa.int64()), pa.array([f and f[1].tobytes() for f in found], pa.binary()),
                        pa.array([f and f[2].tobytes() for f in found], pa.binary()), pa.array([f and f[3] for f in found], pa.list_(pa.int64()))], schema=kinds)
                    sets, start, held = [], at, 0
    return run


def least_agreement(percent: int) -> int:
    """Bins in which sets of the wanted similarity agree at least."""
    share = percent / 100
    return int(BINS * share - SLACK * (BINS * share * (1 - share)) ** 0.5)


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) that sizes and signatures leave possible."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BINS) for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((x == y).sum(axis=1) >= least_agreement(percent)))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    alike = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return alike.select("a", "b", "sketch_a", "sketch_b").mapInArrow(check, "a long, b long")


def nearest_strangers(percent: int):
    """From rows (bucket, part, member, root, sketch), sorted by the first two: each member with the member of its bucket's part
    that has another root and agrees with it most, if that is enough."""
    least = least_agreement(percent)

    def pairs(member: np.ndarray, root: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
        for k in range(len(member)):
            agree = np.where(root != root[k], (sketches == sketches[k]).sum(axis=1), 0)
            best = int(agree.argmax())
            if agree[best] >= least:
                yield min(member[k], member[best]), max(member[k], member[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def flush() -> set:
            if len(held) < 2:
                return set()
            member, root = (np.array([r[k] for r in held], np.int64) for k in (0, 1))
            return set(pairs(member, root, np.frombuffer(b"".join(r[2] for r in held), np.uint8).reshape(-1, BINS)))

        for batch in batches:
            found = set()
            for bucket, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, part) != now:
                    found |= flush()
                    now, held = (bucket, part), []
                held.append(row)
            yield pa.RecordBatch.from_pydict({k: pa.array([p[i] for p in found], pa.int64()) for i, k in enumerate("ab")})
        yield pa.RecordBatch.from_pydict({k: pa.array([p[i] for p in flush()], pa.int64()) for i, k in enumerate("ab")})
    return run


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id that links lead to) and kept (it is that document).

    A document's set holds its distinct runs of ``width`` lower-cased words (all words, if there are fewer); two documents
    link when their sets' Jaccard similarity is ``percent`` or more.  Null and blank texts have empty sets, link with nothing
    and are kept.  Repeated rows stay, with equal results.  Rows without an id belong to their text's group, and are not kept;
    the group's id is null if no row of it has one.  Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    members = stored(texts.mapInArrow(describe(width), "doc_id long, n long, set long, sketch binary, classes binary, buckets array<long>"))
    sets = stored(members.where("set is not null").groupBy("set").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("classes").alias("classes"), F.first("buckets").alias("buckets"), F.min("doc_id").alias("doc_id")))

    dealt = sets.select(F.explode("buckets").alias("bucket"), F.col("set").alias("member"))
    centres = dealt.groupBy("bucket").agg(F.min("member").alias("centre"), F.count("*").alias("size")).where("size > 1")
    shared = stored(dealt.join(centres, "bucket"))
    tried = stored(likely(shared.where("member != centre").select(F.col("centre").alias("a"), F.col("member").alias("b")).distinct(), sets, percent))
    links = verified(tried, spelled(texts, tried, sets, width), percent)
    roots = component_roots(links)

    crowded = shared.where("size > 2").select("bucket", "member", "size")
    turn = 0
    while True:
        turn += 1
        named = crowded.join(roots, F.col("member") == F.col("node"), "left").select("bucket", "member", "size", F.coalesce("root", "member").alias("root"))
        mixed = named.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
        part = F.pmod(F.xxhash64("member", "bucket", F.lit(turn)), F.ceil(F.col("size") / BLOCK))
        rows = named.join(mixed, "bucket").join(sets.select(F.col("set").alias("member"), "sketch"), "member").select(
            "bucket", part.alias("part"), "member", "root", "sketch")
        met = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(nearest_strangers(percent), "a long, b long")
        new = stored(met.distinct().join(tried, ["a", "b"], "left_anti"))
        found = stored(verified(new, spelled(texts, new, sets, width), percent)) if not new.isEmpty() else new
        if found.isEmpty():
            break
        tried = tried.unionAll(new)
        roots = component_roots(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(found))

    roots = all_links(texts, sets.select("set", "n", F.col("classes").alias("sketch"), "doc_id"), roots, percent, width)
    grouped = members.join(roots, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("root", "set"))
    smallest = sets.join(roots, F.col("set") == F.col("node"), "left").groupBy(F.coalesce("root", "set").alias("group")).agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return grouped.join(smallest, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"),
                                                          F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept"))
