"""Importance resampling towards a target distribution of hashed words and word pairs.

Texts are cut at line ends.  Corpora repeat lines, so the features of each distinct line are counted once and multiplied by
its occurrences; word pairs that span a line end are counted apart.  A bucket of features is worth the logarithm of how much
commoner it is in the target than in the documents, and a document the mean over its features.  Gumbel noise from the
document's id turns the highest scores into a random draw without replacement in proportion to these weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.components import stored
from larder.runtime import ship_package

#: Distinct lines that a task remembers while it weighs documents.
MEMORY_BYTES = 32 << 20
#: Lower-cases A-Z, keeps digits, a-z and all bytes of other scripts, and makes a blank of every other byte.
_LETTERS = bytes(k + 32 if 65 <= k <= 90 else k if 48 <= k <= 57 or 97 <= k <= 122 or k > 127 else 32 for k in range(256))


def line_words(line: bytes) -> list[bytes]:
    return line.translate(_LETTERS).split()


def pair_hash(a: bytes, b: bytes) -> int:
    return crc32(b, crc32(b" ", crc32(a)))


def line_features(words: list[bytes]) -> np.ndarray:
    """Hashes of a line's words and pairs of neighbouring words."""
    return np.array([*map(crc32, words), *map(pair_hash, words, words[1:])], np.int64)


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text binary) fall in each bucket."""
    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for line, times in zip(*(c.to_pylist() for c in batch.columns)):
                np.add.at(total, line_features(line_words(line)) % buckets, times)
        yield _counts(total)

    def count_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                last = None
                for line in text.split(b"\n"):
                    if words := line_words(line):
                        if last is not None:
                            total[pair_hash(last, words[0]) % buckets] += 1
                        last = words[-1]
        yield _counts(total)

    lines = texts.select(F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    parts = lines.select(F.col("line").cast("binary"), "times").mapInArrow(count_lines, "bucket long, n long")
    seams = texts.where(F.expr("position('\n' in cast(text as string)) > 0")).mapInArrow(count_seams, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.unionAll(seams).groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def _counts(total: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(total)
    return pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share of the target over its share of the documents, both smoothed by one."""
    size, own_total, target_total = len(own), int(own.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (own_total + size) / ((s + 1) * (target_total + size))))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weigh(gains: np.ndarray):
    """From (doc_id, text): doc_id, words, n_features and weight, the floored mean gain of the text's features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = {}, 0
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                count = total = 0
                last = None
                for line in text.split(b"\n"):
                    found = known.get(line)
                    if found is None:
                        words = line_words(line)
                        found = len(words), int(gains[line_features(words) % len(gains)].sum()), words[0] if words else b"", words[-1] if words else b""
                        if held > MEMORY_BYTES:
                            known, held = {}, 0
                        known[line], held = found, held + len(line) + 300
                    if found[0]:
                        total += found[1] + (int(gains[pair_hash(last, found[2]) % len(gains)]) if count else 0)
                        count, last = count + found[0], found[3]
                features = max(0, 2 * count - 1)
                rows.append((count, features, total // features if features else 0))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "words", "n_features", "weight"])
    return run


def resample(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 25, min_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more so that their words resemble those of ``target`` (text).

    Returns doc_id, n_features, weight, score and rank for every document; rank counts the drawn ones from the highest score,
    ties to the smaller id, and is null for all others.  A null or empty text has no features and weight 0.  Repeated rows are
    drawn one by one.  Rows without an id share one noise value and come last among ties.  Other columns are ignored; an empty
    table gives an empty result, an empty target weights by rarity alone.
    """
    ship_package(docs.sparkSession)

    def raw(df: DataFrame, column: str) -> F.Column:
        return F.coalesce(df[column].cast("string"), F.lit("")).cast("binary").alias("text")

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), raw(docs, text_col))
    gains = bucket_gains(feature_counts(texts.select("text"), buckets), feature_counts(target.select(raw(target, "text")), buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    weighed = stored(texts.mapInArrow(weigh(gains), "doc_id long, words long, n_features long, weight long").select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel).alias("score"), (F.col("words") >= min_words).alias("eligible")))

    # Scores are whole numbers within a few ten thousand, so this table stays small whatever the number of documents.
    sizes = weighed.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    ahead = sizes.select(F.col("score").alias("at"), (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("ahead"),
                         F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = weighed.withColumn("place", place).join(F.broadcast(ahead), (F.col("score") == F.col("at")) & F.col("eligible"), "left")
    rank = F.col("ahead") + F.col("place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
