"""Documents as files of token ids, in ascending order of their ids, and back.

A file set is a Parquet table with one row per run of documents: its place (``part``, ``run``), the documents' ids and
numbers of tokens, and the run's tokens as independently coded, checksummed blocks (``range_coder``).  Every document ends
with ``end_id``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.flat_text import small_batches
from larder.llm.range_coder import decode_blocks, encode_blocks
from larder.runtime import ship_package

#: A run closes when it holds this many tokens; a task's memory grows with it, not with the table.
RUN_TOKENS = 2_000_000
CACHED_PIECES = 150_000
FILES = ("part int, run int, doc_ids array<bigint>, n_tokens array<bigint>, tokens bigint, "
         "blocks array<struct<n:int,crc32:bigint,code:binary>>")
PIECE = re.compile(r"[ \n]?[^ \n]+|[ \n]")


class Encoder:
    """Whole texts to little-endian 32-bit ids, as the tokenizer encodes them, without special tokens added.

    A byte-level tokenizer cuts texts before every single space or line break between words, so each such piece is encoded
    once and remembered.  Texts with other runs of white space or with added tokens, and other tokenizers, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        d = json.loads(definition)
        split = d["pre_tokenizer"] or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                         and not d["normalizer"] and not d["post_processor"] and not d["truncation"] and not d["padding"])
        self.whole = re.compile("|".join([r"\s\s", *(re.escape(t["content"]) for t in d["added_tokens"])]))

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if not self.by_piece or self.whole.search(text):
                yield self._library([text])[0]
                continue
            pieces = PIECE.findall(text)
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            new = list(set(pieces).difference(self.known))
            self.known.update(zip(new, self._library(new)))
            yield b"".join(map(self.known.__getitem__, pieces))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Encode every whole text and write the file set to ``path``, which must not exist.

    ``tokenizer`` is the tokenizer's JSON definition.  Null texts are empty.  Rows with equal ids follow each other in an
    order fixed by their text, rows without an id come first.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, run, ids, coded, size = Encoder(tokenizer), TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(coded), "<u4")
            return pa.RecordBatch.from_pylist([{"part": part, "run": run, "doc_ids": ids, "n_tokens": [len(c) // 4 for c in coded], "tokens": len(tokens),
                                                "blocks": encode_blocks(tokens)}], schema)

        for batch in small_batches(batches, 1):
            for doc, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids.append(doc)
                coded.append(found + end)
                size += len(coded[-1]) // 4
                if size >= RUN_TOKENS:
                    yield row()
                    run, ids, coded, size = run + 1, [], [], 0
        if ids:
            yield row()

    block = pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("code", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                        ("tokens", pa.int64()), ("blocks", pa.list_(block))])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, FILES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document, from the files: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32, and its ids if asked.

    Every block is checked against its checksum.
    """
    ship_package(spark)
    files = spark.read.schema(FILES).parquet(path)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    runs = files.select("part", "run", "tokens").withColumn("within", F.sum("tokens").over(Window.partitionBy("part").orderBy("run")) - F.col("tokens"))
    places = runs.join(before, "part").select("part", "run", (F.col("before") + F.col("within")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, run, docs, sizes, _, blocks = (c[0].as_py() for c in batch.slice(k, 1).columns)
                raw = decode_blocks(blocks).astype("<u4")
                cuts = list(accumulate(sizes, initial=0))
                own = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
                columns = [pa.array([part] * len(docs), pa.int32()), pa.array([run] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                           pa.array(cuts[:-1], pa.int64()), pa.array(sizes, pa.int64()), pa.array([crc32(x.tobytes()) for x in own], pa.int64()),
                           pa.array([x.astype(np.int32) if with_ids else None for x in own], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "run", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])

    rows = files.mapInArrow(decode, "part int, run int, doc_id long, at long, n_tokens long, ids_crc32 long, ids array<int>")
    return rows.join(places, ["part", "run"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
