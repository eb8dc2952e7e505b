"""Jobs over a folder of tables: each applies one operator of this package to the whole table it is meant for."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import importance, leaks, main_text, minhash, mixing, neighbours, quality, similarity, token_counts, token_files
from larder.llm import personal_data as pii
from larder.runtime import job_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(column: str, parts: int) -> F.Column:
    """The fold of a row: the crc32 of its id's text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string")) % parts


#: From this score on, a document counts as good.
GOOD_SCORE = 0.7


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Learned from three of four folds of the labelled documents; the fold 2 stays unseen."""
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    return quality.fit_quality(read(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches ``GOOD_SCORE``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 85 % alike."""
    return similarity.similarity_groups(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage's place and edits."""
    return leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources gain weight (shares to the power 0.5), in a global random order."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in code points."""
    pages = read(spark, data_dir, "pages")
    found = main_text.extract_main_text(pages, main_text.fit_labeller(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; ``spans`` also has what contexts revealed."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    plain, full = ([pii.by_kind(kind, more) for kind in pii.KINDS] for more in (False, True))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(pii.span_list(plain), 256).alias("base_sha256"), pii.span_list(full).alias("spans"))


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``docs`` written as token files to a new shared folder, and every document's place as read back from them."""
    path = f"{job_folder(docs.sparkSession, 'tokens')}/files"
    token_files.write_token_files(docs, path, tokenizer_definition())
    return token_files.read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids in the files."""
    return encoded_documents(read(spark, data_dir, "documents"))


def token_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = token_counts.read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"))
    return token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 85 % alike, found by banded signatures."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"), percent=85, width=3)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble those of the benchmark."""
    return importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
