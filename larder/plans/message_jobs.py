"""Message labelling jobs over the chat message export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import messages
from larder.runtime import warehouse
from larder.sources import publish
from larder.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def tag_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.tag_language(_messages(spark, data_dir))


def tag_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.tag_intent(_messages(spark, data_dir))


def product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that mean something about products; the dictionary is small and does not grow with sales or chats."""
    return read_table(spark, data_dir, "product_terms").where("english is not null")


def term_lexicon(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """The terms of each English form."""
    rows = product_vocabulary(spark, data_dir).groupBy("english").agg(F.sort_array(F.collect_set("term"))).collect()
    return dict(sorted((r[0], r[1]) for r in rows))


def tag_intent_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    words = product_vocabulary(spark, data_dir).select("kind", F.explode(F.array("term", "english")).alias("word"))
    rows = words.groupBy("kind").agg(F.sort_array(F.collect_set("word"))).collect()
    return messages.tag_intent_multilingual(_messages(spark, data_dir), {r[0]: r[1] for r in rows})


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.tag_sentiment(_messages(spark, data_dir))


def tag_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.tag_triage(_messages(spark, data_dir))


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.sanitize_text(_messages(spark, data_dir))


def extract_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.extract_facets(_messages(spark, data_dir))


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.normalize_terms(_messages(spark, data_dir), term_lexicon(spark, data_dir))


def enrich_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Label every message, store the labelled table (replacing the previous one) and return it."""
    target = target or warehouse(spark)
    labelled = messages.enrich_messages(_messages(spark, data_dir))
    publish.publish_tables(spark, {"enriched_messages": (labelled, None)}, target)
    return publish.read_published(spark, target, "enriched_messages")


def message_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_label_report(messages.enrich_messages(_messages(spark, data_dir)))
