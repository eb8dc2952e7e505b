"""Request-matching jobs over product names, and the whole customer product-question job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import conform, corpus, messages, name_match, sessions
from larder.operators.matching import facet_search
from larder.plans.matching_jobs import catalogue_rows
from larder.plans.message_jobs import term_lexicon
from larder.plans.report_jobs import product_index
from larder.runtime import stored
from larder.sources.tables import read_table, spread


def in_catalogue_wording(spark: SparkSession, data_dir: str, chat: DataFrame) -> DataFrame:
    """Messages with the product terms of any language rewritten to the catalogue's English."""
    return chat.withColumn("text", messages.normalize_terms_columns("text", term_lexicon(spark, data_dir))[0])


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests in the catalogue's wording, which many steps use; it is worked out once for every distinct text."""
    asked = stored(messages.requests(read_table(spark, data_dir, "chat_messages")).select("request_id", "text"))
    told = in_catalogue_wording(spark, data_dir, spread(asked.select(F.col("text").alias("said")).distinct().withColumn("text", F.col("said"))))
    return stored(asked.withColumnRenamed("text", "said").join(told, "said").select("request_id", "text"))


def fuzzy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.fuzzy_products(_requests(spark, data_dir), product_index(spark, data_dir))


def match_faq(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.match_faq(messages.requests(read_table(spark, data_dir, "chat_messages")), conform.clean_faq(read_table(spark, data_dir, "faq_entries")))


def link_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names a request can be linked to: master and till descriptions, cleaned."""
    master = read_table(spark, data_dir, "sku_master")
    pos = read_table(spark, data_dir, "pos_lines")
    return corpus.product_index([F.col("description"), F.col("description")], [master, pos])


def link_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.link_product(_requests(spark, data_dir), link_names(spark, data_dir))


def tiered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.tiered_search(_requests(spark, data_dir), catalogue_rows(spark, data_dir))


def size_aware_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest products for the requests that facet search cannot answer."""
    asked, catalogue = _requests(spark, data_dir), stored(catalogue_rows(spark, data_dir))
    found = facet_search(messages.with_facets(asked.select("request_id", "text")), catalogue).select("request_id").distinct()
    return name_match.size_aware_match(asked.join(found, "request_id", "left_anti"), catalogue)


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.quote_prices(_requests(spark, data_dir), catalogue_rows(spark, data_dir))


def themed_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.themed_picks(product_index(spark, data_dir))


def exclude_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match.exclude_allergens(messages.requests(read_table(spark, data_dir, "chat_messages")), read_table(spark, data_dir, "sku_master"))


ITEM = "struct<rank:int, sku:string, name:string, grams:bigint, price:double>"


def answer_product_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request: normalise terms, extract facets, search by facets (fuzzy size-aware
    fallback when that finds nothing), and recommend from the session's preferences."""
    chat = read_table(spark, data_dir, "chat_messages")
    catalogue = stored(catalogue_rows(spark, data_dir))
    chat = stored(in_catalogue_wording(spark, data_dir, spread(chat)))
    asks = stored(messages.with_facets(messages.requests(chat).select("request_id", "session_id", "seq", "text")))
    by_facets = stored(facet_search(asks.select("request_id", "families", "styles", "grams"), catalogue))
    fallback = name_match.size_aware_match(asks.join(by_facets.select("request_id").distinct(), "request_id", "left_anti"), catalogue)

    def items(df: DataFrame, method: str) -> DataFrame:
        return df.groupBy("request_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "sku", "name", "grams", "price"))),
                        lambda s: s).alias("items")).withColumn("method", F.lit(method))

    found = items(by_facets, "facets").unionByName(items(fallback, "fuzzy"))
    prefs = sessions.session_preferences(chat, catalogue)
    recs = sessions.recommend(prefs, catalogue).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "sku", "name", "grams", "price"))).alias("recommendations"))
    out = (asks.join(found, "request_id", "left").join(recs, "request_id", "left"))
    empty = F.array().cast(f"array<{ITEM}>")
    return out.select(
        "request_id", "session_id", "seq", "families", "styles", "grams",
        F.coalesce("method", F.lit("none")).alias("method"),
        F.coalesce("items", empty).alias("items"),
        F.coalesce("recommendations", empty).alias("recommendations"))
