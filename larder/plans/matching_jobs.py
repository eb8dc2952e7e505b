"""Bulk request-matching jobs: every user chat request against catalogue, FAQ and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import conform, matching, messages
from larder.sources.tables import read_table

RETRIEVE_LIMITS = {"faq": 3, "product": 5}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.requests(read_table(spark, data_dir, "chat_messages"))


def catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue features with a unique ``row_id`` (the master row's position in its file)."""
    master = read_table(spark, data_dir, "sku_master", file_order=True)
    return conform.catalogue_features(master.withColumn("row_id", F.col("file_order.row")), keep=["row_id"])


def keyword_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    master = read_table(spark, data_dir, "sku_master", file_order=True)
    items = matching.faq_items(read_table(spark, data_dir, "faq_entries")).unionByName(
        matching.product_items(master))
    return matching.keyword_retrieve(_requests(spark, data_dir), items, RETRIEVE_LIMITS)


def search_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-like values searched by text: master codes and names, till and online names."""
    master = read_table(spark, data_dir, "sku_master")
    pos = read_table(spark, data_dir, "pos_lines")
    web = read_table(spark, data_dir, "web_orders")
    return (master.select(F.col("sku").alias("value"))
            .union(master.select("description"))
            .union(pos.select("description"))
            .union(web.select("item_name")))


def search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.search_columns(_requests(spark, data_dir), search_values(spark, data_dir))


def faq_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.faq_snippet(read_table(spark, data_dir, "faq_entries"))


def facet_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.extract_facets(read_table(spark, data_dir, "chat_messages"))


def facet_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.facet_search(facet_asks(spark, data_dir), catalogue_rows(spark, data_dir))


def diet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.diet_filter(read_table(spark, data_dir, "sku_master", file_order=True))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.order_status(_requests(spark, data_dir), read_table(spark, data_dir, "shipments"),
                                 read_table(spark, data_dir, "web_orders"))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.latest_price(read_table(spark, data_dir, "sku_master", file_order=True),
                                 read_table(spark, data_dir, "pos_lines"))


def product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.product_ingredients(read_table(spark, data_dir, "sku_master"))


def latest_price_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.latest_price_all_tables(*[read_table(spark, data_dir, t) for t in ("sku_master", "pos_lines", "web_orders")])
