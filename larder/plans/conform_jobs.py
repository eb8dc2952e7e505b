"""Jobs for the cleaning and conformance steps, each reading a folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import conform
from larder.plans.purchases import feeds
from larder.sources.tables import read_table


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric text columns of the till feed parsed with defaults."""
    return conform.coerce_numbers(read_table(spark, data_dir, "pos_lines"))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates of both feeds with imputation flags."""
    return conform.coerce_dates(read_table(spark, data_dir, "pos_lines"), read_table(spark, data_dir, "web_orders"))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The till feed with snake-case headers and normalised white space."""
    return conform.clean_table(read_table(spark, data_dir, "pos_lines"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role binding of both sales feeds."""
    return conform.conform_schema({"pos_lines": read_table(spark, data_dir, "pos_lines"),
                                   "web_orders": read_table(spark, data_dir, "web_orders")})


def normalize_till_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines as typed sales rows."""
    return conform.normalize_till_sales(read_table(spark, data_dir, "pos_lines"))


def normalize_online_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online order lines as typed sales rows."""
    return conform.normalize_online_sales(read_table(spark, data_dir, "web_orders"))


def cost_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit cost per product code."""
    return conform.cost_dimension(read_table(spark, data_dir, "sku_master", file_order=True))


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand and lead time per product code."""
    return conform.inventory_snapshot(read_table(spark, data_dir, "sku_master"))


def normalize_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad spend as date, channel, spend and attributed revenue."""
    return conform.normalize_spend(read_table(spark, data_dir, "ad_spend"))


def catalogue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows with search name, price and grams."""
    return conform.catalogue_features(read_table(spark, data_dir, "sku_master"))


def clean_faq(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAQ rows with usable answers, one per question."""
    return conform.clean_faq(read_table(spark, data_dir, "faq_entries"))


def union_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both normalised feeds as one bag of sales rows."""
    pos, web, _ = feeds(spark, data_dir)
    return conform.union_sales(conform.normalize_till_sales(pos), conform.normalize_online_sales(web))


def enrich_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with unit cost and contribution margin."""
    pos, web, master = feeds(spark, data_dir)
    sales = conform.union_sales(conform.normalize_till_sales(pos), conform.normalize_online_sales(web))
    return conform.enrich_margin(sales, conform.cost_dimension(master))


def resolve_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with a readable product description."""
    pos, web, master = feeds(spark, data_dir)
    sales = conform.union_sales(conform.normalize_till_sales(pos), conform.normalize_online_sales(web))
    return conform.resolve_descriptions(sales, master, pos)


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased catalogue categories, the product keywords of sales slices."""
    master = read_table(spark, data_dir, "sku_master")
    return master.select(F.lower("category").alias("keyword")).where(F.col("keyword").isNotNull()).distinct()


BEST_DATE_RANGE = ("2024-01-01", "2024-03-31")


def filter_best_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines of the first quarter of 2024 by their best-parsing date column."""
    return conform.filter_best_date(read_table(spark, data_dir, "pos_lines"), *BEST_DATE_RANGE)
