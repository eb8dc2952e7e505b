"""The dashboard load: raw feeds and master into the published purchases fact.

Each job function takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw exports as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import conform
from larder.runtime import warehouse
from larder.sources import publish
from larder.sources.tables import read_table


def feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(till lines, online order lines, product master with file order)."""
    return (read_table(spark, data_dir, "pos_lines"), read_table(spark, data_dir, "web_orders"),
            read_table(spark, data_dir, "sku_master", file_order=True))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases fact as a lazy plan (nothing is written)."""
    pos, web, master = feeds(spark, data_dir)
    return conform.purchases_fact(pos, web, master)


def _publish_all(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    pos, web, master = feeds(spark, data_dir)
    fact = conform.purchases_fact(pos, web, master)
    with_month = fact.withColumn("month", F.date_format("date", "yyyy-MM"))
    tables = {
        "purchases": (with_month, "month"),
        "cogs": (conform.cost_dimension(master), None),
        "inventory": (conform.inventory_snapshot(master), None),
    }
    return publish.publish_tables(spark, tables, target)


def publish_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store purchases (partitioned by month), cogs and inventory; report rows and replacement."""
    return _publish_all(spark, data_dir, target or warehouse(spark))


def build_purchases_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load both feeds and the master, publish the fact with its dimensions, return the stored fact."""
    target = target or warehouse(spark)
    _publish_all(spark, data_dir, target)
    return publish.read_published(spark, target, "purchases").select(*conform.FACT_COLUMNS)
