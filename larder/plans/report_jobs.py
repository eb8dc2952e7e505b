"""Reporting jobs: KPIs, rankings, slices, periods, corpus, demand and ROAS.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; report
parameters are module constants so the jobs are repeatable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import conform, corpus, forecast, marketing, sales
from larder.plans.conform_jobs import category_keywords
from larder.plans.purchases import feeds, purchases
from larder.runtime import warehouse
from larder.sources import publish
from larder.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_YEARS = [2021, 2022, 2023, 2024]
SLICE_CHANNELS = ["Shopee"]
SLICE_KEYWORDS = ["cashew", "almond"]
SLICE_YEAR = 2024
AS_OF = "2024-12-31"
TREND_FILTERS = ["", "cashew"]
LABEL_KEYWORDS = ["", "cashew"]
CORPUS_TABLES = ["pos_lines", "web_orders", "sku_master", "shoppers", "ad_spend", "campaign_events"]


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis(purchases(spark, data_dir))


def platform_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.platform_performance(purchases(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_performance(purchases(spark, data_dir), 12)


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.rank_products(purchases(spark, data_dir), 5)


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.slice_sales(purchases(spark, data_dir), SLICE_CHANNELS, SLICE_KEYWORDS, SLICE_YEAR, None)


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.slice_metrics(purchases(spark, data_dir), sales.CHANNELS, category_keywords(spark, data_dir),
                               REPORT_YEARS)


def approx_slice_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.slice_metrics(purchases(spark, data_dir), sales.CHANNELS, category_keywords(spark, data_dir),
                               REPORT_YEARS, approximate=True)


def relative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.relative_revenue(purchases(spark, data_dir), AS_OF)


def _label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    by_label = sales.revenue_by_label(read_table(spark, data_dir, "pos_lines"), [""])
    return by_label.select("label", "revenue")


def revenue_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_label(read_table(spark, data_dir, "pos_lines"), LABEL_KEYWORDS)


def product_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_revenue_stats(_label_totals(spark, data_dir))


def approx_product_revenue_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_product_revenue_median(_label_totals(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_summary(read_table(spark, data_dir, "shoppers"))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.event_summary(read_table(spark, data_dir, "campaign_events"))


def family_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.family_price_range(read_table(spark, data_dir, "sku_master"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.profile_columns(read_table(spark, data_dir, "campaign_events"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, web, master = feeds(spark, data_dir)
    raw = {"pos_lines": pos, "web_orders": web, "sku_master": read_table(spark, data_dir, "sku_master")}
    return sales.load_audit(raw, conform.purchases_fact(pos, web, master), conform.cost_dimension(master))


def _corpus_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CORPUS_TABLES}


def sales_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.sales_corpus(_corpus_tables(spark, data_dir))


def canonical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.canonical_products(corpus.sales_corpus(_corpus_tables(spark, data_dir)),
                                     read_table(spark, data_dir, "sku_master", file_order=True))


def build_sales_corpus(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Detect sales tables, canonicalise product names and store the corpus; return the stored rows."""
    target = target or warehouse(spark)
    rows = canonical_products(spark, data_dir)
    publish.publish_tables(spark, {"sales_corpus": (rows, None)}, target)
    return publish.read_published(spark, target, "sales_corpus").select(
        "revenue", "product", "sku", "date", "year", "month", "source")


def period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.period_revenue(canonical_products(spark, data_dir), REPORT_YEARS)


def top_products_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_period(canonical_products(spark, data_dir), REPORT_YEARS)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_trend(canonical_products(spark, data_dir), TREND_FILTERS)


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, web, master = feeds(spark, data_dir)
    return corpus.product_index([F.col("description"), F.col("description"), F.col("item_name")],
                                [master, pos, web])


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.monthly_demand(purchases(spark, data_dir))


def forecast_demand_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_fixed(forecast.monthly_demand(purchases(spark, data_dir)))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_fitted(forecast.monthly_demand(purchases(spark, data_dir)))


def daily_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = conform.normalize_spend(read_table(spark, data_dir, "ad_spend"))
    return marketing.daily_roas(spend, purchases(spark, data_dir))


def roas_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.roas_summary(daily_roas(spark, data_dir), [])


def campaign_roi_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily ROAS per channel is stored, and its totals by day, channel and overall are returned."""
    target = target or warehouse(spark)
    publish.publish_tables(spark, {"daily_roas": (daily_roas(spark, data_dir), None)}, target)
    daily = publish.read_published(spark, target, "daily_roas")
    summary = marketing.roas_summary(daily, [])
    overall = summary.where(F.col("level") == "overall").select("spend").first()
    if overall is None or not overall["spend"]:
        log.warning("total ad spend is 0: return on ad spend is undefined for this load")
    return summary
