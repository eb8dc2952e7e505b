"""Sales by master product: online names and till codes matched to one code, margins, restocking and baskets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_number
from larder.functions.text import norm_name
from larder.operators.conform import inventory_snapshot
from larder.runtime import MONEY, stored


def code_of(sku: Column | str) -> Column:
    """A product code without padding, in capitals."""
    return F.upper(F.trim(sku))


def product_of(skus: DataFrame, master: DataFrame) -> DataFrame:
    """(sku, product) for every distinct ``sku``: the master code that it is, or else the smallest code that has its name.

    Names compare without case, accents and spacing.  ``product`` is null where neither is found.
    """
    keys = skus.select("sku").where("sku is not null").distinct()
    codes = master.select(code_of("sku").alias("code")).where("code is not null").distinct()
    named = master.select(code_of("sku").alias("named"), norm_name("description").alias("name")).where("named is not null and name != ''")
    found = keys.withColumn("code", code_of("sku")).withColumn("name", norm_name("sku"))
    found = found.join(codes.withColumn("is_code", F.lit(True)), "code", "left").join(named.groupBy("name").agg(F.min("named").alias("named")), "name", "left")
    return found.select("sku", F.when(F.col("is_code"), F.col("code")).otherwise(F.col("named")).alias("product"))


def product_margin_report(fact: DataFrame, master: DataFrame) -> DataFrame:
    """Units, revenue, net sales, mean unit cost and margin per master product and source.

    Sales that match no product form one row per source.  A product without a known cost has no margin, rather than all of
    its revenue.  Sales are summed per written code or name first, so that popular products reach the joins as one row.
    """
    amounts = ["item_revenue", "net_sales"]
    per_sku = stored(fact.groupBy("source", "sku").agg(F.sum("quantity").alias("units"), *[F.sum(F.col(c).cast(MONEY)).alias(c) for c in amounts]))
    sold = per_sku.join(product_of(per_sku, master), "sku", "left").groupBy("product", "source").agg(
        F.sum("units").alias("units"), *[F.sum(c).cast("double").alias(c) for c in amounts])
    cost = parse_number("unit_cost", None)
    costs = master.where(cost > 0).groupBy(code_of("sku").alias("product")).agg(F.avg(cost).alias("unit_cost"))
    return sold.join(costs, "product", "left").select(
        "product", "source", "units", *amounts, "unit_cost", (F.col("item_revenue") - F.col("unit_cost") * F.col("units")).alias("margin"))


def restock_plan(fact: DataFrame, master: DataFrame, last_day: date, days: int = 90) -> DataFrame:
    """Per master product: stock, lead time, units sold in the ``days`` up to ``last_day``, days that the stock lasts, units to order.

    The order covers the demand of the lead time that the stock does not.  Of several stock entries the lowest stock and the
    longest lead time count.  Sales whose date is a guess are left out.
    """
    first = last_day - timedelta(days=days - 1)
    recent = fact.where(~F.col("date_imputed") & F.to_date("date").between(F.lit(first), F.lit(last_day)))
    per_sku = stored(recent.groupBy("sku").agg(F.sum("quantity").alias("units")))
    sold = per_sku.join(product_of(per_sku, master), "sku").groupBy("product").agg(F.sum("units").alias("units"))
    stock = inventory_snapshot(master).groupBy(code_of("sku").alias("product")).agg(
        F.min("stock_on_hand").alias("stock_on_hand"), F.max("lead_time_days").alias("lead_time_days"))
    plan = stock.join(sold, "product", "left").withColumn("units_sold", F.coalesce("units", F.lit(0)).cast("bigint"))
    lasts = F.when(F.col("units_sold") > 0, F.col("stock_on_hand") / (F.col("units_sold") / days))
    needed = F.expr(f"(units_sold * lead_time_days - {days} * stock_on_hand + {days - 1}) div {days}")  # rounded up, in whole numbers
    return plan.select("product", "stock_on_hand", "lead_time_days", "units_sold", lasts.alias("days_left"),
                       F.greatest(needed, F.lit(0)).cast("bigint").alias("order_quantity"))


def bought_together(pos: DataFrame, web: DataFrame, master: DataFrame) -> DataFrame:
    """Every pair of products that share a till receipt or an online order, with its baskets, both confidences and lift.

    A product counts once per basket; lines without a positive quantity, a basket or a known product are left out.  However
    long a basket is, it holds each product once before pairs are made, and these are counted where they arise.
    """
    def lines(feed: DataFrame, source: str, basket: str, sku: str, quantity: str) -> DataFrame:
        kept = feed.where((parse_number(quantity, None).try_cast("bigint") > 0) & F.col(basket).isNotNull())
        return kept.select(F.struct(F.lit(source), F.col(basket)).alias("basket"), F.col(sku).alias("sku"))

    bought = stored(lines(pos, "till", "receipt_no", "item_code", "quantity_clean").unionAll(lines(web, "online", "order_no", "item_name", "quantity")).distinct())
    known = product_of(bought, master).where("product is not null")
    held = stored(bought.join(known, "sku").select("basket", "product").distinct())
    each = stored(held.groupBy("product").agg(F.count("*").alias("n")))
    baskets = held.select("basket").distinct().count()

    pairs = held.withColumnRenamed("product", "product_a").join(held.withColumnRenamed("product", "product_b"), "basket").where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    for side in "ab":
        counted = counted.join(each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    both = F.col("baskets")
    return counted.select("product_a", "product_b", "baskets", (both / F.col("n_a")).alias("confidence_ab"), (both / F.col("n_b")).alias("confidence_ba"),
                          (both * baskets / (F.col("n_a") * F.col("n_b"))).alias("lift"))
