"""Products, baskets, forecasts and the checked load on hand-built rows."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import products
from larder.sources.tables import SCHEMAS


def master(spark, rows):
    """Master rows made up for the tests: (sku, description, unit_cost, stock_on_hand, lead_time_days)."""
    return spark.createDataFrame(rows, "sku string, description string, unit_cost string, stock_on_hand long, lead_time_days long")


def fact(spark, rows):
    days = [(s, k, q, r, r, i, datetime.fromisoformat(d)) for s, k, q, r, i, d in rows]
    return spark.createDataFrame(days, "source string, sku string, quantity long, item_revenue double, net_sales double, date_imputed boolean, date timestamp_ntz")


def test_online_names_carry_the_cost_of_their_product(spark):
    goods = master(spark, [("b1 ", "Café Nuts 150g", "S$2.00", 5, 10), ("B1", "Cafe nuts 150g", "4", None, None), ("A9", "cafe  NUTS 150g", "N/A", 1, 1), (None, "x", "1", 1, 1)])
    sold = fact(spark, [("till", " b1", 2, 10.0, False, "2024-12-01"), ("online", "CAFÉ nuts 150G", 3, 30.0, False, "2024-12-01"), ("online", "tea", 1, 5.0, False, "2024-12-01")])
    got = {(r["product"], r["source"]): tuple(r)[2:] for r in products.product_margin_report(sold, goods).collect()}
    assert got == {("B1", "till"): (2, 10.0, 10.0, 3.0, 4.0), ("A9", "online"): (3, 30.0, 30.0, None, None), (None, "online"): (1, 5.0, 5.0, None, None)}


def test_orders_cover_the_demand_of_the_lead_time(spark):
    goods = master(spark, [("A", "a", "1", 9, 9), ("a ", "a", "1", 20, 3), ("B", "b", "1", 9, 9), ("C", "c", "1", None, None)])
    sold = fact(spark, [("till", "A", 91, 1.0, False, "2024-12-31"), ("till", "B", 90, 1.0, False, "2024-10-03"), ("till", "B", 50, 1.0, False, "2024-10-02"),
                        ("online", "b", 7, 1.0, True, "2024-12-01"), ("till", "C", -2, 1.0, False, "2024-12-01")])
    got = {r["product"]: tuple(r)[1:] for r in products.restock_plan(sold, goods, date(2024, 12, 31)).collect()}
    assert got == {"A": (9, 9, 91, pytest.approx(9 / (91 / 90)), 1), "B": (9, 9, 90, 9.0, 0), "C": (0, 14, -2, None, 0)}


def test_long_baskets_count_in_full(spark):
    goods = master(spark, [(f"P{k:03d}", f"name {k}", "1", 1, 1) for k in range(60)])
    pos = spark.createDataFrame([("r1", f"p{k:03d}", "1") for k in range(60)] * 2 + [("r2", "P000", "1 pcs"), ("r2", "P001", "0"), (None, "P001", "1"), ("r3", "P001", "2")],
                                "receipt_no string, item_code string, quantity_clean string")
    web = spark.createDataFrame([("r1", "Name 0", "1"), ("r1", "name 1", "1"), ("r1", "other", "1")], "order_no string, item_name string, quantity string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in products.bought_together(pos, web, goods).collect()}
    assert len(got) == 60 * 59 // 2
    assert got["P000", "P001"] == (2, 2 / 3, 2 / 3, 2 * 4 / 9) and got["P000", "P002"] == (1, 1 / 3, 1.0, 4 / 3)


def months(spark, series):
    rows = [(key, date(2020 + k // 12, k % 12 + 1, 1), int(v)) for key, values in series.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_key string, month date, quantity long")


def exports(spark, folder, pos, web):
    """Export files made up for the tests, with missing columns null."""
    for name, columns, rows in (("pos_lines", ["line_id", "item_code", "posting_date", "quantity_clean", "unit_price"], pos),
                                ("web_orders", ["line_id", "item_name", "order_date", "quantity", "unit_price"], web), ("sku_master", ["sku", "description"], [("A", "Nuts")])):
        df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_id' else 'string'}" for c in columns))
        df.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]).write.parquet(f"{folder}/{name}.parquet")
