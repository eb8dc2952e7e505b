"""Hand-built rows for the parsing rules, thresholds, ties and deliberate fixes."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from larder.functions.dates import parse_sale_date
from larder.functions.numbers import parse_integer, parse_number
from larder.functions.text import clean_text, norm_name, snake_header
from larder.operators import conform, marketing, sales


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_number_examples(spark):
    values = ["$1,234.50", "(12.50)", "S$5.35 ", "2 pcs", "15%", "N/A", "1.2.3", "1-2", "-", None, "-3.9", ".5"]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v", 0.0)).collect()]
    assert got == [1234.5, 12.5, 5.35, 2.0, 15.0, 0.0, 0.0, 0.0, 0.0, 0.0, -3.9, 0.5]


def test_parse_integer_truncates_toward_zero(spark):
    got = [r[0] for r in one_col(spark, ["-3.9", "2.0", " 2 ", "2.5.1", "240"]).select(parse_integer("v")).collect()]
    assert got == [-3, 2, 2, 0, 240]


def test_dates_formats_and_invalid_values(spark):
    values = ["2024-03-05 10:11:12", "2024-03-05T10:11:12", "2024-03-05 10:11", "2024-03-05", "03/05/2024",
              "03/05/2024 10:11", "31/02/2023", "13/04/2023", "TBC", "", None, "2024-03-05T10:11", " 2024-03-05 "]
    got = [r[0] for r in one_col(spark, values).select(parse_sale_date("v")).collect()]
    assert got[:6] == [dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5, 10, 11, 12),
                       dt.datetime(2024, 3, 5, 10, 11), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5),
                       dt.datetime(2024, 3, 5, 10, 11)]
    assert got[6:12] == [None] * 6
    assert got[12] == dt.datetime(2024, 3, 5)


def test_day_first_only_when_no_value_parses(spark):
    df = spark.createDataFrame([(1, "13/04/2023"), (2, "25/12/2023")], "line_id long, d string")
    from larder.functions.dates import parse_feed_dates
    date, imputed = parse_feed_dates(df, "d")
    got = [tuple(r) for r in df.select(date, imputed).collect()]
    assert got == [(dt.datetime(2023, 4, 13), False), (dt.datetime(2023, 12, 25), False)]
    mixed = spark.createDataFrame([(1, "13/04/2023"), (2, "2023-01-05")], "line_id long, d string")
    date, imputed = parse_feed_dates(mixed, "d")
    got = [tuple(r) for r in mixed.select(date, imputed).collect()]
    assert got == [(dt.datetime(2023, 1, 1), True), (dt.datetime(2023, 1, 5), False)]


def test_text_cleaning(spark):
    values = ["  Smoked  Hazelnuts\t70g \n", "   ", None, "Crème Brûlée"]
    got = [tuple(r) for r in one_col(spark, values).select(clean_text("v"), norm_name("v")).collect()]
    assert got == [("Smoked Hazelnuts 70g", "smoked hazelnuts 70g"), ("", ""), (None, None),
                   ("Crème Brûlée", "creme brulee")]
    assert snake_header("Quantity (Clean)") == "quantity_clean"
    assert snake_header(" Line Discount % ") == "line_discount"


def till_rows(spark, rows):
    cols = ("line_id long, posting_date string, item_code string, quantity_clean string, unit_price string, "
            "line_amount string, total_amount_excl_vat string, line_discount_percent string, sales_channel string, "
            "returns_refunds string, campaign string")
    return spark.createDataFrame(rows, cols)


def test_till_discount_fill_before_clip_and_net_recompute(spark):
    df = till_rows(spark, [(1, "2024-01-01", "A", "2", "10", None, None, "1.5", None, None, None),
                           (2, "2024-01-01", "B", "1", "10", "10", None, None, "Retail", None, None)])
    got = {r["line_id"]: r for r in conform.normalize_till_sales(df).collect()}
    assert got[1]["discount_pct"] == 0.95 and got[1]["gross_sales"] == 20.0
    assert got[1]["net_sales"] == pytest.approx(1.0)
    assert got[2]["discount_pct"] == 0.0, "a missing discount is 0, not the 0.95 cap"
    assert got[1]["platform"] == "Unknown"


def test_till_net_kept_when_some_supplied(spark):
    df = till_rows(spark, [(1, "2024-01-01", "A", "1", "10", "10", "0", None, "Retail", None, None),
                           (2, "2024-01-01", "B", "1", "10", "10", "9", None, "Retail", None, None)])
    got = {r["line_id"]: r["net_sales"] for r in conform.normalize_till_sales(df).collect()}
    assert got == {1: 0.0, 2: 9.0}


def test_margin_without_cost_equals_item_revenue(spark):
    sales_rows = spark.createDataFrame([("till", 1, "MISSING", 2, 10.0), ("till", 2, "A", 2, 10.0)],
                                       "source string, line_id long, sku string, quantity long, item_revenue double")
    cogs = spark.createDataFrame([("A", 3.0)], "sku string, cogs_per_unit double")
    got = {r["line_id"]: r["contribution_margin"] for r in conform.enrich_margin(sales_rows, cogs).collect()}
    assert got == {1: 10.0, 2: 4.0}


def test_product_revenue_stats_median_of_totals(spark):
    totals = spark.createDataFrame([("a", 10.0), ("b", 20.0), ("c", 40.0), ("d", 100.0)], "label string, revenue double")
    row = sales.product_revenue_stats(totals).first()
    assert (row["products"], row["median_revenue"], row["mean_revenue"], row["total_revenue"]) == (4, 30.0, 42.5, 170.0)


def test_daily_roas_keys_and_nulls(spark):
    spend = spark.createDataFrame([(dt.datetime(2024, 1, 1), "Shopee", 10.0), (dt.datetime(2024, 1, 2), "Shopee", 0.0),
                                   (dt.datetime(2024, 1, 3), "Lazada", 5.0)],
                                  "date timestamp_ntz, channel string, spend double")
    fact = spark.createDataFrame([(dt.datetime(2024, 1, 1), "Shopee", 30.0), (dt.datetime(2024, 1, 2), "Shopee", 7.0),
                                  (dt.datetime(2024, 1, 9), "Website", 99.0)],
                                 "date timestamp_ntz, platform string, net_sales double")
    got = {(str(r["day"]), r["channel"]): (r["spend"], r["revenue_attributed"], r["roas"])
           for r in marketing.daily_roas(spend, fact).collect()}
    assert got == {("2024-01-01", "Shopee"): (10.0, 30.0, 3.0), ("2024-01-02", "Shopee"): (0.0, 7.0, None),
                   ("2024-01-03", "Lazada"): (5.0, 0.0, 0.0)}
    summary = {r["level"]: r for r in marketing.roas_summary(marketing.daily_roas(spend, fact)).collect()}
    assert summary["overall"]["roas"] == pytest.approx(37.0 / 15.0)


def direct_holt_winters(y, a, b, g, horizon=6):
    """The fixed-parameter recurrences written out one month at a time."""
    n = len(y)
    level = sum(y[:12]) / 12
    trend = (sum(y[12:24]) / 12 - level) / 12
    season = {i + 1: y[i] - level for i in range(12)}
    for t in range(13, n + 1):
        new_level = a * (y[t - 1] - season[t - 12]) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        season[t] = g * (y[t - 1] - new_level) + (1 - g) * season[t - 12]
        level = new_level
    return [level + h * trend + season[n - 12 + h] for h in range(1, horizon + 1)]


def test_plain_number_has_no_symbol_stripping(spark):
    from larder.functions.numbers import parse_plain_number
    values = [" 12.5 ", "NaN", "Infinity", "$3", None, "-", "1,234.50"]
    got = [r[0] for r in one_col(spark, values).select(parse_plain_number("v")).collect()]
    assert got == [12.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 20001])
def test_exact_median_equals_sorting(spark, n):
    import random
    import statistics
    rnd = random.Random(n)
    values = [float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1000, 7.0])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "revenue double")
    assert sales.exact_median(df, "revenue") == pytest.approx(statistics.median(values))


def test_filter_best_date_picks_the_column_that_parses(spark):
    df = spark.createDataFrame([(1, "junk", "05/02/2024"), (2, "junk", "20/03/2024"), (3, "x", "15/06/2024")],
                               "line_id long, order_date string, posting_time string")
    got = sorted(r["line_id"] for r in conform.filter_best_date(df, "2024-01-01", "2024-03-31").collect())
    assert got == [1, 2], "day-first reading of posting_time parses all three values"
    none = spark.createDataFrame([(1, "junk")], "line_id long, order_date string")
    assert conform.filter_best_date(none, "2024-01-01", "2024-03-31").count() == 1


def test_revenue_by_label_falls_back_to_master_names(spark):
    pos = spark.createDataFrame([("A", "10"), ("A", "5"), ("B", "2"), ("C", "1")],
                                "item_code string, total_amount_excl_vat string")
    master = spark.createDataFrame([("A", "Nuts", (("f", 0),)), ("B", "Nuts", (("f", 1),))],
                                   "sku string, description string, file_order array<struct<file:string,row:long>>")
    master = master.withColumn("file_order", F.col("file_order")[0])
    got = {(r["keyword"], r["label"]): r["revenue"] for r in sales.revenue_by_label(pos, [""], master).collect()}
    assert got == {("", "Nuts"): 17.0, ("", "C"): 1.0}
    by_code = {r["label"]: r["revenue"] for r in sales.revenue_by_label(pos, [""], master, by_sku=True).collect()}
    assert by_code == {"A": 15.0, "B": 2.0, "C": 1.0}


def test_totals_of_empty_tables(spark):
    from larder.operators.marketing import roas_summary
    from larder.operators.sales import customer_summary
    assert [tuple(r) for r in customer_summary(spark.createDataFrame([], "segment string, ltv double")).collect()] == [(None, 0, None)]
    daily = spark.createDataFrame([], "day date, channel string, spend double, revenue_attributed double")
    assert [(r["level"], r["spend"], r["roas"]) for r in roas_summary(daily, ["Email"]).collect()] == [("overall", 0.0, None)]


def test_broadcast_is_bounded_by_size(spark):
    from larder.runtime import bounded_broadcast
    long_texts = spark.createDataFrame([("x" * 1000,)] * 10, "t string")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(bounded_broadcast(long_texts)) and not hinted(bounded_broadcast(long_texts, max_bytes=5000))


def test_top_and_bottom_products_within_periods(spark):
    from larder.operators.sales import top_products_by_period
    rows = [(10.0, "a", 2023, 1), (5.0, "b", 2023, 2), (5.0, "c", 2023, 3), (1.0, "a", 2023, 7), (99.0, " ", 2023, 1), (99.0, "a", None, None), (7.0, None, 2023, 1)]
    df = spark.createDataFrame(rows, "revenue double, product string, year int, month int")
    got = {}
    for r in top_products_by_period(df, [2023, 2024], n=2).orderBy("period", "direction", "rank").collect():
        got.setdefault((r["period"], r["direction"]), []).append((r["product"], r["revenue"]))
    assert got["Q1", "top"] == [("a", 10.0), ("b", 5.0)] and got["Q1", "bottom"] == [("b", 5.0), ("c", 5.0)]
    assert got["FY", "top"][0] == ("a", 11.0) and got["H2", "top"] == got["Q3", "bottom"] == [("a", 1.0)] and ("Q4", "top") not in got


def test_column_profile_equals_plain_python(spark):
    rows = [(k % 7 or None, k / 2 if k % 5 else None, f"v{k * 37 % 23:02d}" if k % 3 else None, dt.date(2024, 1, 1 + k % 3), None) for k in range(60)]
    df = spark.createDataFrame(rows, "whole long, `half.way` double, label string, day date, nothing string").repartition(5)
    got = {r["column_name"]: tuple(r)[1:] for r in sales.profile_columns(df).collect()}
    numbers = [[r[k] for r in rows if r[k] is not None] for k in (0, 1)]
    assert got["whole"] == ("bigint", len(numbers[0]), 60, 1.0, 6.0, pytest.approx(statistics.mean(numbers[0])), None)
    assert got["half.way"] == ("double", len(numbers[1]), 60, 0.5, 29.5, pytest.approx(statistics.mean(numbers[1])), None)
    assert got["label"] == ("string", 40, 60, None, None, None, sorted({r[2] for r in rows if r[2]})[:5])
    assert got["day"][-1] == ["2024-01-01", "2024-01-02", "2024-01-03"] and got["nothing"] == ("string", 0, 60, None, None, None, [])
    assert [r["examples"] for r in sales.profile_columns(df.select("whole")).collect()] == [None]


def test_timestamps_with_fractions_are_filtered(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 2, 5, 10, 0, 0, 123456)), (2, dt.datetime(2024, 4, 5))], "id long, sale_time timestamp_ntz")
    assert [r["id"] for r in conform.filter_best_date(df, "2024-01-01", "2024-03-31").collect()] == [1]
