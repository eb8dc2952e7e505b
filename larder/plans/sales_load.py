"""The checked sales load: re-sent lines dropped, bad rows set aside with their reasons, the rest published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import column_has_any_date, parse_feed_dates
from larder.functions.numbers import parse_integer, parse_number
from larder.operators import conform
from larder.plans.purchases import feeds
from larder.runtime import stored, warehouse
from larder.sources import publish


def checked_lines(feed: DataFrame, day_first: bool) -> DataFrame:
    """One row per ``line_id`` of a sales feed, with the ``problems`` that keep it out of the fact.

    Of copies that differ, the smallest row stays, so that a repeated load chooses alike.
    """
    lines = feed.groupBy("line_id").agg(F.min(F.struct(*feed.columns)).alias("line")).select("line.*")
    roles = conform.bind_roles(feed.columns)
    sku = "item_name" if "item_name" in feed.columns else roles["sku"]
    tests: dict[str, Column] = {
        "date": parse_feed_dates(feed, roles["date"], day_first=day_first)[1],
        "product": F.coalesce(F.regexp_replace(sku, r"(?U)\s+", ""), F.lit("")) == "",
        "quantity": parse_integer(roles["quantity"], None).isNull(),
        "price": parse_number(roles["unit_price"], None).isNull(),
    }
    return lines.withColumn("problems", F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in tests.items()]), lambda p: p.isNotNull()))


def validated_sales_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load both sales feeds with checks; returns every distinct line with its problems and whether it was accepted.

    Accepted lines replace the table ``purchases``; the others go, as they came, to ``rejected_till`` and ``rejected_online``.
    Fails before anything is replaced if accepted and rejected lines do not add up to the feeds' distinct lines.
    """
    target = target or warehouse(spark)
    pos, web, master = feeds(spark, data_dir)
    day_first = [not column_has_any_date(feed, column) for feed, column in ((pos, "posting_date"), (web, "order_date"))]
    till, online = (stored(checked_lines(feed, first)) for feed, first in zip((pos, web), day_first))
    good = [lines.where(F.size("problems") == 0).drop("problems") for lines in (till, online)]
    sales = conform.union_sales(conform.normalize_till_sales(good[0], day_first=day_first[0], recompute_net=conform.net_sales_missing(till)),
                                conform.normalize_online_sales(good[1], day_first=day_first[1]))
    fact = conform.attach_sku_attributes(sales, conform.sku_attributes(sales, master, pos))

    tables = {"purchases": (fact.withColumn("month", F.date_format("date", "yyyy-MM")), "month"),
              "rejected_till": (till.where(F.size("problems") > 0), None), "rejected_online": (online.where(F.size("problems") > 0), None)}
    written = {name: publish.write_version(df, target, name, by) for name, (df, by) in tables.items()}
    lines = sum(feed.select("line_id").distinct().count() for feed in (pos, web))
    kept = sum(rows for _, rows in written.values())
    if kept != lines:
        raise ValueError(f"{kept} lines accepted or rejected, but the feeds hold {lines}")
    for name, (path, rows) in written.items():
        publish.commit(spark, target, name, path, rows)
    return till.select(F.lit("till").alias("source"), "line_id", "problems").unionAll(online.select(F.lit("online"), "line_id", "problems")).select(
        "source", "line_id", (F.size("problems") == 0).alias("accepted"), "problems")
