"""Sales reporting over the purchases fact, the till feed and the dimension tables.

Aggregations run before any join, top-k uses ordered limits or ranked
windows that Spark turns into partial per-partition limits, and money is
summed exactly (see :func:`larder.runtime.money_sum`).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.numbers import parse_plain_number
from larder.runtime import MONEY, bounded_broadcast, money_sum, ship_package, stored

# Channels sold through a marketplace match the platform exactly (ignoring
# case); other channels match by their first word as a substring.
MARKETPLACES = ["Shopee", "Lazada", "Amazon", "TikTok Shop"]
# All sales channels: the online platforms and the till channels.
CHANNELS = ["Shopee", "Lazada", "Website", "Amazon", "TikTok Shop", "Retail", "Supermarket", "Wholesale",
            "Corporate", "Pop-up"]
# Revenue headers of a till export, most specific first.
LABEL_REVENUE_COLUMNS = ["total_amount_incl_vat", "total_amount_excl_vat", "net_amount_excl_vat", "line_amount",
                         "amount", "revenue"]


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Net sales, units, contribution margin and row count of the whole fact."""
    return fact.agg(
        money_sum("net_sales").alias("net_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        money_sum("contribution_margin").alias("contribution_margin"),
        F.count(F.lit(1)).alias("row_count"),
    )


def platform_performance(fact: DataFrame) -> DataFrame:
    """Gross, discounts, returns, net and units per exact platform value, net descending."""
    return (fact.groupBy("platform")
            .agg(money_sum("gross_sales").alias("gross_sales"),
                 money_sum("discounts").alias("discounts"),
                 money_sum("returns_refunds").alias("returns_refunds"),
                 money_sum("net_sales").alias("net_sales"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .orderBy(F.desc("net_sales"), F.asc("platform")))


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Global top ``n`` by ``order`` with a 1-based rank (a distributed ordered limit)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_performance(fact: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` descriptions with the highest contribution margin."""
    per = (fact.groupBy("sku_description")
           .agg(money_sum("net_sales").alias("net_sales"),
                F.sum("quantity").cast("bigint").alias("units"),
                money_sum("contribution_margin").alias("contribution_margin")))
    ranked = _ranked(per, [F.desc("contribution_margin"), F.asc("sku_description")], n)
    return ranked.select("rank", "sku_description", "net_sales", "units", "contribution_margin")


def rank_products(fact: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` (descending) and bottom ``n`` (ascending) descriptions by net sales; ties by name."""
    per = (fact.groupBy(F.col("sku_description").alias("product"))
           .agg(money_sum("net_sales").alias("revenue")))
    top = _ranked(per, [F.desc("revenue"), F.asc("product")], n).withColumn("direction", F.lit("top"))
    bottom = _ranked(per, [F.asc("revenue"), F.asc("product")], n).withColumn("direction", F.lit("bottom"))
    return top.unionByName(bottom).select("direction", "rank", "product", "revenue")


def channel_matches(platform: Column, channel: str) -> Column:
    """Marketplaces equal the trimmed platform (any case); others match by first word as substring."""
    if channel.lower() in {m.lower() for m in MARKETPLACES}:
        return F.lower(F.trim(platform)) == F.lit(channel.lower())
    first_word = channel.split()[0].lower() if channel.split() else ""
    return F.instr(F.lower(platform), first_word) > 0


def keyword_matches(text: Column, keywords: list[str]) -> Column:
    cond = F.lit(False)
    for k in keywords:
        cond = cond | (F.instr(F.lower(text), k.lower()) > 0)
    return cond


def slice_sales(fact: DataFrame, channels: list[str], keywords: list[str], year: int | None,
                month: int | None = None) -> DataFrame:
    """Fact rows of a channel, product-keyword and period filter, by date then line id.

    Several channels must all match; keywords need any one to match.
    """
    cond = F.lit(True)
    for ch in channels:
        cond = cond & channel_matches(F.col("platform"), ch)
    if keywords:
        cond = cond & keyword_matches(F.col("sku_description"), keywords)
    if year is not None:
        cond = cond & (F.year("date") == year)
    if month is not None:
        cond = cond & (F.month("date") == month)
    return (fact.where(cond)
            .select("source", "line_id", "date", "sku_description", "platform", "quantity", "net_sales", "order_no")
            .orderBy("date", "line_id"))


def slice_grid(channels: list[str], keywords: DataFrame, years: list[int]) -> DataFrame:
    """Every (channel, keyword, year) slice with ``slice_id = channel|keyword|year``.

    ``keywords`` is a one-column frame of keyword values (such as catalogue
    categories); channels and years are parameters, expanded in place.
    """
    kw = keywords.select(F.col(keywords.columns[0]).alias("keyword")).where(F.col("keyword").isNotNull()).distinct()
    grid = (kw.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in channels])))
            .withColumn("year", F.explode(F.array(*[F.lit(int(y)) for y in years]))))
    return grid.select(F.concat_ws("|", "channel", "keyword", F.col("year").cast("string")).alias("slice_id"),
                       "channel", "keyword", F.col("year").cast("int").alias("year"))


def _slice_rows(fact: DataFrame, grid: DataFrame, channels: list[str]) -> DataFrame:
    """Fact rows tagged with every slice they fall in.

    Channel and keyword matches are decided once per distinct platform value
    and per distinct description (small tables), then attached by equi-joins,
    so the fact is never compared against the whole grid.
    """
    keywords = bounded_broadcast(grid.select("keyword").distinct())
    plat = fact.select("platform").distinct()
    plat_map = plat.select("platform", F.filter(
        F.array(*[F.when(channel_matches(F.col("platform"), c), F.lit(c)) for c in channels]),
        lambda x: x.isNotNull()).alias("channels"))
    desc = fact.select("sku_description").distinct()
    desc_map = (desc.join(keywords, F.instr(F.lower("sku_description"), F.lower("keyword")) > 0)
                .groupBy("sku_description").agg(F.collect_set("keyword").alias("keywords")))
    tagged = (fact.select("platform", "sku_description", F.year("date").alias("year"),
                          "net_sales", "quantity", "order_no")
              .join(plat_map, "platform").join(desc_map, "sku_description")
              .withColumn("channel", F.explode("channels"))
              .withColumn("keyword", F.explode("keywords")))
    return tagged.join(grid.select("slice_id", "channel", "keyword", "year"), ["channel", "keyword", "year"])


def slice_metrics(fact: DataFrame, channels: list[str], keywords: DataFrame, years: list[int],
                  approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Revenue, units and distinct orders for every slice; empty slices get zeros.

    Slices are every (channel, keyword, year) of the parameters (see
    :func:`slice_grid`); each filters the fact as :func:`slice_sales` does.

    With ``approximate`` the order count is a HyperLogLog++ estimate (relative
    standard deviation ``rsd``) that merges across partitions without a
    distinct shuffle.
    """
    grid = slice_grid(channels, keywords, years)
    rows = _slice_rows(fact, grid, channels)
    orders = (F.approx_count_distinct("order_no", rsd).cast("double").alias("orders_estimate") if approximate
              else F.countDistinct("order_no").cast("bigint").alias("orders"))
    per = rows.groupBy("slice_id").agg(money_sum("net_sales").alias("revenue"),
                                       F.sum("quantity").cast("bigint").alias("units"), orders)
    out = grid.join(per, "slice_id", "left")
    count_col = "orders_estimate" if approximate else "orders"
    zero = F.lit(0.0) if approximate else F.lit(0).cast("bigint")
    return out.select(
        "slice_id", "channel", "keyword", F.col("year").cast("int").alias("year"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(count_col, zero).alias(count_col),
    )


PERIODS = {"Q1": (1, 3), "Q2": (4, 6), "Q3": (7, 9), "Q4": (10, 12), "H1": (1, 6), "H2": (7, 12), "FY": (1, 12)}


def period_revenue(corpus: DataFrame, years: list[int], periods: dict[str, tuple[int, int]] = PERIODS) -> DataFrame:
    """Revenue for each year crossed with quarters, halves and the full year; 0 when none."""
    spark = corpus.sparkSession
    monthly = (corpus.where(F.col("year").isin(years))
               .groupBy("year", "month").agg(money_sum("revenue").alias("revenue")))
    grid_rows = [(y, p, m) for y in years for p, (a, b) in periods.items() for m in range(a, b + 1)]
    grid = spark.createDataFrame(grid_rows, "year int, period string, month int")
    summed = (grid.join(monthly, ["year", "month"], "left")
              .groupBy("year", "period").agg(money_sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")))
    return summed.select("year", "period", "revenue")


def top_products_by_period(corpus: DataFrame, years: list[int], periods: dict[str, tuple[int, int]] = PERIODS, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest and the lowest revenue within each period of each year; ties by name.

    Sales are summed per month first, so a month's rows are read once for all periods that it belongs to.
    """
    monthly = (corpus.where(F.col("year").isin(years) & (F.trim("product") != ""))
               .groupBy("year", "month", "product").agg(F.sum(F.col("revenue").cast(MONEY)).alias("revenue")))
    within = F.filter(F.array(*[F.when(F.col("month").between(a, b), F.lit(p)) for p, (a, b) in periods.items()]), lambda p: p.isNotNull())
    totals = (monthly.select("year", F.explode(within).alias("period"), "product", "revenue")
              .groupBy("year", "period", "product").agg(F.round(F.sum("revenue"), 2).cast("double").alias("revenue")))
    lists = []
    for direction, order in (("top", F.desc("revenue")), ("bottom", F.asc("revenue"))):
        rank = F.row_number().over(Window.partitionBy("year", "period").orderBy(order, F.asc("product")))
        lists.append(totals.withColumn("rank", rank).where(F.col("rank") <= n).withColumn("direction", F.lit(direction)))
    return lists[0].unionByName(lists[1]).select("year", "period", "direction", "rank", "product", "revenue")


def relative_revenue(fact: DataFrame, as_of: str) -> DataFrame:
    """Revenue per description over the last 7 days, previous month, quarter and year before ``as_of``."""
    day = F.to_date("date")
    asof = F.to_date(F.lit(as_of))
    month0 = F.trunc(asof, "month")
    quarter0 = F.trunc(asof, "quarter")
    year0 = F.trunc(asof, "year")
    periods = [
        ("last_7_days", F.date_sub(asof, 6), asof),
        ("last_month", F.add_months(month0, -1), F.date_sub(month0, 1)),
        ("last_quarter", F.add_months(quarter0, -3), F.date_sub(quarter0, 1)),
        ("last_year", F.add_months(year0, -12), F.date_sub(year0, 1)),
    ]
    labels = F.filter(F.array(*[F.when(day.between(a, b), F.lit(name)) for name, a, b in periods]),
                      lambda x: x.isNotNull())
    lo = F.add_months(year0, -12)
    return (fact.where(day.between(lo, asof))
            .select(F.explode(labels).alias("period"), "sku_description", "net_sales")
            .groupBy("period", "sku_description").agg(money_sum("net_sales").alias("revenue")))


def revenue_trend(corpus: DataFrame, product_filters: list[str]) -> DataFrame:
    """Revenue per year overall ('') and for products containing each keyword."""
    labels = F.filter(
        F.array(*[F.lit(k) if k == "" else F.when(F.instr(F.lower("product"), k.lower()) > 0, F.lit(k))
                  for k in product_filters]),
        lambda x: x.isNotNull())
    return (corpus.where(F.col("year").isNotNull())
            .select(F.explode(labels).alias("product_filter"), "year", "revenue")
            .groupBy("product_filter", "year").agg(money_sum("revenue").alias("revenue")))


def revenue_by_label(pos: DataFrame, keywords: list[str], master: DataFrame | None = None,
                     by_sku: bool = False) -> DataFrame:
    """Till revenue per label, for all rows ('') and per keyword.

    Labels are the feed's own descriptions; with ``by_sku`` (or without a
    description column and without a master) they are the item codes.
    Without a description column but with a master (carrying ``file_order``),
    revenue is first summed per code, then joined to the master's first name
    per code and summed again per name, so the join sees one row per code.
    """
    rev_col = next((c for c in LABEL_REVENUE_COLUMNS if c in pos.columns), None)
    revenue = parse_plain_number(rev_col) if rev_col else F.lit(0.0)
    if not by_sku and "description" in pos.columns:
        rows = pos.where(F.col("description").isNotNull()).select(F.col("description").alias("label"),
                                                                   revenue.alias("r"))
    elif not by_sku and master is not None:
        per_code = (pos.where(F.col("item_code").isNotNull())
                    .groupBy(F.col("item_code").alias("sku")).agg(money_sum(revenue).alias("r")))
        names = master.where(F.col("sku").isNotNull()).groupBy("sku").agg(
            F.min_by("description", F.col("file_order")).alias("label"))
        rows = per_code.join(names, "sku", "left").select(F.coalesce("label", "sku").alias("label"), "r")
    else:
        rows = pos.where(F.col("item_code").isNotNull()).select(F.col("item_code").alias("label"), revenue.alias("r"))
    labels = F.filter(
        F.array(*[F.lit(k) if k == "" else F.when(F.instr(F.lower("label"), k.lower()) > 0, F.lit(k))
                  for k in keywords]),
        lambda x: x.isNotNull())
    return (rows.select(F.explode(labels).alias("keyword"), "label", "r")
            .groupBy("keyword", "label").agg(money_sum("r").alias("revenue")))


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median (mean of the two middle values for an even count) without gathering the column.

    Distinct values with their counts are dealt to partitions by range.  The partitions' row counts tell in which of them the
    middle ranks lie, and only there values are counted through, so one number per partition and the result reach the driver.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n"))
    ordered = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    sizes = sorted(tuple(r) for r in ordered.groupBy("part").agg(F.sum("n")).collect())
    rows = sum(n for _, n in sizes)

    def at(rank: int) -> float:
        for part, n in sizes:
            if rank < n:
                through = F.sum("n").over(Window.orderBy("value"))
                return ordered.where(F.col("part") == part).withColumn("through", through).where(F.col("through") > rank).agg(F.min("value")).first()[0]
            rank -= n

    return sum(float(at(rank)) for rank in ((rows - 1) // 2, rows // 2)) / 2 if rows else None


def product_revenue_stats(totals: DataFrame) -> DataFrame:
    """Exact median and mean of per-product totals, with their count and sum.

    The median comes from :func:`exact_median`, so no task holds every total.
    """
    spark = totals.sparkSession
    median = exact_median(totals, "revenue")
    summary = totals.agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("revenue").alias("mean_revenue"),
        money_sum("revenue").alias("total_revenue"),
    )
    return summary.select("products", F.lit(median).cast("double").alias("median_revenue"), "mean_revenue",
                          "total_revenue")


def approx_product_revenue_median(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median estimate of per-product totals from a mergeable quantile sketch.

    The rank error is about ``1 / accuracy`` of the count, well inside 1%.
    """
    return totals.agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx("revenue", 0.5, accuracy).alias("median_estimate"),
        money_sum("revenue").alias("total_revenue"),
    )


def customer_summary(customers: DataFrame) -> DataFrame:
    """One total row (segment null) with the mean lifetime value, and a count per non-null segment."""
    rows = customers.select("segment", "ltv", F.lit(1).alias("n"))
    nobody = customers.sparkSession.range(1).select(F.lit(None).cast("string").alias("segment"), F.lit(None).cast("double").alias("ltv"), F.lit(0).alias("n"))
    rolled = (rows.unionByName(nobody).rollup("segment")  # so that an empty table has a total too
              .agg(F.sum("n").alias("customers"), F.avg("ltv").alias("avg_ltv"), F.grouping("segment").alias("_g")))
    return (rolled.where((F.col("_g") == 1) | F.col("segment").isNotNull())
            .select("segment", "customers", F.when(F.col("_g") == 1, F.col("avg_ltv")).cast("double").alias("avg_ltv")))


def event_summary(events: DataFrame) -> DataFrame:
    """Event count, mean attendance and the name with the largest total attendance (ties by name)."""
    per_name = events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("attendance").alias("s"),
        F.count("attendance").alias("k"),
    )
    key = F.when(F.col("s").isNotNull(), F.struct((-F.col("s")).alias("neg"), F.col("event_name")))
    return per_name.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
        (F.sum("s") / F.sum("k")).cast("double").alias("avg_attendance"),
        F.min_by("event_name", key).alias("top_event"),
        F.min_by("s", key).cast("bigint").alias("top_attendance"),
    )


def family_price_range(master: DataFrame) -> DataFrame:
    """Lowest and highest list price among catalogue names containing each family (category).

    Both sides are catalogue-sized, so the containment join is broadcast.
    """
    families = master.select(F.col("category").alias("family")).where(F.col("family").isNotNull()).distinct()
    rows = master.where(F.col("description").isNotNull()).select("description", "list_price_sgd")
    joined = families.join(bounded_broadcast(rows),
                           F.instr(F.lower("description"), F.lower("family")) > 0, "left")
    return joined.groupBy("family").agg(
        F.count("list_price_sgd").cast("bigint").alias("products"),
        F.min("list_price_sgd").alias("min_price"),
        F.max("list_price_sgd").alias("max_price"),
    )


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def smallest_texts(df: DataFrame, columns: list[str], k: int) -> DataFrame:
    """(column_name, examples): the ``k`` smallest distinct texts of each column that has any; every task hands on ``k`` at most."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {name: [] for name in columns}
        for batch in batches:
            for name, column in zip(columns, batch.columns):
                best[name] = heapq.nsmallest(k, {v for v in pc.unique(column).to_pylist() if v is not None}.union(best[name]))
        pairs = [(name, v) for name, values in best.items() for v in values]
        yield pa.RecordBatch.from_pydict({n: pa.array([p[i] for p in pairs], pa.string()) for i, n in enumerate(("column_name", "value"))})

    ship_package(df.sparkSession)
    texts = df.select(*[F.col(f"`{c}`").cast("string") for c in columns])
    found = texts.mapInArrow(smallest, "column_name string, value string")
    return found.groupBy("column_name").agg(F.slice(F.array_sort(F.collect_set("value")), 1, k).alias("examples"))


def profile_columns(df: DataFrame, examples: int = 5) -> DataFrame:
    """Type, non-null and total counts per column; numeric range and mean, or the smallest distinct values as examples."""
    numeric = [f.name for f in df.schema if isinstance(f.dataType, _NUMERIC)]
    others = [f.name for f in df.schema if f.name not in numeric]
    stats = []
    for f in df.schema:
        c = F.col(f"`{f.name}`")
        ranges = {"min_value": F.min(c), "max_value": F.max(c), "mean_value": F.avg(c)}
        stats.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(c).alias("non_null"), F.count(F.lit(1)).alias("total"),
            *[(v if f.name in numeric else F.lit(None)).cast("double").alias(name) for name, v in ranges.items()]))
    profile = df.agg(F.inline(F.array(*stats)))
    if not others:
        return profile.withColumn("examples", F.lit(None).cast("array<string>"))
    told = profile.join(smallest_texts(df, others, examples), "column_name", "left")
    return told.withColumn("examples", F.when(F.col("column_name").isin(others), F.coalesce("examples", F.array().cast("array<string>"))))


def load_audit(raw: dict[str, DataFrame], fact: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Raw against normalised row counts per input, with control totals of five measures.

    Feeds are matched to the fact's ``source`` (till, online); any other raw
    table is a master whose normalised count is ``cost_rows``'s row count.
    """
    feed_source = {"pos_lines": "till", "web_orders": "online"}
    measures = ["quantity", "gross_sales", "discounts", "returns_refunds", "net_sales"]
    names = list(raw)
    source_to_table = F.create_map(*[x for n in names if n in feed_source
                                     for x in (F.lit(feed_source[n]), F.lit(n))])
    parts = [fact.groupBy("source").agg(
        F.count(F.lit(1)).alias("normalised_rows"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discounts").alias("discounts"),
        money_sum("returns_refunds").alias("returns_refunds"),
        money_sum("net_sales").alias("net_sales"),
    ).select(source_to_table[F.col("source")].alias("table_name"), "normalised_rows", *measures)
     .where(F.col("table_name").isNotNull())
     .withColumn("raw_rows", F.lit(None).cast("bigint"))]
    master_names = [n for n in names if n not in feed_source]
    for n in master_names:
        parts.append(cost_rows.agg(F.count(F.lit(1)).alias("normalised_rows")).select(
            F.lit(n).alias("table_name"), "normalised_rows",
            *[F.lit(None).cast("bigint" if m == "quantity" else "double").alias(m) for m in measures],
            F.lit(None).cast("bigint").alias("raw_rows")))
    for n in names:
        parts.append(raw[n].agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(n).alias("table_name"), F.lit(None).cast("bigint").alias("normalised_rows"),
            *[F.lit(None).cast("bigint" if m == "quantity" else "double").alias(m) for m in measures],
            "raw_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    columns = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(len(raw[n].columns)))])
    merged = out.groupBy("table_name").agg(
        F.max("raw_rows").alias("raw_rows"),
        F.max("normalised_rows").alias("normalised_rows"),
        *[F.max(m).alias(m) for m in measures])
    return merged.select(
        "table_name", "raw_rows", columns[F.col("table_name")].cast("int").alias("raw_columns"),
        F.coalesce("normalised_rows", F.lit(0)).cast("bigint").alias("normalised_rows"), *measures)
