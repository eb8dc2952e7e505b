"""The analyst's sales corpus and the product-name index.

Tables qualify for the corpus by their headers alone, so detection reads only
schemas; the rows themselves are harmonised with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import parse_feed_dates
from larder.functions.numbers import parse_plain_number
from larder.functions.text import clean_text
from larder.sources.tables import spread

# Header rules for a sales-like table: exact names first, then substrings.
REVENUE_COLUMNS = ["net_sales", "revenue", "sales_amount", "amount", "total_amount", "line_total", "grand_total"]
REVENUE_CONTAINS = ["amount", "revenue", "sales", "total"]
PRODUCT_COLUMNS = ["sku_description", "product_name", "item_name", "name", "desc"]
PRODUCT_CONTAINS = ["product", "desc", "name"]
SKU_COLUMNS = ["sku", "item_sku", "sku_code", "item_code", "product_code"]
# Tables that look like sales by their headers but are not (campaign results).
DEFAULT_EXCLUDE = ["campaign_events"]
# Text that stands for a missing value.
NULL_WORDS = ["", "none", "nan", "na", "null"]
INDEX_NULL_WORDS = ["nan", "none", "null", "n/a", "na"]


def _pick(columns: list[str], exact: list[str], contains: list[str]) -> str | None:
    hit = next((c for c in exact if c in columns), None)
    if hit is None:
        hit = next((c for c in columns if any(w in c.lower() for w in contains)), None)
    return hit


def detect_sales_columns(columns: list[str]) -> dict[str, str] | None:
    """Revenue, product, SKU and date columns of a sales-like table, or None if it does not qualify."""
    revenue = _pick(columns, REVENUE_COLUMNS, REVENUE_CONTAINS)
    product = _pick(columns, PRODUCT_COLUMNS, PRODUCT_CONTAINS)
    sku = next((c for c in SKU_COLUMNS if c in columns), None)
    if revenue is None or (product is None and sku is None):
        return None
    date = next((c for c in columns if "date" in c.lower()), None)
    return {"revenue": revenue, "product": product, "sku": sku, "date": date}


def strip_ws(c: Column | str) -> Column:
    """Trim white space of any kind (tabs, no-break spaces) at both ends."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")


def sales_corpus(tables: dict[str, DataFrame], exclude: list[str] | None = None) -> DataFrame:
    """Union of every sales-like table as (revenue, product, sku, date, year, month, source)."""
    skip = set(DEFAULT_EXCLUDE if exclude is None else exclude)
    parts = []
    for name, df in tables.items():
        if name in skip:
            continue
        cols = detect_sales_columns(df.columns)
        if cols is None:
            continue
        if cols["date"]:
            date, _ = parse_feed_dates(df, cols["date"], imputed=None)
        else:
            date = F.lit(None).cast("timestamp_ntz")
        parts.append(spread(df).select(
            parse_plain_number(cols["revenue"]).alias("revenue"),
            (F.col(cols["product"]) if cols["product"] else F.lit(None)).cast("string").alias("product"),
            (F.col(cols["sku"]) if cols["sku"] else F.lit(None)).cast("string").alias("sku"),
            date.alias("date"),
            F.year(date).alias("year"),
            F.month(date).alias("month"),
            F.lit(name).alias("source"),
        ))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "revenue double, product string, sku string, date timestamp_ntz,"
                                         " year int, month int, source string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def canonical_products(corpus: DataFrame, master: DataFrame) -> DataFrame:
    """Replace missing or code-like product names by the master description; drop the unresolvable.

    A name is code-like when it wholly matches ``[A-Za-z0-9_-]+`` (one-word
    names too).  The first master row in file order per exact SKU is used;
    ``master`` must carry ``file_order``.
    """
    first_desc = (master.where(F.col("sku").isNotNull())
                  .groupBy(F.col("sku").alias("_msku"))
                  .agg(F.min_by("description", F.col("file_order")).alias("_mdesc")))
    codeish = F.col("product").isNull() | F.col("product").rlike(r"^[A-Za-z0-9_\-]+$")
    joined = corpus.join(first_desc, corpus["sku"] == first_desc["_msku"], "left")
    product = F.when(codeish, F.col("_mdesc")).otherwise(F.col("product"))
    product = strip_ws(product)
    product = F.when(F.lower(product).isin(NULL_WORDS), F.lit(None)).otherwise(product)
    product = F.coalesce(product, F.col("sku"))
    return (joined.withColumn("product", product)
            .where(F.col("product").isNotNull())
            .select("revenue", "product", "sku", "date", "year", "month", "source"))


def product_index(names: list[Column], sources: list[DataFrame]) -> DataFrame:
    """Distinct cleaned product names of 3+ characters from several sources, sentinels dropped.

    ``names[i]`` is the name column of ``sources[i]``.
    """
    parts = [df.select(clean_text(c).alias("name")) for df, c in zip(sources, names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return (out.where(F.col("name").isNotNull() & (F.length("name") >= 3)
                      & ~F.lower("name").isin(INDEX_NULL_WORDS))
            .distinct())
