"""Cleaning and conformance: raw till and online exports into typed sales rows.

Each function takes raw DataFrames and returns a DataFrame; nothing is
collected except schemas and one-row aggregates that decide a whole-column
rule (date order, the net-sales fallback).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import parse_feed_dates, parse_sale_date
from larder.functions.numbers import parse_integer, parse_number
from larder.functions.sizes import grams_from_text
from larder.functions.text import clean_text, norm_name, snake_header
from larder.sources.tables import spread

# Column roles of a sales feed and the export headers that may carry them, in
# the order they are tried after an exact role-named column.
SALES_ROLE_ALIASES: dict[str, list[str]] = {
    "date": ["posting_date", "order_date", "transaction_date"],
    "sku": ["item_code", "description", "item_name", "product_sku", "item"],
    "quantity": ["quantity_clean", "quantity", "qty"],
    "unit_price": ["unit_price", "price"],
    "item_revenue": ["line_amount", "net_amount_excl_vat"],
    "net_sales": ["total_amount_excl_vat"],
    "discount_pct": ["line_discount_percent", "discount_percent"],
    "platform": ["sales_channel", "platform"],
    "promo_flag": [],
    "returns_refunds": [],
    "campaign": [],
}
# Roles that fall back to the first header containing a word.
SALES_ROLE_CONTAINS: dict[str, str] = {"date": "date"}

# Cost headers, tried in order, then any header mentioning cog or cost.
COST_COLUMNS = ["cogs_per_unit", "unit_cost", "avg_cost", "cost"]
STOCK_COLUMNS = ["stock_on_hand", "current_stock_units", "stock", "on_hand"]
LEAD_TIME_COLUMNS = ["lead_time_days", "lead_time"]
DEFAULT_LEAD_TIME_DAYS = 14

SALES_COLUMNS = [
    "source", "line_id", "date", "date_imputed", "sku", "quantity", "unit_price", "discount_pct",
    "item_revenue", "returns_refunds", "gross_sales", "discounts", "net_sales", "platform", "campaign",
    "order_no", "customer_id", "payment_type",
]
FACT_COLUMNS = SALES_COLUMNS + ["cogs_per_unit", "contribution_margin", "sku_description"]


def bind_roles(columns: list[str], aliases: dict[str, list[str]] = SALES_ROLE_ALIASES,
               contains: dict[str, str] = SALES_ROLE_CONTAINS) -> dict[str, str]:
    """Role to column: an exact role name wins, then the first alias, then a substring rule."""
    out: dict[str, str] = {}
    for role, names in aliases.items():
        if role in columns:
            out[role] = role
            continue
        hit = next((a for a in names if a in columns), None)
        if hit is None and role in contains:
            hit = next((c for c in columns if contains[role] in c), None)
        if hit is not None:
            out[role] = hit
    return out


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Report the role binding of each feed: (table_name, role, bound_column)."""
    rows = [(name, role, col) for name, df in tables.items() for role, col in bind_roles(df.columns).items()]
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, role string, bound_column string"
    return spark.createDataFrame(rows, schema)


def clean_table(df: DataFrame) -> DataFrame:
    """Snake-case headers and normalise white space in every text value; nulls kept."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = clean_text(c)
        cols.append(c.alias(snake_header(field.name)))
    return df.select(*cols)


def coerce_numbers(pos: DataFrame) -> DataFrame:
    """Numeric text columns of the till feed as numbers, by the strip-then-parse rule."""
    return pos.select(
        "line_id",
        parse_integer("quantity_clean", 0).alias("quantity"),
        parse_number("unit_price").alias("unit_price"),
        parse_number("line_amount").alias("line_amount"),
        parse_number("total_amount_excl_vat").alias("total_amount"),
        parse_number("line_discount_percent").alias("discount"),
        parse_number("returns_refunds").alias("refunds"),
    )


def filter_best_date(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose best-parsing date column falls in ``[start, end]`` (calendar days, inclusive).

    Among columns whose name mentions date or time, read month-first and
    day-first, the reading with the most valid values wins (the first one on
    ties); one aggregate counts them all.  When nothing parses, no filter is
    applied.
    """
    def day(c: str, day_first: bool) -> Column:
        """Only text has to be parsed."""
        return F.to_date(parse_sale_date(c, day_first) if isinstance(df.schema[c].dataType, T.StringType) else F.col(f"`{c}`"))

    kinds = T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType
    candidates = [f.name for f in df.schema if re.search("date|time", f.name, re.I) and isinstance(f.dataType, kinds)]
    readings = [(c, first) for c in candidates for first in (False, True)]
    if not readings:
        return df
    counts = df.agg(*[F.count(day(c, first)).alias(f"r{i}")
                      for i, (c, first) in enumerate(readings)]).first()
    best = max(range(len(readings)), key=lambda i: (counts[f"r{i}"], -i))
    if counts[f"r{best}"] == 0:
        return df
    return df.where(day(*readings[best]).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def coerce_dates(pos: DataFrame, web: DataFrame) -> DataFrame:
    """Sale dates of both feeds with the imputation flag: (source, line_id, raw, date, date_imputed)."""
    parts = []
    for source, df, col in (("till", pos, "posting_date"), ("online", web, "order_date")):
        date, imputed = parse_feed_dates(df, col)
        parts.append(df.select(F.lit(source).alias("source"), "line_id", F.col(col).alias("raw"),
                               date.alias("date"), imputed.alias("date_imputed")))
    return parts[0].unionByName(parts[1])


def _total_is_zero_while_revenue_positive(df: DataFrame, net: Column, revenue: Column) -> bool:
    row = df.agg(F.sum(net.cast("decimal(38,6)")).alias("net"),
                 F.sum(revenue.cast("decimal(38,6)")).alias("rev")).first()
    net_total = row["net"] or 0
    rev_total = row["rev"] or 0
    return net_total == 0 and rev_total > 0


def net_sales_missing(pos: DataFrame) -> bool:
    """Whether the supplied net totals of the whole till feed sum to 0 although it has revenue."""
    roles = bind_roles(pos.columns)
    return "net_sales" not in roles or _total_is_zero_while_revenue_positive(pos, parse_number(roles["net_sales"]), parse_number(roles["item_revenue"]))


def normalize_till_sales(pos: DataFrame, whole_table_rules: bool = True, day_first: bool | None = None,
                         recompute_net: bool | None = None) -> DataFrame:
    """Till lines as sales rows with parsed quantities, clipped discounts and net sales.

    Net sales are the supplied excl-VAT totals unless their table-wide sum is 0
    while item revenue is positive; then every row is recomputed as gross minus
    discounts minus refunds.  Without ``whole_table_rules`` (a stream, where no
    table-wide total exists) net sales are always the supplied totals and slash
    dates are read month-first.  ``day_first`` and ``recompute_net`` hand in what
    was decided on a whole feed, for jobs that see only part of its rows.
    """
    roles = bind_roles(pos.columns)
    date, imputed = parse_feed_dates(pos, roles["date"], day_first=day_first if whole_table_rules else bool(day_first))
    qty = parse_integer(roles["quantity"], 0) if "quantity" in roles else F.lit(0).cast("bigint")
    price = parse_number(roles["unit_price"]) if "unit_price" in roles else F.lit(0.0)
    refunds = parse_number(roles["returns_refunds"]) if "returns_refunds" in roles else F.lit(0.0)
    disc_raw = parse_number(roles["discount_pct"]) if "discount_pct" in roles else F.lit(0.0)
    # Fill before clipping: a missing discount is 0, never the 0.95 cap.
    disc = F.least(F.greatest(disc_raw, F.lit(0.0)), F.lit(0.95))
    item_rev = parse_number(roles["item_revenue"]) if "item_revenue" in roles else qty * price * (1 - disc)
    if "net_sales" in roles:
        supplied = parse_number(roles["net_sales"])
        recompute = whole_table_rules and (
            _total_is_zero_while_revenue_positive(pos, supplied, item_rev) if recompute_net is None else recompute_net)
    else:
        supplied, recompute = None, True
    platform = F.coalesce(F.col(roles["platform"]), F.lit("Unknown")) if "platform" in roles else F.lit("Unknown")
    campaign = F.col(roles["campaign"]) if "campaign" in roles else F.lit(None).cast("string")
    rows = spread(pos) if whole_table_rules else pos
    # Parsed values are projected once, then combined; a parsed column used in
    # several formulas is not re-parsed for each of them.
    base = rows.select(
        "line_id",
        date.alias("date"),
        imputed.alias("date_imputed"),
        F.col(roles["sku"]).alias("sku"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        disc.alias("discount_pct"),
        item_rev.alias("item_revenue"),
        refunds.alias("returns_refunds"),
        (F.lit(None).cast("double") if recompute else supplied).alias("_net"),
        platform.alias("platform"),
        campaign.alias("campaign"),
    )
    gross = F.col("quantity") * F.col("unit_price")
    discounts = gross * F.col("discount_pct")
    recompute_now = F.col("_net").isNull()
    return base.select(
        "line_id", "date", "date_imputed", "sku", "quantity", "unit_price", "discount_pct", "item_revenue",
        "returns_refunds", gross.alias("gross_sales"), discounts.alias("discounts"),
        F.when(recompute_now, gross - discounts - F.col("returns_refunds")).otherwise(F.col("_net")).alias("net_sales"),
        "platform", "campaign",
    )


def normalize_online_sales(web: DataFrame, whole_table_rules: bool = True, day_first: bool | None = None) -> DataFrame:
    """Online order lines as sales rows: the item name is the SKU, no discount, net after refunds.

    Without ``whole_table_rules`` (a stream) slash dates are read month-first unless ``day_first`` is given.
    """
    roles = bind_roles(web.columns)
    date, imputed = parse_feed_dates(web, roles["date"], day_first=day_first if whole_table_rules else bool(day_first))
    qty = parse_integer(roles["quantity"], 0)
    price = parse_number(roles["unit_price"])
    refunds = parse_number(roles["returns_refunds"]) if "returns_refunds" in roles else F.lit(0.0)
    gross = qty * price
    platform = F.coalesce(F.col(roles["platform"]), F.lit("Unknown")) if "platform" in roles else F.lit("Unknown")

    def optional(name: str) -> Column:
        return F.col(name) if name in web.columns else F.lit(None).cast("string")

    rows = spread(web) if whole_table_rules else web
    return rows.select(
        "line_id",
        date.alias("date"),
        imputed.alias("date_imputed"),
        F.col("item_name" if "item_name" in web.columns else roles["sku"]).alias("sku"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        F.lit(0.0).alias("discount_pct"),
        gross.alias("item_revenue"),
        refunds.alias("returns_refunds"),
        gross.alias("gross_sales"),
        F.lit(0.0).alias("discounts"),
        (gross - refunds).alias("net_sales"),
        platform.alias("platform"),
        optional("campaign").alias("campaign"),
        optional("order_no").alias("order_no"),
        optional("customer_id").alias("customer_id"),
        optional("payment_type").alias("payment_type"),
    )


def _first_present(columns: list[str], names: list[str], contains: tuple[str, ...] = ()) -> str | None:
    hit = next((c for c in names if c in columns), None)
    if hit is None and contains:
        hit = next((c for c in columns if any(w in c for w in contains)), None)
    return hit


def cost_dimension(master: DataFrame) -> DataFrame:
    """One unit cost per exact SKU; the first master row in file order wins.

    ``master`` must carry ``file_order`` (see ``read_table(..., file_order=True)``).
    """
    cost_col = _first_present(master.columns, COST_COLUMNS, ("cog", "cost"))
    cost = parse_number(cost_col) if cost_col else F.lit(0.0)
    return (master.where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.min_by(cost, F.col("file_order")).alias("cogs_per_unit")))


def inventory_snapshot(master: DataFrame) -> DataFrame:
    """Distinct (sku, stock on hand, lead time) with defaults 0 and 14 days."""
    stock_col = _first_present(master.columns, STOCK_COLUMNS)
    lead_col = _first_present(master.columns, LEAD_TIME_COLUMNS)
    if stock_col is None and lead_col is None:
        return master.sparkSession.createDataFrame([], "sku string, stock_on_hand bigint, lead_time_days bigint")
    stock = F.coalesce(F.col(stock_col).cast("bigint"), F.lit(0).cast("bigint")) if stock_col else F.lit(0).cast("bigint")
    lead = (F.coalesce(F.col(lead_col).cast("bigint"), F.lit(DEFAULT_LEAD_TIME_DAYS).cast("bigint"))
            if lead_col else F.lit(DEFAULT_LEAD_TIME_DAYS).cast("bigint"))
    return (master.where(F.col("sku").isNotNull())
            .select("sku", stock.alias("stock_on_hand"), lead.alias("lead_time_days"))
            .distinct())


SPEND_COLUMNS = ["marketing_spend", "spend", "marketing_spend_sgd", "ad_spend"]
ATTRIBUTED_COLUMNS = ["attributed_sales", "revenue_attributed", "attributed_sales_sgd", "attributed_revenue"]


def normalize_spend(spend: DataFrame) -> DataFrame:
    """Ad spend rows as (spend_id, date, date_imputed, channel, spend, revenue_attributed)."""
    cols = spend.columns
    date_col = _first_present(cols, ["event_date", "date"], ("date",))
    date, imputed = parse_feed_dates(spend, date_col)
    channel_col = _first_present(cols, ["session_primary_channel_group", "event_type"])
    channel = F.col(channel_col) if channel_col else F.lit("Unknown")
    spend_col = _first_present(cols, SPEND_COLUMNS)
    rev_col = _first_present(cols, ATTRIBUTED_COLUMNS)
    return spend.select(
        "spend_id",
        date.alias("date"),
        imputed.alias("date_imputed"),
        channel.alias("channel"),
        (F.coalesce(F.col(spend_col).cast("double"), F.lit(0.0)) if spend_col else F.lit(0.0)).alias("spend"),
        (F.coalesce(F.col(rev_col).cast("double"), F.lit(0.0)) if rev_col else F.lit(0.0)).alias("revenue_attributed"),
    )


def catalogue_features(master: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Master rows with a folded search name, numeric price and pack grams from the name.

    ``keep`` names extra master columns to carry along (such as a row id).
    """
    return master.select(
        *(keep or []),
        "sku",
        F.col("description").alias("name"),
        norm_name("description").alias("name_norm"),
        F.col("list_price_sgd").cast("double").alias("price"),
        grams_from_text("description").alias("grams"),
        "category",
        "flavour",
    )


# Words that open a question; an answer starting with one is not an answer.
QUESTION_OPENERS = ["what", "how", "why", "when", "where", "who", "which", "can", "could", "do", "does",
                    "is", "are", "should", "would", "will"]


def clean_faq(faq: DataFrame) -> DataFrame:
    """FAQ rows with a usable answer, one per question (first by faq_id).

    Answers that are empty, repeat the question, end in '?' or open with a
    question word are dropped; questions compare case- and space-insensitively.
    """
    q = F.lower(clean_text("question"))
    a = clean_text("answer")
    opener = r"^(?:" + "|".join(QUESTION_OPENERS) + r")\b"
    usable = (a.isNotNull() & (a != "") & (F.lower(a) != q) & ~a.endswith("?")
              & ~F.lower(a).rlike(opener))
    return (faq.where(usable)
            .withColumn("_q", q)
            .groupBy("_q")
            .agg(F.min_by(F.struct("faq_id", "question", "answer", "faq_tags"), F.col("faq_id")).alias("r"))
            .select("r.*"))


def union_sales(till: DataFrame, online: DataFrame) -> DataFrame:
    """Bag union of the normalised feeds by column name; rows without a SKU dropped."""
    both = (till.withColumn("source", F.lit("till"))
            .unionByName(online.withColumn("source", F.lit("online")), allowMissingColumns=True))
    return both.where(F.col("sku").isNotNull()).select(*SALES_COLUMNS)


def enrich_margin(sales: DataFrame, cogs: DataFrame) -> DataFrame:
    """Unit cost by exact SKU (0 when missing) and margin from item revenue."""
    joined = sales.join(cogs, "sku", "left")
    cost = F.coalesce(F.col("cogs_per_unit"), F.lit(0.0))
    return joined.select(
        "source", "line_id", "sku", "quantity", "item_revenue",
        cost.alias("cogs_per_unit"),
        (F.col("item_revenue") - cost * F.col("quantity")).alias("contribution_margin"),
    )


def _code_key(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def description_lookups(master: DataFrame, pos: DataFrame) -> list[tuple[str, DataFrame]]:
    """The four description lookups, in the order they are tried, each with its join key.

    The last master row (file order) with that exact code; the same on
    trimmed upper-cased codes; the latest till line (loaded_at, line_id)
    with that exact item code; the same on normalised codes.  ``master``
    must carry ``file_order``.
    """
    m = master.where(F.col("description").isNotNull() & F.col("sku").isNotNull())
    m_exact = m.groupBy("sku").agg(F.max_by("description", F.col("file_order")).alias("_d1"))
    m_norm = (m.groupBy(_code_key("sku").alias("_key"))
              .agg(F.max_by("description", F.col("file_order")).alias("_d2")))
    p = pos.where(F.col("description").isNotNull() & F.col("item_code").isNotNull())
    latest = F.struct("loaded_at", "line_id")
    p_exact = p.groupBy(F.col("item_code").alias("sku")).agg(F.max_by("description", latest).alias("_d3"))
    p_norm = p.groupBy(_code_key("item_code").alias("_key")).agg(F.max_by("description", latest).alias("_d4"))
    return [("sku", m_exact), ("_key", m_norm), ("sku", p_exact), ("_key", p_norm)]


def resolve_with_lookups(df: DataFrame, lookups: list[tuple[str, DataFrame]]) -> DataFrame:
    """``df`` (with ``sku``) plus ``sku_description``: the first lookup hit, else the SKU itself."""
    out = df.withColumn("_key", _code_key("sku"))
    for key, table in lookups:
        out = out.join(table, key, "left")
    return out.withColumn("sku_description", F.coalesce("_d1", "_d2", "_d3", "_d4", "sku")).drop(
        "_key", "_d1", "_d2", "_d3", "_d4")


def description_map(skus: DataFrame, master: DataFrame, pos: DataFrame) -> DataFrame:
    """Readable description for each distinct SKU of ``skus`` (see :func:`description_lookups`)."""
    keys = skus.select("sku").where(F.col("sku").isNotNull()).distinct()
    return resolve_with_lookups(keys, description_lookups(master, pos)).select("sku", "sku_description")


def resolve_descriptions(sales: DataFrame, master: DataFrame, pos: DataFrame) -> DataFrame:
    """Every sales row with its readable description: (source, line_id, sku, sku_description)."""
    mapping = description_map(sales, master, pos)
    return sales.join(mapping, "sku", "left").select("source", "line_id", "sku", "sku_description")


def sku_attributes(skus: DataFrame, master: DataFrame, pos: DataFrame) -> DataFrame:
    """(sku, sku_description, cogs_per_unit) for each distinct SKU of ``skus``."""
    return description_map(skus, master, pos).join(cost_dimension(master), "sku", "left")


def attach_sku_attributes(sales: DataFrame, per_sku: DataFrame) -> DataFrame:
    """Sales rows with unit cost (0 when unknown), contribution margin and description."""
    cost = F.coalesce(F.col("cogs_per_unit"), F.lit(0.0))
    return (sales.join(per_sku, "sku", "left")
            .withColumn("cogs_per_unit", cost)
            .withColumn("contribution_margin", F.col("item_revenue") - cost * F.col("quantity"))
            .withColumn("sku_description", F.coalesce("sku_description", "sku"))
            .select(*FACT_COLUMNS))


def purchases_fact(pos: DataFrame, web: DataFrame, master: DataFrame) -> DataFrame:
    """The purchases fact: union of both feeds with unit cost, margin and description.

    Costs and descriptions are resolved once per distinct SKU and attached by
    a single join, so the large side is shuffled (or broadcast-joined) once.
    """
    sales = union_sales(normalize_till_sales(pos), normalize_online_sales(web))
    return attach_sku_attributes(sales, sku_attributes(sales, master, pos))
