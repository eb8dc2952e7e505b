"""Independent DuckDB statements of what the conformance and reporting jobs return.

Each constant is one SQL query over the raw exports registered as views under
their table names.  They restate the rules without Spark, so tests can check
the Spark jobs against them on the same tables.
"""

from __future__ import annotations


def _num(col: str, default: str = "0.0") -> str:
    """Strip-then-parse of a numeric text column, with a default."""
    stripped = f"regexp_replace(coalesce({col}, ''), '[^0-9.\\-]', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({stripped}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({stripped} AS DOUBLE) ELSE {default} END)")


def _int(col: str) -> str:
    return f"CAST(trunc({_num(col)}) AS BIGINT)"


def _dates(table: str, col: str) -> str:
    """``table`` with ``_date`` and ``_imputed`` from ``col`` by the feed date rule."""
    t = f"regexp_replace(coalesce({col}, ''), '^\\s+|\\s+$', '', 'g')"
    iso = (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}(:\\d{{2}})?)?') "
           f"OR regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
           f"THEN try_strptime(substr({t}, 1, 10) || ' ' || coalesce(nullif(substr({t}, 12, 2), ''), '00') || ':' "
           f"|| coalesce(nullif(substr({t}, 15, 2), ''), '00') || ':' || coalesce(nullif(substr({t}, 18, 2), ''), '00'),"
           f" '%Y-%m-%d %H:%M:%S') END")
    ok = f"regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}( \\d{{1,2}}:\\d{{2}})?')"
    a = f"regexp_extract({t}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})', 1)"
    b = f"regexp_extract({t}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})', 2)"
    y = f"regexp_extract({t}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})', 3)"
    hh = f"coalesce(nullif(regexp_extract({t}, ' (\\d{{1,2}}):(\\d{{2}})$', 1), ''), '0')"
    mi = f"coalesce(nullif(regexp_extract({t}, ' (\\d{{1,2}}):(\\d{{2}})$', 2), ''), '00')"

    def slash(month: str, day: str) -> str:
        return (f"CASE WHEN {ok} THEN try_strptime({y} || '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0')"
                f" || ' ' || lpad({hh}, 2, '0') || ':' || {mi} || ':00', '%Y-%m-%d %H:%M:%S') END")

    return (f"(SELECT *, coalesce(_iso, CASE WHEN _any THEN _mf ELSE _df END, TIMESTAMP '2023-01-01') AS _date, "
            f"coalesce(_iso, CASE WHEN _any THEN _mf ELSE _df END) IS NULL AS _imputed FROM ("
            f"SELECT *, bool_or(coalesce(_iso, _mf) IS NOT NULL) OVER () AS _any FROM ("
            f"SELECT *, {iso} AS _iso, {slash(a, b)} AS _mf, {slash(b, a)} AS _df FROM {table})))")


TILL_SALES_SQL = f"""
SELECT line_id, _date AS date, _imputed AS date_imputed, item_code AS sku, {_int('quantity_clean')} AS quantity,
       {_num('unit_price')} AS unit_price,
       least(greatest({_num('line_discount_percent')}, 0.0), 0.95) AS discount_pct,
       {_num('line_amount')} AS item_revenue, {_num('returns_refunds')} AS returns_refunds,
       {_int('quantity_clean')} * {_num('unit_price')} AS gross_sales,
       {_int('quantity_clean')} * {_num('unit_price')} * least(greatest({_num('line_discount_percent')}, 0.0), 0.95)
         AS discounts,
       CASE WHEN sum(CAST({_num('total_amount_excl_vat')} AS DECIMAL(38,6))) OVER () = 0
             AND sum(CAST({_num('line_amount')} AS DECIMAL(38,6))) OVER () > 0
            THEN {_int('quantity_clean')} * {_num('unit_price')}
                 - {_int('quantity_clean')} * {_num('unit_price')}
                   * least(greatest({_num('line_discount_percent')}, 0.0), 0.95)
                 - {_num('returns_refunds')}
            ELSE {_num('total_amount_excl_vat')} END AS net_sales,
       coalesce(sales_channel, 'Unknown') AS platform, campaign
FROM {_dates('pos_lines', 'posting_date')}
"""

ONLINE_SALES_SQL = f"""
SELECT line_id, _date AS date, _imputed AS date_imputed, item_name AS sku, {_int('quantity')} AS quantity,
       {_num('unit_price')} AS unit_price, 0.0 AS discount_pct,
       {_int('quantity')} * {_num('unit_price')} AS item_revenue, {_num('returns_refunds')} AS returns_refunds,
       {_int('quantity')} * {_num('unit_price')} AS gross_sales, 0.0 AS discounts,
       {_int('quantity')} * {_num('unit_price')} - {_num('returns_refunds')} AS net_sales,
       coalesce(platform, 'Unknown') AS platform, campaign, order_no, customer_id, payment_type
FROM {_dates('web_orders', 'order_date')}
"""

COERCE_NUMBERS_SQL = f"""
SELECT line_id, {_int('quantity_clean')} AS quantity, {_num('unit_price')} AS unit_price,
       {_num('line_amount')} AS line_amount, {_num('total_amount_excl_vat')} AS total_amount,
       {_num('line_discount_percent')} AS discount, {_num('returns_refunds')} AS refunds
FROM pos_lines
"""

COERCE_DATES_SQL = f"""
SELECT 'till' AS source, line_id, posting_date AS raw, _date AS date, _imputed AS date_imputed
FROM {_dates('pos_lines', 'posting_date')}
UNION ALL
SELECT 'online', line_id, order_date, _date, _imputed FROM {_dates('web_orders', 'order_date')}
"""

UNION_SALES_SQL = f"""
SELECT 'till' AS source, line_id, date, date_imputed, sku, quantity, unit_price, discount_pct, item_revenue,
       returns_refunds, gross_sales, discounts, net_sales, platform, campaign,
       CAST(NULL AS VARCHAR) AS order_no, CAST(NULL AS VARCHAR) AS customer_id, CAST(NULL AS VARCHAR) AS payment_type
FROM ({TILL_SALES_SQL}) WHERE sku IS NOT NULL
UNION ALL
SELECT 'online', line_id, date, date_imputed, sku, quantity, unit_price, discount_pct, item_revenue,
       returns_refunds, gross_sales, discounts, net_sales, platform, campaign, order_no, customer_id, payment_type
FROM ({ONLINE_SALES_SQL}) WHERE sku IS NOT NULL
"""

COST_DIMENSION_SQL = f"""
SELECT sku, arg_min({_num('unit_cost')}, _rn) AS cogs_per_unit
FROM (SELECT *, row_number() OVER () AS _rn FROM sku_master) WHERE sku IS NOT NULL GROUP BY sku
"""

INVENTORY_SNAPSHOT_SQL = """
SELECT DISTINCT sku, coalesce(stock_on_hand, 0) AS stock_on_hand, coalesce(lead_time_days, 14) AS lead_time_days
FROM sku_master WHERE sku IS NOT NULL
"""

DESCRIPTION_MAP_SQL = """
SELECT s.sku, coalesce(d1.d, d2.d, d3.d, d4.d, s.sku) AS sku_description
FROM (SELECT DISTINCT sku FROM sales) s
LEFT JOIN (SELECT sku, arg_max(description, _rn) AS d
           FROM (SELECT *, row_number() OVER () AS _rn FROM sku_master)
           WHERE description IS NOT NULL AND sku IS NOT NULL GROUP BY sku) d1 ON d1.sku = s.sku
LEFT JOIN (SELECT upper(trim(sku)) AS k, arg_max(description, _rn) AS d
           FROM (SELECT *, row_number() OVER () AS _rn FROM sku_master)
           WHERE description IS NOT NULL AND sku IS NOT NULL GROUP BY 1) d2 ON d2.k = upper(trim(s.sku))
LEFT JOIN (SELECT item_code, description AS d FROM (
             SELECT item_code, description, row_number() OVER (PARTITION BY item_code
                    ORDER BY loaded_at DESC, line_id DESC) AS _r
             FROM pos_lines WHERE description IS NOT NULL AND item_code IS NOT NULL) WHERE _r = 1) d3
       ON d3.item_code = s.sku
LEFT JOIN (SELECT k, description AS d FROM (
             SELECT upper(trim(item_code)) AS k, description, row_number() OVER (PARTITION BY upper(trim(item_code))
                    ORDER BY loaded_at DESC, line_id DESC) AS _r
             FROM pos_lines WHERE description IS NOT NULL AND item_code IS NOT NULL) WHERE _r = 1) d4
       ON d4.k = upper(trim(s.sku))
"""

PURCHASES_FACT_SQL = f"""
WITH sales AS ({UNION_SALES_SQL}),
     cogs AS ({COST_DIMENSION_SQL}),
     descs AS ({DESCRIPTION_MAP_SQL})
SELECT sales.*, coalesce(cogs.cogs_per_unit, 0.0) AS cogs_per_unit,
       item_revenue - coalesce(cogs.cogs_per_unit, 0.0) * quantity AS contribution_margin,
       descs.sku_description
FROM sales LEFT JOIN cogs USING (sku) LEFT JOIN descs USING (sku)
"""

ENRICH_MARGIN_SQL = f"""
SELECT source, line_id, sku, quantity, item_revenue, cogs_per_unit, contribution_margin FROM ({PURCHASES_FACT_SQL})
"""

RESOLVE_DESCRIPTIONS_SQL = f"SELECT source, line_id, sku, sku_description FROM ({PURCHASES_FACT_SQL})"


def _money(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,6))) AS DOUBLE)"


SALES_KPIS_SQL = f"""
SELECT {_money('net_sales')} AS net_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       {_money('contribution_margin')} AS contribution_margin, count(*) AS row_count
FROM ({PURCHASES_FACT_SQL})
"""

PLATFORM_PERFORMANCE_SQL = f"""
SELECT platform, {_money('gross_sales')} AS gross_sales, {_money('discounts')} AS discounts,
       {_money('returns_refunds')} AS returns_refunds, {_money('net_sales')} AS net_sales,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ({PURCHASES_FACT_SQL}) GROUP BY platform
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY contribution_margin DESC, sku_description) AS INTEGER) AS rank, *
FROM (SELECT sku_description, {_money('net_sales')} AS net_sales, CAST(sum(quantity) AS BIGINT) AS units,
             {_money('contribution_margin')} AS contribution_margin
      FROM ({PURCHASES_FACT_SQL}) GROUP BY sku_description)
ORDER BY rank LIMIT 12
"""

RANK_PRODUCTS_SQL = f"""
WITH per AS (SELECT sku_description AS product, {_money('net_sales')} AS revenue
             FROM ({PURCHASES_FACT_SQL}) GROUP BY 1)
SELECT * FROM (
  SELECT 'top' AS direction, CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank,
         product, revenue FROM per) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS direction, CAST(row_number() OVER (ORDER BY revenue, product) AS INTEGER) AS rank,
         product, revenue FROM per)
WHERE rank <= 5
"""

LOAD_AUDIT_SQL = f"""
WITH fact AS ({PURCHASES_FACT_SQL})
SELECT 'pos_lines' AS table_name, (SELECT count(*) FROM pos_lines) AS raw_rows, 15 AS raw_columns,
       count(*) AS normalised_rows, CAST(sum(quantity) AS BIGINT) AS quantity, {_money('gross_sales')} AS gross_sales,
       {_money('discounts')} AS discounts, {_money('returns_refunds')} AS returns_refunds,
       {_money('net_sales')} AS net_sales
FROM fact WHERE source = 'till'
UNION ALL
SELECT 'web_orders', (SELECT count(*) FROM web_orders), 12, count(*), CAST(sum(quantity) AS BIGINT),
       {_money('gross_sales')}, {_money('discounts')}, {_money('returns_refunds')}, {_money('net_sales')}
FROM fact WHERE source = 'online'
UNION ALL
SELECT 'sku_master', (SELECT count(*) FROM sku_master), 15, (SELECT count(DISTINCT sku) FROM sku_master),
       NULL, NULL, NULL, NULL, NULL
"""

DAILY_ROAS_SQL = f"""
WITH spend AS (
  SELECT CAST(_date AS DATE) AS day, session_primary_channel_group AS channel,
         {_money('coalesce(marketing_spend, 0.0)')} AS spend
  FROM {_dates('ad_spend', 'event_date')} WHERE session_primary_channel_group IS NOT NULL GROUP BY 1, 2),
revenue AS (
  SELECT CAST(date AS DATE) AS day, platform AS channel, {_money('net_sales')} AS revenue
  FROM ({PURCHASES_FACT_SQL}) GROUP BY 1, 2)
SELECT spend.day, spend.channel, spend.spend, coalesce(revenue.revenue, 0.0) AS revenue_attributed,
       CASE WHEN spend.spend > 0 THEN coalesce(revenue.revenue, 0.0) / spend.spend END AS roas
FROM spend LEFT JOIN revenue ON spend.day = revenue.day AND spend.channel = revenue.channel
"""

ROAS_SUMMARY_SQL = f"""
WITH d AS ({DAILY_ROAS_SQL})
SELECT 'day' AS level, day, CAST(NULL AS VARCHAR) AS channel, {_money('spend')} AS spend,
       {_money('revenue_attributed')} AS revenue_attributed,
       CASE WHEN sum(spend) <> 0 THEN {_money('revenue_attributed')} / {_money('spend')} END AS roas
FROM d GROUP BY day
UNION ALL
SELECT 'channel', NULL, channel, {_money('spend')}, {_money('revenue_attributed')},
       CASE WHEN sum(spend) <> 0 THEN {_money('revenue_attributed')} / {_money('spend')} END
FROM d GROUP BY channel
UNION ALL
SELECT 'overall', NULL, NULL, coalesce({_money('spend')}, 0.0), coalesce({_money('revenue_attributed')}, 0.0),
       CASE WHEN sum(spend) <> 0 THEN {_money('revenue_attributed')} / {_money('spend')} END
FROM d
"""

MONTHLY_DEMAND_SQL = f"""
WITH f AS (SELECT sku_description, CAST(date_trunc('month', date) AS DATE) AS month, quantity
           FROM ({PURCHASES_FACT_SQL})),
obs AS (SELECT sku_description AS series_key, month, sum(quantity) AS q FROM f GROUP BY 1, 2
        UNION ALL SELECT 'Overall', month, sum(quantity) FROM f GROUP BY 2),
spans AS (SELECT series_key, min(month) AS a, max(month) AS b FROM obs GROUP BY 1),
grid AS (SELECT series_key, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT grid.series_key, grid.month, CAST(coalesce(obs.q, 0) AS BIGINT) AS quantity
FROM grid LEFT JOIN obs USING (series_key, month)
"""

REVENUE_BY_LABEL_SQL = """
SELECT k.keyword, description AS label,
       CAST(sum(CAST(CASE WHEN isfinite(TRY_CAST(trim(total_amount_excl_vat) AS DOUBLE))
                          THEN TRY_CAST(trim(total_amount_excl_vat) AS DOUBLE) ELSE 0.0 END AS DECIMAL(38,6))) AS DOUBLE)
         AS revenue
FROM pos_lines, (VALUES (''), ('cashew')) k(keyword)
WHERE description IS NOT NULL AND (k.keyword = '' OR contains(lower(description), k.keyword))
GROUP BY 1, 2
"""

PRODUCT_REVENUE_STATS_SQL = f"""
SELECT count(*) AS products, median(revenue) AS median_revenue, avg(revenue) AS mean_revenue,
       {_money('revenue')} AS total_revenue
FROM ({REVENUE_BY_LABEL_SQL}) WHERE keyword = ''
"""

CUSTOMER_SUMMARY_SQL = """
SELECT CAST(NULL AS VARCHAR) AS segment, count(*) AS customers, avg(ltv) AS avg_ltv FROM shoppers
UNION ALL
SELECT segment, count(*), CAST(NULL AS DOUBLE) FROM shoppers WHERE segment IS NOT NULL GROUP BY segment
"""

EVENT_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM campaign_events) AS events,
       (SELECT avg(attendance) FROM campaign_events) AS avg_attendance,
       (SELECT event_name FROM (SELECT event_name, sum(attendance) AS s FROM campaign_events GROUP BY 1)
        WHERE s IS NOT NULL ORDER BY s DESC, event_name LIMIT 1) AS top_event,
       (SELECT CAST(s AS BIGINT) FROM (SELECT event_name, sum(attendance) AS s FROM campaign_events GROUP BY 1)
        WHERE s IS NOT NULL ORDER BY s DESC, event_name LIMIT 1) AS top_attendance
"""

FAMILY_PRICE_RANGE_SQL = """
SELECT f.family, count(m.list_price_sgd) AS products, min(m.list_price_sgd) AS min_price,
       max(m.list_price_sgd) AS max_price
FROM (SELECT DISTINCT category AS family FROM sku_master WHERE category IS NOT NULL) f
LEFT JOIN sku_master m ON m.description IS NOT NULL AND contains(lower(m.description), lower(f.family))
GROUP BY f.family
"""

LATEST_PRICE_SQL = f"""
WITH keys AS (SELECT DISTINCT upper(trim(sku)) AS product_key FROM sku_master WHERE sku IS NOT NULL),
m AS (SELECT upper(trim(sku)) AS product_key, arg_min(list_price_sgd, _rn) AS price
      FROM (SELECT *, row_number() OVER () AS _rn FROM sku_master)
      WHERE list_price_sgd IS NOT NULL AND sku IS NOT NULL GROUP BY 1),
t AS (SELECT product_key, p, d FROM (
        SELECT upper(trim(item_code)) AS product_key, {_num('unit_price', 'NULL')} AS p, _date AS d,
               row_number() OVER (PARTITION BY upper(trim(item_code)) ORDER BY _date DESC, line_id) AS _r
        FROM {_dates('pos_lines', 'posting_date')}
        WHERE NOT _imputed AND {_num('unit_price', 'NULL')} > 0) WHERE _r = 1)
SELECT keys.product_key, coalesce(m.price, t.p) AS price, 'SGD' AS currency,
       CASE WHEN m.price IS NOT NULL THEN 'sku_master' ELSE 'pos_lines' END AS source,
       CASE WHEN m.price IS NULL THEN t.d END AS price_date
FROM keys LEFT JOIN m USING (product_key) LEFT JOIN t USING (product_key)
WHERE m.price IS NOT NULL OR t.p IS NOT NULL
"""

FAQ_SNIPPET_SQL = """
WITH topics(topic, kw) AS (VALUES
  ('delivery', 'delivery'), ('delivery', 'shipping'), ('delivery', 'courier'), ('delivery', 'arrive'),
  ('delivery', 'days'),
  ('membership', 'member'), ('membership', 'reward'), ('membership', 'points'), ('membership', 'loyalty'),
  ('membership', 'join'), ('membership', 'signup'), ('membership', '加入'), ('membership', '会员'),
  ('membership', '會員'), ('membership', 'ポイント'), ('membership', 'สมาชิก'),
  ('returns', 'return'), ('returns', 'refund'), ('returns', 'exchange'), ('returns', 'policy'),
  ('returns', '退货'), ('returns', '退貨'), ('returns', '返品'), ('returns', '환불')),
cand AS (SELECT DISTINCT t.topic, f.faq_id, coalesce(f.answer, '') AS answer
         FROM faq_entries f JOIN topics t
           ON contains(lower(coalesce(f.question, '')), lower(t.kw)) OR contains(lower(coalesce(f.answer, '')), lower(t.kw))
           OR contains(lower(coalesce(f.faq_tags, '')), lower(t.kw)))
SELECT topic, faq_id, regexp_replace(answer, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS answer FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY length(answer), faq_id) AS _r FROM cand) WHERE _r = 1
"""

PRODUCT_INGREDIENTS_SQL = """
WITH long AS (
  SELECT upper(trim(sku)) AS product_key, 0 AS prio, 'ingredients' AS column_used,
         regexp_replace(ingredients, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS value
  FROM sku_master WHERE sku IS NOT NULL
  UNION ALL
  SELECT upper(trim(sku)), 1, 'allergen_tags',
         regexp_replace(allergen_tags, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')
  FROM sku_master WHERE sku IS NOT NULL)
SELECT product_key, column_used, value FROM (
  SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY prio, length(value), value) AS _r
  FROM long WHERE value IS NOT NULL AND value <> '') WHERE _r = 1
"""


_WS = "[\\s\\p{Z}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _plain(col: str) -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} ELSE 0.0 END)"


SALES_CORPUS_SQL = f"""
SELECT {_plain('line_amount')} AS revenue, description AS product, item_code AS sku,
       CASE WHEN _imputed THEN NULL ELSE _date END AS date,
       CAST(year(CASE WHEN _imputed THEN NULL ELSE _date END) AS INTEGER) AS year,
       CAST(month(CASE WHEN _imputed THEN NULL ELSE _date END) AS INTEGER) AS month, 'pos_lines' AS source
FROM {_dates('pos_lines', 'posting_date')}
"""

CANONICAL_PRODUCTS_SQL = f"""
WITH c AS ({SALES_CORPUS_SQL}),
m AS (SELECT sku, description AS d FROM (
        SELECT sku, description, row_number() OVER (PARTITION BY sku ORDER BY _rn) AS _first
        FROM (SELECT *, row_number() OVER () AS _rn FROM sku_master) WHERE sku IS NOT NULL) WHERE _first = 1),
p AS (SELECT c.*, {_strip("CASE WHEN c.product IS NULL OR regexp_full_match(c.product, '[A-Za-z0-9_\\-]+') "
                          "THEN m.d ELSE c.product END")} AS p1
      FROM c LEFT JOIN m ON c.sku = m.sku)
SELECT revenue, coalesce(CASE WHEN lower(p1) IN ('', 'none', 'nan', 'na', 'null') THEN NULL ELSE p1 END, sku)
       AS product, sku, date, year, month, source
FROM p WHERE coalesce(CASE WHEN lower(p1) IN ('', 'none', 'nan', 'na', 'null') THEN NULL ELSE p1 END, sku)
       IS NOT NULL
"""

PERIOD_REVENUE_SQL = f"""
WITH c AS ({CANONICAL_PRODUCTS_SQL}),
periods(period, a, b) AS (VALUES ('Q1', 1, 3), ('Q2', 4, 6), ('Q3', 7, 9), ('Q4', 10, 12), ('H1', 1, 6),
                                 ('H2', 7, 12), ('FY', 1, 12)),
years(year) AS (VALUES (2021), (2022), (2023), (2024))
SELECT CAST(years.year AS INTEGER) AS year, periods.period,
       coalesce(CAST(sum(CAST(c.revenue AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS revenue
FROM years CROSS JOIN periods
LEFT JOIN c ON c.year = years.year AND c.month BETWEEN periods.a AND periods.b
GROUP BY 1, 2
"""

REVENUE_TREND_SQL = f"""
WITH c AS ({CANONICAL_PRODUCTS_SQL})
SELECT '' AS product_filter, year, {_money('revenue')} AS revenue FROM c WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'cashew', year, {_money('revenue')} FROM c
WHERE year IS NOT NULL AND contains(lower(product), 'cashew') GROUP BY year
"""

RELATIVE_REVENUE_SQL = f"""
WITH f AS (SELECT CAST(date AS DATE) AS day, sku_description, net_sales FROM ({PURCHASES_FACT_SQL})),
p(period, a, b) AS (VALUES ('last_7_days', DATE '2024-12-25', DATE '2024-12-31'),
                           ('last_month', DATE '2024-11-01', DATE '2024-11-30'),
                           ('last_quarter', DATE '2024-07-01', DATE '2024-09-30'),
                           ('last_year', DATE '2023-01-01', DATE '2023-12-31'))
SELECT p.period, f.sku_description, {_money('f.net_sales')} AS revenue
FROM f JOIN p ON f.day BETWEEN p.a AND p.b GROUP BY 1, 2
"""

SLICE_SALES_SQL = f"""
SELECT source, line_id, date, sku_description, platform, quantity, net_sales, order_no
FROM ({PURCHASES_FACT_SQL})
WHERE lower(trim(platform)) = 'shopee' AND (contains(lower(sku_description), 'cashew')
      OR contains(lower(sku_description), 'almond')) AND year(date) = 2024
"""

SLICE_METRICS_SQL = f"""
WITH f AS ({PURCHASES_FACT_SQL}),
ch(channel) AS (VALUES ('Shopee'), ('Lazada'), ('Website'), ('Amazon'), ('TikTok Shop'), ('Retail'),
                       ('Supermarket'), ('Wholesale'), ('Corporate'), ('Pop-up')),
kw AS (SELECT DISTINCT lower(category) AS keyword FROM sku_master WHERE category IS NOT NULL),
yr(year) AS (VALUES (2021), (2022), (2023), (2024)),
grid AS (SELECT channel || '|' || keyword || '|' || CAST(year AS VARCHAR) AS slice_id, channel, keyword, year
         FROM ch CROSS JOIN kw CROSS JOIN yr)
SELECT g.slice_id, g.channel, g.keyword, CAST(g.year AS INTEGER) AS year,
       coalesce({_money('f.net_sales')}, 0.0) AS revenue, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       count(DISTINCT f.order_no) AS orders
FROM grid g LEFT JOIN f
  ON year(f.date) = g.year AND contains(lower(f.sku_description), g.keyword)
 AND (CASE WHEN lower(g.channel) IN ('shopee', 'lazada', 'amazon', 'tiktok shop')
           THEN lower(trim(f.platform)) = lower(g.channel)
           ELSE contains(lower(f.platform), lower(split_part(g.channel, ' ', 1))) END)
GROUP BY 1, 2, 3, 4
"""


def _clean(col: str) -> str:
    return _strip(f"regexp_replace(replace({col}, chr(160), ' '), '{_WS}+', ' ', 'g')")


PRODUCT_INDEX_SQL = f"""
SELECT DISTINCT name FROM (
  SELECT {_clean('description')} AS name FROM sku_master
  UNION ALL SELECT {_clean('description')} FROM pos_lines
  UNION ALL SELECT {_clean('item_name')} FROM web_orders)
WHERE name IS NOT NULL AND length(name) >= 3 AND lower(name) NOT IN ('nan', 'none', 'null', 'n/a', 'na')
"""

_REQUESTS = """(SELECT DISTINCT ON (message_id) message_id AS request_id, session_id, seq, text FROM chat_messages
               WHERE role = 'user' AND text IS NOT NULL)"""

KEYWORD_RETRIEVE_SQL = f"""
WITH r AS {_REQUESTS},
w AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS word FROM r),
items AS (
  SELECT 'faq' AS kind, faq_id AS item_key, faq_id AS item_id, question AS description,
         lower(question) || ' ' || lower(coalesce(answer, '')) AS item_text FROM faq_entries
  UNION ALL
  SELECT 'product', CAST(_rn AS VARCHAR), sku, description, lower(concat_ws(' ', description, flavour, sku))
  FROM (SELECT *, row_number() OVER () AS _rn FROM sku_master)),
s AS (SELECT w.request_id, i.kind, i.item_key, i.item_id, i.description, CAST(count(*) AS INTEGER) AS score
      FROM w JOIN items i ON contains(i.item_text, w.word) GROUP BY 1, 2, 3, 4, 5)
SELECT request_id, kind, rank, item_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id, kind ORDER BY score DESC, item_id,
         description NULLS FIRST, item_key) AS INTEGER) AS rank FROM s)
WHERE rank <= CASE WHEN kind = 'faq' THEN 3 ELSE 5 END
"""

SEARCH_COLUMNS_SQL = f"""
WITH r AS (SELECT request_id, lower({_strip('text')}) AS needle FROM {_REQUESTS}),
v AS (SELECT DISTINCT value FROM (SELECT sku AS value FROM sku_master UNION ALL SELECT description FROM sku_master
      UNION ALL SELECT description FROM pos_lines UNION ALL SELECT item_name FROM web_orders) WHERE value IS NOT NULL),
h AS (SELECT DISTINCT r.request_id, v.value FROM r JOIN v ON length(r.needle) >= 3 AND contains(lower(v.value), r.needle))
SELECT request_id, rank, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY value) AS INTEGER) AS rank FROM h)
WHERE rank <= 10
"""

SESSION_HISTORY_SQL = f"""
WITH t AS (SELECT *, coalesce(role = 'user' AND lower({_strip('text')}) IN ('reset', '/reset', 'start over'), false)
                  AS is_reset
           FROM (SELECT DISTINCT ON (message_id) * FROM chat_messages)),
s AS (SELECT *, sum(CAST(is_reset AS INTEGER)) OVER (PARTITION BY session_id ORDER BY seq, message_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM t)
SELECT session_id, seq, message_id,
       CASE WHEN is_reset THEN []::BIGINT[] ELSE list_filter(list(CASE WHEN is_reset THEN NULL ELSE message_id END)
            OVER (PARTITION BY session_id, seg ORDER BY seq, message_id
                  ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) END AS history_ids
FROM s
"""


def _cue(words: list[str]) -> str:
    alt = "|".join(words)
    return f"'(^|[^\\p{{L}}])({alt})([^\\p{{L}}]|$)'"


TAG_LANGUAGE_SQL = f"""
WITH t AS (SELECT message_id, {_strip('text')} AS t FROM (SELECT DISTINCT ON (message_id) * FROM chat_messages))
SELECT message_id, CASE
  WHEN t IS NULL OR t = '' THEN 'en'
  WHEN regexp_matches(t, '[\\x{{3040}}-\\x{{309F}}\\x{{30A0}}-\\x{{30FF}}]') THEN 'ja'
  WHEN regexp_matches(t, '[\\x{{AC00}}-\\x{{D7AF}}]') THEN 'ko'
  WHEN regexp_matches(t, '[\\x{{4E00}}-\\x{{9FFF}}]') THEN 'zh'
  WHEN regexp_matches(t, '[\\x{{0E00}}-\\x{{0E7F}}]') THEN 'th'
  WHEN regexp_matches(t, '[\\x{{0E80}}-\\x{{0EFF}}]') THEN 'lo'
  WHEN regexp_matches(t, '[\\x{{1780}}-\\x{{17FF}}]') THEN 'km'
  WHEN regexp_matches(t, '[\\x{{1000}}-\\x{{109F}}]') THEN 'my'
  WHEN regexp_matches(t, '[ăâđêôơưĂÂĐÊÔƠƯ]') THEN 'vi'
  WHEN regexp_matches(lower(t), {_cue(['kumusta', 'magkano', 'salamat', 'po', 'paano', 'meron', 'wala', 'balik',
                                       'utos', 'paki'])}) THEN 'tl'
  WHEN regexp_matches(lower(t), {_cue(['apa', 'boleh', 'pesan', 'penghantaran', 'terima kasih', 'selamat',
                                       'maklumat', 'barangan', 'kacang'])}) THEN 'ms'
  WHEN regexp_matches(lower(t), {_cue(['bisa', 'pengiriman', 'informasi', 'barang'])}) THEN 'id'
  ELSE 'en' END AS lang
FROM t
"""

DIET_FILTER_SQL = f"""
WITH m AS (SELECT *, row_number() OVER () AS _rn FROM sku_master),
tags AS (
  SELECT 'vegan' AS diet, {_strip('sku')} AS sku, {_strip('description')} AS description, min(_rn) AS o FROM m
  WHERE contains(lower(coalesce(dietary_tags, '')), 'vegan') OR contains(lower(coalesce(allergen_tags, '')), 'vegan')
  GROUP BY 2, 3
  UNION ALL
  SELECT 'healthy', {_strip('sku')}, {_strip('description')}, min(_rn) FROM m
  WHERE regexp_matches(lower(coalesce(dietary_tags, '') || ' ' || coalesce(allergen_tags, '')),
                       'healthy|baked|reduced|low|unsalted|natural')
  GROUP BY 2, 3),
names AS (
  SELECT 'vegan' AS diet, '' AS sku, {_strip('description')} AS description, _rn AS o FROM m
  WHERE description IS NOT NULL AND NOT regexp_matches(lower(description),
        'ikan bilis|anchov|fish|shrimp|prawn|chicken|beef|pork|milk|butter|cheese|egg|honey')
  UNION ALL
  SELECT 'healthy', '', {_strip('description')}, _rn FROM m
  WHERE description IS NOT NULL AND regexp_matches(lower(description), 'baked|roasted|unsalted|natural|reduced')),
rows AS (SELECT *, 100 AS score FROM tags
         UNION ALL SELECT *, 75 FROM names WHERE diet NOT IN (SELECT diet FROM tags))
SELECT diet, rank, sku, description, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY diet ORDER BY o) AS INTEGER) AS rank FROM rows) WHERE rank <= 10
"""


NORMALIZE_SPEND_SQL = f"""
SELECT spend_id, _date AS date, _imputed AS date_imputed, session_primary_channel_group AS channel,
       coalesce(marketing_spend, 0.0) AS spend, coalesce(attributed_sales, 0.0) AS revenue_attributed
FROM {_dates('ad_spend', 'event_date')}
"""


def _grams(col: str) -> str:
    num = "([0-9]+(?:[.,][0-9]+)?)"
    kilo = f"regexp_extract({col}, '(?i){num}{_WS}*(?:kg|kilogram|kilo|公斤|千克|กก|キロ|킬로)', 1)"
    gram = f"regexp_extract({col}, '(?i){num}{_WS}*(?:g|gram|克|公克|グラム|그램|กรัม)', 1)"
    return (f"CAST(CASE WHEN coalesce({kilo}, '') <> '' THEN round_even(CAST(replace({kilo}, ',', '.') AS DOUBLE) * 1000, 0)"
            f" WHEN coalesce({gram}, '') <> '' THEN round_even(CAST(replace({gram}, ',', '.') AS DOUBLE), 0) END AS BIGINT)")


def _norm_name(col: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({col})), '[^a-z0-9]+', ' ', 'g'))"


CATALOGUE_FEATURES_SQL = f"""
SELECT sku, description AS name, {_norm_name('description')} AS name_norm, list_price_sgd AS price,
       {_grams('description')} AS grams, category, flavour
FROM sku_master
"""

CLEAN_TABLE_SQL = f"""
SELECT line_id, {_clean('receipt_no')} AS receipt_no, {_clean('store_code')} AS store_code,
       {_clean('posting_date')} AS posting_date, {_clean('item_code')} AS item_code,
       {_clean('description')} AS description, {_clean('quantity_clean')} AS quantity_clean,
       {_clean('unit_price')} AS unit_price, {_clean('line_amount')} AS line_amount,
       {_clean('total_amount_excl_vat')} AS total_amount_excl_vat,
       {_clean('line_discount_percent')} AS line_discount_percent, {_clean('sales_channel')} AS sales_channel,
       {_clean('returns_refunds')} AS returns_refunds, {_clean('campaign')} AS campaign, loaded_at
FROM pos_lines
"""

EXTRACT_FACETS_SQL = f"""
WITH r AS (SELECT request_id, text, string_split({_norm_name('text')}, ' ') AS words FROM {_REQUESTS})
SELECT request_id,
       list_filter(['almond', 'cashew', 'hazelnut', 'macadamia', 'peanut', 'pistachio', 'walnut'],
                   lambda f: list_contains(words, f) OR list_contains(words, f || 's')) AS families,
       list_filter(['baked', 'honey', 'natural', 'roasted', 'salted', 'spicy', 'unsalted'],
                   lambda s: list_contains(words, s)) AS styles,
       {_grams('text')} AS grams,
       list_contains(words, 'price') OR (list_contains(words, 'how') AND list_contains(words, 'much'))
         AS price_intent,
       list_contains(words, 'sku') OR list_contains(words, 'skus') AS wants_sku
FROM r
"""

_W = "[\\pL\\pM\\pN_]"


def _word(pattern: str) -> str:
    return f"'(^|[^\\pL\\pM\\pN_])({pattern})({_W[:-1]}]*)?([^\\pL\\pM\\pN_]|$)'"


def _whole(pattern: str) -> str:
    return f"'(^|[^\\pL\\pM\\pN_])({pattern})([^\\pL\\pM\\pN_]|$)'"


TAG_SENTIMENT_SQL = f"""
SELECT request_id, CASE
  WHEN regexp_matches(lower(text), {_whole('angry|furious|outrageous|unacceptable|complain|terrible|awful|worst|'
                                            'refund now|immediately')}) THEN 'angry'
  WHEN regexp_matches(lower(text), {_whole("where.*order|can.?t find|confus|lost|don.?t know")}) THEN 'confused'
  ELSE 'neutral' END AS sentiment
FROM {_REQUESTS}
"""

SANITIZE_TEXT_SQL = f"""
SELECT message_id, {_strip("regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
                           "regexp_replace(regexp_replace(text, '(?i)nut[ \\x{A0}-]*(meadow|medow)', 'the store', 'g'),"
                           " '[\\x{2028}\\x{2029}]', chr(10), 'g'),"
                           " '[\\x{1}-\\x{8}\\x{B}\\x{C}\\x{E}-\\x{1F}]', ' ', 'g'),"
                           " '[\\x{200B}-\\x{200F}\\x{202A}-\\x{202E}\\x{2066}-\\x{2069}\\x{FEFF}]', '', 'g'),"
                           " '<[^>]*>', '', 'g'), '\\*\\*|__|`', '', 'g'), '[ \\t]+', ' ', 'g')")} AS clean_text
FROM (SELECT DISTINCT ON (message_id) * FROM chat_messages)
"""

ORDER_STATUS_SQL = f"""
WITH a AS (SELECT request_id, regexp_extract(text, '(?i)(?:^|[\\s#:])([a-z]{{2,4}}-?[0-9]{{5,}}|[0-9]{{7,}})', 1) AS order_id
           FROM {_REQUESTS}),
asked AS (SELECT *, regexp_replace(order_id, '[^0-9]', '', 'g') AS k FROM a WHERE order_id <> ''),
ship AS (SELECT * FROM (
           SELECT *, regexp_replace(order_no, '[^0-9]', '', 'g') AS k,
                  row_number() OVER (PARTITION BY regexp_replace(order_no, '[^0-9]', '', 'g')
                                     ORDER BY updated_at DESC, status) AS _r
           FROM shipments) WHERE _r = 1),
web AS (SELECT regexp_replace(order_no, '[^0-9]', '', 'g') AS k, min(order_no) AS order_no,
               min(CAST(_date AS DATE)) AS order_date
        FROM {_dates('web_orders', 'order_date')} GROUP BY 1)
SELECT asked.request_id, asked.order_id, (ship.k IS NOT NULL OR web.k IS NOT NULL) AS found,
       CASE WHEN ship.k IS NOT NULL THEN ship.order_no ELSE web.order_no END AS order_no,
       ship.status, ship.tracking_no, ship.courier, ship.ship_date, ship.eta,
       CASE WHEN ship.k IS NOT NULL THEN ship.order_date ELSE web.order_date END AS order_date
FROM asked LEFT JOIN ship ON ship.k = asked.k LEFT JOIN web ON web.k = asked.k
"""


def _intent(t: str) -> str:
    return (f"CASE WHEN regexp_matches({t}, {_whole('price|how much|cost')}) THEN 'PRICE' "
            f"WHEN regexp_matches({t}, {_whole('in stock|stock|available|availability')}) "
            f"OR regexp_matches({t}, {_whole('do you have|have you got')}) THEN 'STOCK' "
            f"WHEN regexp_matches({t}, {_whole('track|tracking|status|where.*order|order[[:space:]]*status')}) "
            f"THEN 'ORDER_STATUS' "
            f"WHEN regexp_matches({t}, {_whole('refund|return|replace')}) THEN 'REFUND_RETURN' "
            f"WHEN regexp_matches({t}, {_word('ship|shipping|deliver|delivery|eta|arriv')}) THEN 'SHIPPING_INFO' "
            f"WHEN len(list_filter(string_split_regex({t}, '{_WS}+'), lambda w: w <> '')) <= 6 THEN 'PRODUCT_SEARCH' "
            f"ELSE 'OTHER' END")


TAG_INTENT_SQL = f"""
SELECT request_id, {_intent('t')} AS intent FROM (SELECT request_id, lower({_strip('text')}) AS t FROM {_REQUESTS})
"""

_ANALYTICS = ["sale", "sales", "revenue", "net sales", "gross", "amount", "orders", "transactions", "sku", "inventory",
              "top", "bottom", "trend", "quarter", "q1", "q2", "q3", "q4", "half", "h1", "h2", "by ", "vs ", "compare",
              "year", "month", "purchases", "ecommerce", "column", "field", "schema", "describe"]
_COMPLEX = ["trend", "cohort", "retention", "attribution", "forecast", "segmentation", "seasonality", "correlation",
            "dashboard", " vs ", " by "]


def _any_contains(col: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({col}, '{w}')" for w in words) + ")"


def _triage(l: str) -> tuple[str, str, str]:
    g = _strip(f"regexp_replace({l}, '[^\\pL\\pM\\pN_\\s\\pZ]', '', 'g')")
    greeting = (f"({g} IN ('hi', 'hello', 'hey', 'hiya', 'yo', 'good morning', 'good afternoon', 'good evening', "
                f"'morning', 'afternoon', 'evening') OR starts_with({g}, 'hello'))")
    analytics = f"({_any_contains(l, _ANALYTICS)} OR regexp_matches({l}, {_whole('20[0-9]{{2}}')}))"
    complex_ = (f"({_any_contains(l, _COMPLEX)} OR regexp_matches({l}, 'from 20[0-9]{{2}} to 20[0-9]{{2}}') "
                f"OR regexp_matches({l}, {_whole('q[1-4]|h[12]')}) OR length({_strip(l)}) > 100)")
    return greeting, analytics, complex_


_G, _A, _C = _triage("l")

TAG_TRIAGE_SQL = f"""
SELECT request_id, {_G} AS greeting, {_A} AS analytics, {_C} AS complex
FROM (SELECT request_id, lower(text) AS l FROM {_REQUESTS})
"""

ENRICH_MESSAGES_SQL = f"""
WITH m AS (SELECT *, role = 'user' AND text IS NOT NULL AS is_req, lower(text) AS l, lower({_strip('text')}) AS t
           FROM (SELECT DISTINCT ON (message_id) * FROM chat_messages)),
lang AS ({TAG_LANGUAGE_SQL}),
clean AS ({SANITIZE_TEXT_SQL})
SELECT m.message_id, m.session_id, m.seq, m.role, lang.lang,
       CASE WHEN is_req THEN {_intent('t')} END AS intent,
       CASE WHEN is_req THEN CASE
         WHEN regexp_matches(l, {_whole('angry|furious|outrageous|unacceptable|complain|terrible|awful|worst|'
                                        'refund now|immediately')}) THEN 'angry'
         WHEN regexp_matches(l, {_whole("where.*order|can.?t find|confus|lost|don.?t know")}) THEN 'confused'
         ELSE 'neutral' END END AS sentiment,
       CASE WHEN is_req THEN {_G} END AS greeting, CASE WHEN is_req THEN {_A} END AS analytics,
       CASE WHEN is_req THEN {_C} END AS complex, clean.clean_text
FROM m JOIN lang USING (message_id) JOIN clean USING (message_id)
"""

MESSAGE_LABEL_REPORT_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_MESSAGES_SQL}) WHERE role = 'user' AND intent IS NOT NULL)
SELECT lang, intent, sentiment, count(*) AS requests, count(*) FILTER (WHERE greeting) AS greetings,
       count(*) / (SELECT count(*) FROM e) AS share
FROM e GROUP BY 1, 2, 3
"""

FACET_SEARCH_SQL = f"""
WITH a AS (SELECT * FROM ({EXTRACT_FACETS_SQL}) WHERE len(families) > 0 OR len(styles) > 0),
c AS (SELECT *, string_split(coalesce(name_norm, ''), ' ') AS words FROM (
        SELECT row_number() OVER () - 1 AS row_id, * FROM ({CATALOGUE_FEATURES_SQL}))),
cand AS (
  SELECT a.request_id, a.grams AS ask_grams, c.* FROM a JOIN c
    ON (len(a.families) = 0 OR len(list_filter(a.families, lambda f: list_contains(c.words, f)
                                                OR list_contains(c.words, f || 's'))) > 0)
   AND (len(a.styles) = 0 OR len(list_filter(a.styles, lambda s: list_contains(c.words, s))) > 0))
SELECT request_id, rank, sku, name, grams, price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY
    CASE WHEN ask_grams IS NOT NULL THEN coalesce(abs(grams - ask_grams), 10000) END NULLS LAST,
    grams NULLS LAST, CASE WHEN ask_grams IS NULL THEN name_norm END NULLS LAST,
    sku NULLS LAST, name NULLS LAST, row_id) AS INTEGER) AS rank FROM cand)
WHERE rank <= 8
"""

_PRODUCT_CODES = f"""
SELECT upper(trim(sku)) AS code, {_norm_name('description')} AS name FROM sku_master WHERE sku IS NOT NULL
"""


def _product(sku: str) -> str:
    """The master code of a written code or name."""
    return (f"coalesce((SELECT min(code) FROM codes WHERE code = upper(trim({sku}))), "
            f"(SELECT min(code) FROM codes WHERE name = {_norm_name(sku)} AND name != ''))")


PRODUCT_MARGIN_REPORT_SQL = f"""
WITH codes AS ({_PRODUCT_CODES}), fact AS MATERIALIZED ({PURCHASES_FACT_SQL}),
map AS (SELECT sku, {_product('sku')} AS product FROM (SELECT DISTINCT sku FROM fact)),
costs AS (SELECT upper(trim(sku)) AS product, avg({_num('unit_cost')}) AS unit_cost FROM sku_master WHERE {_num('unit_cost')} > 0 GROUP BY 1),
sold AS (SELECT product, source, CAST(sum(quantity) AS BIGINT) AS units, {_money('item_revenue')} AS item_revenue, {_money('net_sales')} AS net_sales
         FROM fact JOIN map USING (sku) GROUP BY ALL)
SELECT *, item_revenue - unit_cost * units AS margin FROM sold LEFT JOIN costs USING (product)
"""

RESTOCK_PLAN_SQL = f"""
WITH codes AS ({_PRODUCT_CODES}), fact AS MATERIALIZED ({PURCHASES_FACT_SQL}),
map AS (SELECT sku, {_product('sku')} AS product FROM (SELECT DISTINCT sku FROM fact)),
sold AS (SELECT product, sum(quantity) AS units FROM fact JOIN map USING (sku)
         WHERE NOT date_imputed AND date >= '2024-10-03' AND date < '2025-01-01' GROUP BY ALL),
stock AS (SELECT upper(trim(sku)) AS product, min(coalesce(stock_on_hand, 0)) AS stock_on_hand, max(coalesce(lead_time_days, 14)) AS lead_time_days
          FROM sku_master WHERE sku IS NOT NULL GROUP BY 1)
SELECT product, stock_on_hand, lead_time_days, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN stock_on_hand / (units / 90) END AS days_left,
       CAST(greatest(0, ceil(CAST(coalesce(units, 0) * lead_time_days - 90 * stock_on_hand AS DOUBLE) / 90)) AS BIGINT) AS order_quantity
FROM stock LEFT JOIN sold USING (product)
"""

CAMPAIGN_RESULTS_SQL = f"""
WITH spend AS (SELECT upper(trim(campaign_id)) AS campaign, sum(marketing_spend) AS a, sum(attributed_sales) AS c FROM ad_spend GROUP BY 1),
events AS (SELECT upper(trim(campaign_id)) AS campaign, sum(marketing_spend_sgd) AS e, sum(attributed_sales_sgd) AS c FROM campaign_events GROUP BY 1),
sales AS (SELECT upper(trim(campaign)) AS campaign, sum(net_sales) AS r FROM ({PURCHASES_FACT_SQL}) GROUP BY 1),
every AS (SELECT campaign, coalesce(a, 0) AS ad_spend, coalesce(e, 0) AS event_spend, coalesce(spend.c, 0) + coalesce(events.c, 0) AS claimed_sales,
                 coalesce(r, 0) AS recorded_sales
          FROM spend FULL JOIN events USING (campaign) FULL JOIN sales USING (campaign) WHERE campaign != '')
SELECT *, CASE WHEN ad_spend + event_spend > 0 THEN recorded_sales / (ad_spend + event_spend) END AS roas FROM every
"""

BOUGHT_TOGETHER_SQL = f"""
WITH codes AS ({_PRODUCT_CODES}),
lines AS (SELECT 'till' AS source, receipt_no AS basket, item_code AS sku FROM pos_lines WHERE {_int('quantity_clean')} > 0
          UNION SELECT 'online', order_no, item_name FROM web_orders WHERE {_int('quantity')} > 0),
map AS (SELECT sku, {_product('sku')} AS product FROM (SELECT DISTINCT sku FROM lines)),
held AS MATERIALIZED (SELECT DISTINCT source, basket, product FROM lines JOIN map USING (sku) WHERE product IS NOT NULL AND basket IS NOT NULL),
each AS (SELECT product, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets FROM held a JOIN held b USING (source, basket)
          WHERE a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
       baskets * (SELECT count(*) FROM (SELECT DISTINCT source, basket FROM held)) / (a.n * b.n) AS lift
FROM pairs JOIN each a ON a.product = product_a JOIN each b ON b.product = product_b
"""

VALIDATED_SALES_LOAD_SQL = f"""
WITH lines AS (
  SELECT DISTINCT 'till' AS source, line_id, _imputed AS d, item_code AS sku, {_num('quantity_clean', 'NULL')} IS NULL AS q,
         {_num('unit_price', 'NULL')} IS NULL AS p FROM {_dates('pos_lines', 'posting_date')}
  UNION SELECT 'online', line_id, _imputed, item_name, {_num('quantity', 'NULL')} IS NULL, {_num('unit_price', 'NULL')} IS NULL
  FROM {_dates('web_orders', 'order_date')}),
told AS (SELECT source, line_id, list_filter([CASE WHEN d THEN 'date' END, CASE WHEN {_strip("coalesce(sku, '')")} = '' THEN 'product' END,
                                              CASE WHEN q THEN 'quantity' END, CASE WHEN p THEN 'price' END], lambda x: x IS NOT NULL) AS problems FROM lines)
SELECT source, line_id, len(problems) = 0 AS accepted, problems FROM told
"""

BY_NAME = {
    "coerce_numbers": COERCE_NUMBERS_SQL,
    "coerce_dates": COERCE_DATES_SQL,
    "normalize_till_sales": TILL_SALES_SQL,
    "normalize_online_sales": ONLINE_SALES_SQL,
    "union_sales": UNION_SALES_SQL,
    "cost_dimension": COST_DIMENSION_SQL,
    "inventory_snapshot": INVENTORY_SNAPSHOT_SQL,
    "enrich_margin": ENRICH_MARGIN_SQL,
    "resolve_descriptions": RESOLVE_DESCRIPTIONS_SQL,
    "build_purchases_fact": PURCHASES_FACT_SQL,
    "sales_kpis": SALES_KPIS_SQL,
    "platform_performance": PLATFORM_PERFORMANCE_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "rank_products": RANK_PRODUCTS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "daily_roas": DAILY_ROAS_SQL,
    "roas_summary": ROAS_SUMMARY_SQL,
    "campaign_roi_report": ROAS_SUMMARY_SQL,
    "monthly_demand": MONTHLY_DEMAND_SQL,
    "revenue_by_label": REVENUE_BY_LABEL_SQL,
    "product_revenue_stats": PRODUCT_REVENUE_STATS_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "event_summary": EVENT_SUMMARY_SQL,
    "family_price_range": FAMILY_PRICE_RANGE_SQL,
    "latest_price": LATEST_PRICE_SQL,
    "faq_snippet": FAQ_SNIPPET_SQL,
    "product_ingredients": PRODUCT_INGREDIENTS_SQL,
    "sales_corpus": SALES_CORPUS_SQL,
    "canonical_products": CANONICAL_PRODUCTS_SQL,
    "build_sales_corpus": CANONICAL_PRODUCTS_SQL,
    "period_revenue": PERIOD_REVENUE_SQL,
    "revenue_trend": REVENUE_TREND_SQL,
    "relative_revenue": RELATIVE_REVENUE_SQL,
    "slice_sales": SLICE_SALES_SQL,
    "slice_metrics": SLICE_METRICS_SQL,
    "product_index": PRODUCT_INDEX_SQL,
    "keyword_retrieve": KEYWORD_RETRIEVE_SQL,
    "search_columns": SEARCH_COLUMNS_SQL,
    "session_history": SESSION_HISTORY_SQL,
    "tag_language": TAG_LANGUAGE_SQL,
    "diet_filter": DIET_FILTER_SQL,
    "normalize_spend": NORMALIZE_SPEND_SQL,
    "catalogue_features": CATALOGUE_FEATURES_SQL,
    "clean_table": CLEAN_TABLE_SQL,
    "extract_facets": EXTRACT_FACETS_SQL,
    "tag_sentiment": TAG_SENTIMENT_SQL,
    "sanitize_text": SANITIZE_TEXT_SQL,
    "order_status": ORDER_STATUS_SQL,
    "tag_intent": TAG_INTENT_SQL,
    "tag_triage": TAG_TRIAGE_SQL,
    "enrich_messages": ENRICH_MESSAGES_SQL,
    "message_label_report": MESSAGE_LABEL_REPORT_SQL,
    "facet_search": FACET_SEARCH_SQL,
    "validated_sales_load": VALIDATED_SALES_LOAD_SQL,
}
