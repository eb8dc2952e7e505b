"""Row-set comparison of a Spark result with a DuckDB result, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["pos_lines", "web_orders", "sku_master", "shoppers", "ad_spend", "campaign_events", "shipments",
          "faq_entries", "chat_messages"]


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in got]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel_tol: float = 1e-6) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=1e-3), (ra, rb)
            else:
                assert va == vb, (ra, rb)
