"""Declared schemas of the retailer's raw exports and a reader for a folder of them.

Reading with a declared schema avoids inference, keeps the column types stable
across loads and lets a changed export fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split(" ")
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "pos_lines": _schema(
        "line_id bigint, receipt_no string, store_code string, posting_date string, item_code string,"
        " description string, quantity_clean string, unit_price string, line_amount string,"
        " total_amount_excl_vat string, line_discount_percent string, sales_channel string,"
        " returns_refunds string, campaign string, loaded_at timestamp_ntz"),
    "web_orders": _schema(
        "line_id bigint, order_no string, order_date string, item_name string, quantity string,"
        " unit_price string, platform string, customer_id string, payment_type string,"
        " returns_refunds string, campaign string, ingested_at timestamp_ntz"),
    "sku_master": _schema(
        "sku string, description string, category string, flavour string, pack_size_g bigint,"
        " pack_type string, list_price_sgd double, unit_cost string, stock_on_hand bigint,"
        " lead_time_days bigint, dietary_tags string, allergen_tags string, ingredients string,"
        " is_halal boolean, status string"),
    "shoppers": _schema(
        "customer_id string, customer_name string, global_dimension string, location string,"
        " age_group string, gender string, purchase_purpose string, segment string, ltv double"),
    "ad_spend": _schema(
        "spend_id bigint, event_date string, session_primary_channel_group string, campaign_id string,"
        " marketing_spend double, attributed_sales double"),
    "campaign_events": _schema(
        "event_id string, campaign_id string, event_name string, event_type string, start_date date,"
        " end_date date, marketing_spend_sgd double, attributed_sales_sgd double, attendance bigint"),
    "shipments": _schema(
        "order_no string, status string, tracking_no string, courier string, ship_date date, eta date,"
        " order_date date, updated_at timestamp_ntz"),
    "faq_entries": _schema("faq_id string, question string, answer string, faq_tags string"),
    "chat_messages": _schema(
        "message_id bigint, session_id string, seq bigint, role string, text string,"
        " sent_at timestamp_ntz, received_at timestamp_ntz"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Text parsing is CPU-bound; a small export stored as one row group would
    otherwise be parsed by a single task.  A large input already arrives in
    many scan splits and is returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, file_order: bool = False) -> DataFrame:
    """Read one export by name from ``data_dir``.

    With ``file_order`` the frame gains ``file_order``, a sortable
    (file path, row index) struct, so that "first row in file order" rules
    stay exact however the scan is split across tasks.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if file_order:
        df = df.withColumn(
            "file_order",
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    return df
