"""Explicit schemas of every table the engine reads or writes.

Schemas are never inferred: every read passes one of these, so a file with
unexpected types fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
TOTAL = DecimalType(15, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RECEIPT_MESSAGES = _schema(
    ("ingest_seq", LongType()),
    ("source_partition", IntegerType()),
    ("msg_key", StringType()),
    ("broker_ts", TimestampType()),
    ("value", BinaryType()),
)

#: Records as the topic keeps them; offsets count per partition.
TOPIC_RECORDS = _schema(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

STAGING_RECEIPTS = _schema(
    ("receipt_id", StringType()),
    ("store_id", StringType()),
    ("datetime", TimestampNTZType()),
    ("sku_id", StringType()),
    ("brand", StringType()),
    ("price", MONEY),
    ("quantity", IntegerType()),
    ("discount", MONEY),
    ("promotion_id", StringType()),
    ("batch_id", LongType()),
    ("ingest_seq", LongType()),
    ("source_partition", IntegerType()),
    ("item_pos", IntegerType()),
)

SKU_COSTS = _schema(
    ("sku_id", StringType()),
    ("cost_price", MONEY),
    ("updated_at", TimestampNTZType()),
)

SKU_COMPENSATIONS = _schema(
    ("sku_id", StringType()),
    ("compensation_percent", PERCENT),
)

#: What suppliers delivered after facts were loaded.
SUPPLIER_PRICES = _schema(
    ("sku_id", StringType()),
    ("cost_price", MONEY),
    ("compensation_percent", PERCENT),
)

PROMOTIONS = _schema(
    ("promotion_id", StringType()),
    ("sku_id", StringType()),
    ("discount_value", MONEY),
    ("start_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
)

DIM_SKU = _schema(("sku_id", StringType()), ("brand", StringType()))

DIM_STORE = _schema(("store_id", StringType()))

DIM_DATE = _schema(
    ("date_id", DateType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("weekday", StringType()),
)

FACT_SALES = _schema(
    ("receipt_id", StringType()),
    ("store_id", StringType()),
    ("date_id", DateType()),
    ("sku_id", StringType()),
    ("brand", StringType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
    ("discount", MONEY),
    ("cost_price", MONEY),
    ("compensation_percent", PERCENT),
    ("revenue", MONEY),
    ("cost", MONEY),
    ("compensation", MONEY),
    ("profit", MONEY),
    ("profit_margin", PERCENT),
)

SALES_DASHBOARD = _schema(
    ("brand", StringType()),
    ("total_sales", TOTAL),
    ("total_discounts", TOTAL),
    ("total_cost", TOTAL),
    ("total_compensation", TOTAL),
    ("total_profit", TOTAL),
    ("profit_margin", PERCENT),
)

REJECTS = _schema(
    ("ingest_seq", LongType()),
    ("source_partition", IntegerType()),
    ("receipt_id", StringType()),
    ("verdict", StringType()),
    ("value", BinaryType()),
)

TABLES: dict[str, StructType] = {
    "receipt_messages": RECEIPT_MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "staging_receipts": STAGING_RECEIPTS,
    "sku_costs": SKU_COSTS,
    "sku_compensations": SKU_COMPENSATIONS,
    "supplier_prices": SUPPLIER_PRICES,
    "promotions": PROMOTIONS,
    "dim_sku": DIM_SKU,
    "dim_store": DIM_STORE,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
    "sales_dashboard_today": SALES_DASHBOARD,
    "rejected_receipts": REJECTS,
}

STAGING_COLUMNS = STAGING_RECEIPTS.fieldNames()
FACT_COLUMNS = FACT_SALES.fieldNames()
DASHBOARD_COLUMNS = SALES_DASHBOARD.fieldNames()

# Arrival order of staged lines: earlier micro-batch first, then topic offset,
# then partition and position of the item inside its receipt.
ARRIVAL_ORDER = ("batch_id", "ingest_seq", "source_partition", "item_pos")

# The fact table's logical key.
LINE_KEY = ("receipt_id", "sku_id")
