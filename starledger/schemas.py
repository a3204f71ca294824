"""Fixed schemas of the raw feeds and of the warehouse tables.

Raw feeds are read against these schemas rather than inferred, so a missing
or mistyped column fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
REPORT_MONEY = T.DecimalType(38, 2)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SALES_TARGETS = T.StructType(
    [
        T.StructField("month_label", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("target", MONEY),
    ]
)

LOAD_TRACKER = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("last_load_date", T.TimestampNTZType()),
    ]
)

CUSTOMER_KEYS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

PRODUCT_KEYS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Warehouse tables (all star tables also carry a batch_id partition column).
DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("profit", MONEY),
    ]
)

FACT_SALES_TARGETS = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("target", MONEY),
    ]
)

# Raw CSV header names of the delivered files, mapped to our column names.
CSV_HEADER_NAMES = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "CustomerName": "customer_name",
    "State": "state",
    "City": "city",
    "Amount": "amount",
    "Profit": "profit",
    "Quantity": "quantity",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Month of Order Date": "month_label",
    "Target": "target",
}

# Declared text lengths of dimension columns (code points).
DECLARED_LENGTHS = (
    ("dim_customers", "customer_name", 255),
    ("dim_customers", "state", 100),
    ("dim_customers", "city", 100),
    ("dim_products", "category", 100),
    ("dim_products", "sub_category", 100),
)
