"""Declared schemas of the inputs and outputs.

Order records are nested: an order carries its item lines as an array of
structs. Every field is nullable because the sources are dirty.
"""

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("qty", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

# One order record as found in a daily order file.
ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# An order record with the file it came from and its 0-based position there.
ORDER_RECORD = T.StructType(
    ORDER.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_pos", T.LongType()),
    ]
)

CUSTOMER_RECORD = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_active", T.StringType()),
    ]
)

REFUND_RECORD = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SUMMARY_COLUMNS = [
    "date",
    "city",
    "channel",
    "orders_count",
    "unique_customers",
    "items_sold",
    "gross_revenue_eur",
    "refunds_eur",
    "net_revenue_eur",
]

ORDERS_CLEAN_COLUMNS = [
    "order_id",
    "customer_id",
    "city",
    "channel",
    "order_date",
    "items_sold",
    "gross_revenue_eur",
]

REJECT_COLUMNS = [
    "channel",
    "created_at",
    "customer_id",
    "order_id",
    "payment_status",
    "item_qty",
    "item_sku",
    "item_unit_price",
]
