"""Declared schemas of the order log and its text export."""

from __future__ import annotations

from pyspark.sql import types as T

# The order-line log, one row per exported order line, in file position order.
ORDER_LINE_FIELDS = [
    ("line_seq", T.LongType()),
    ("order_id", T.LongType()),
    ("order_detail_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("goods_id", T.LongType()),
    ("order_pay_time", T.TimestampNTZType()),
    ("order_total_num", T.LongType()),
    ("order_total_discount", T.DoubleType()),
    ("order_detail_goods_num", T.LongType()),
    ("order_detail_amount", T.DoubleType()),
    ("is_customer_rate", T.IntegerType()),
    ("customer_gender", T.IntegerType()),
    ("customer_province", T.StringType()),
    ("customer_city", T.StringType()),
    ("member_status", T.IntegerType()),
    ("is_member_actived", T.IntegerType()),
    ("goods_price", T.DoubleType()),
    ("goods_status", T.IntegerType()),
    ("goods_has_discount", T.IntegerType()),
    ("goods_list_time", T.TimestampNTZType()),
    ("goods_delist_time", T.TimestampNTZType()),
    ("order_status", T.IntegerType()),
    ("order_detail_status", T.IntegerType()),
    ("batch_date", T.DateType()),
]
ORDER_LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_LINE_FIELDS])
ORDER_LINE_COLUMNS = [n for n, _ in ORDER_LINE_FIELDS]

# Floating columns whose NaN means "missing".
FLOAT_COLUMNS = ("order_total_discount", "order_detail_amount", "goods_price")

# Customer attributes copied from the customer record; missing values are filled in file order.
ATTRIBUTE_COLUMNS = (
    "customer_gender",
    "customer_province",
    "customer_city",
    "member_status",
    "is_member_actived",
)
# Attributes that are also filled backwards when still missing after the forward fill.
BACKFILL_COLUMNS = ("customer_province", "customer_city")

# The text export: file name and line number, then 19 log columns as written.
EXPORT_KEY = ("export_file", "line_no")
EXPORT_TYPED_FIELDS = [
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_pay_time", T.TimestampNTZType()),
    ("order_total_num", T.LongType()),
    ("order_total_discount", T.DoubleType()),
    ("order_detail_amount", T.DoubleType()),
    ("is_customer_rate", T.IntegerType()),
    ("customer_gender", T.IntegerType()),
    ("customer_province", T.StringType()),
    ("customer_city", T.StringType()),
    ("member_status", T.IntegerType()),
    ("is_member_actived", T.IntegerType()),
    ("goods_price", T.DoubleType()),
    ("goods_status", T.IntegerType()),
    ("goods_has_discount", T.IntegerType()),
    ("goods_list_time", T.TimestampNTZType()),
    ("goods_delist_time", T.TimestampNTZType()),
    ("order_status", T.IntegerType()),
    ("order_detail_status", T.IntegerType()),
]
EXPORT_TEXT_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + [T.StructField(n, T.StringType(), True) for n, _ in EXPORT_TYPED_FIELDS]
)
EXPORT_TYPED_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in EXPORT_TYPED_FIELDS]
)
