"""Small hand-written inputs whose expected results were worked out by hand.

The order log below is made up for the tests: eleven lines covering a
discarded second line, same-day and same-instant purchases, inherited
attributes, an unseen gender, a null customer and file order that differs
from time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from buyagain.schema import ORDER_LINE_SCHEMA

GOLDEN_CSV = """\
100,4,2013-06-30 23:59:59,1,,,,,,,,,,3,0,,,1,1
101,1,2013-01-10 09:00:00,2,1,20,1,2,P1,C1,1,1,10,1,0,2013-01-01 00:00:00,2013-01-02 12:00:00,1,1
101,1,2013-01-10 09:00:00,2,1,999,1,2,P1,C1,1,1,999,2,1,2013-01-01 00:00:00,2013-03-01 00:00:00,1,3
102,1,2013-01-10 18:00:00,1,3,30,0,1,P1,C1,2,1,30,2,1,2013-01-01 00:00:00,2013-01-11 00:00:00,2,2
103,1,2013-07-01 00:00:00,1,2,50,,2,P1,C1,2,1,50,1,0,2013-01-01 00:00:00,2013-01-02 00:00:00,1,1
104,2,2013-03-01 12:00:00,1,0,5,0,,,,,,5,1,1,2013-02-01 00:00:00,2013-01-31 18:00:00,6,6
105,2,2013-03-01 12:00:00,3,2,45,1,,,,,,15,1,1,2013-02-01 00:00:00,2013-02-03 00:00:00,1,1
106,3,2013-12-31 08:00:00,1,0,8,0,0,P2,C2,3,0,8,2,0,2013-12-01 00:00:00,2013-12-31 00:00:00,4,4
107,,2013-05-05 10:00:00,1,0,7,0,1,P3,C3,1,0,7,1,0,2013-05-01 00:00:00,2013-05-02 00:00:00,1,1
108,5,2013-12-30 10:00:00,1,0,12,0,,,,,,12,1,0,2013-12-01 00:00:00,2013-12-04 00:00:00,5,5
109,5,2013-02-01 10:00:00,2,4,40,1,1,P3,C3,1,0,20,2,1,2013-01-01 00:00:00,2013-01-05 00:00:00,1,1
"""
GOLDEN_COLUMNS = [
    "order_id", "customer_id", "order_pay_time", "order_total_num", "order_total_discount", "order_detail_amount",
    "is_customer_rate", "customer_gender", "customer_province", "customer_city", "member_status",
    "is_member_actived", "goods_price", "goods_status", "goods_has_discount", "goods_list_time",
    "goods_delist_time", "order_status", "order_detail_status",
]
INT_COLUMNS = {"order_id", "customer_id", "order_total_num", "is_customer_rate", "customer_gender", "member_status",
               "is_member_actived", "goods_status", "goods_has_discount", "order_status", "order_detail_status"}
FLOAT_COLUMNS = {"order_total_discount", "order_detail_amount", "goods_price"}
TIME_COLUMNS = {"order_pay_time", "goods_list_time", "goods_delist_time"}


def _value(name: str, text: str) -> object:
    if text == "":
        return None
    if name in INT_COLUMNS:
        return int(text)
    if name in FLOAT_COLUMNS:
        return float(text)
    if name in TIME_COLUMNS:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return text


def golden_rows() -> list[dict]:
    rows = []
    for seq, line in enumerate(GOLDEN_CSV.strip().splitlines(), start=1):
        rec = {n: _value(n, t) for n, t in zip(GOLDEN_COLUMNS, line.split(","))}
        pay = rec["order_pay_time"]
        rec.update(
            line_seq=seq,
            order_detail_id=seq,
            goods_id=1,
            order_detail_goods_num=1,
            batch_date=pay.date() if pay else dt.date(2014, 1, 1),
        )
        rows.append(rec)
    return rows


def golden_log(spark: SparkSession) -> DataFrame:
    """The eleven golden lines as an order-line table under the declared schema."""
    names = ORDER_LINE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in golden_rows()], ORDER_LINE_SCHEMA)


# Ten held-out scores made up for the metric tests: one tie across classes, one score on each threshold.
GOLDEN_SCORES = [(1, 0.9), (1, 0.6), (1, 0.5), (1, 0.45), (0, 0.6), (0, 0.47), (0, 0.3), (0, 0.2), (0, 0.1), (0, 0.05)]
