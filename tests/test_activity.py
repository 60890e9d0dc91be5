"""Customer activity: counts of any range of days, and lapses reported while the log streams in."""

import datetime as dt
import random

from pyspark.sql import functions as F

from buyagain.operators import activity
from buyagain.schema import ORDER_LINE_SCHEMA
from buyagain.streaming import jobs as S
from test_streaming import land

START = dt.date(2013, 1, 1)


def order_lines(spark, purchases):
    """Order lines with nothing but (batch day, customer, purchase day), as days after the start."""
    rows = [(START + dt.timedelta(b), c, None if d is None else START + dt.timedelta(d)) for b, c, d in purchases]
    short = spark.createDataFrame(rows, "batch_date date, customer_id bigint, day date")
    known = {"batch_date": F.col("batch_date"), "customer_id": F.col("customer_id"), "order_pay_time": F.col("day").cast("timestamp_ntz")}
    return short.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDER_LINE_SCHEMA))


def test_distinct_customers_of_any_range(spark):
    draw = random.Random(8)
    bought = [(0, draw.randrange(40) or None, draw.randrange(60)) for _ in range(400)] + [(0, 1, None)]
    pairs = activity.day_pairs(activity.purchase_days(order_lines(spark, bought))).cache()
    for a, b in [(0, 59), (5, 5), (10, 30), (59, 70), (80, 90)]:
        want = len({c for _, c, d in bought if c is not None and d is not None and a <= d <= b})
        day = lambda n: F.lit(START + dt.timedelta(n))
        assert activity.distinct_customers(pairs, day(a), day(b)).first()[0] == want


def test_no_purchases_have_no_days(spark):
    pairs = activity.day_pairs(activity.purchase_days(order_lines(spark, [])))
    assert activity.customer_base(pairs).count() == 0
    assert activity.goods_rebuy_rates(order_lines(spark, [])).count() == 0


def test_lapses_are_reported_in_time_and_corrected(spark, tmp_path):
    log = order_lines(spark, [(0, 1, 0), (0, 2, 0), (0, 3, None), (100, 2, 100), (181, 4, 180), (200, 1, 100), (300, 5, 290), (300, 1, 290)])
    days = sorted(r[0] for r in log.select("batch_date").distinct().collect())
    run = lambda: {
        (r["customer_id"], (r["last_pay_date"] - START).days, (r["lapse_date"] - START).days, r["return_date"] and (r["return_date"] - START).days)
        for r in S.stream_lapsed_customers(S.line_stream(spark, pattern, 1), str(tmp_path / "table"), str(tmp_path / "checkpoint")).collect()
    }
    pattern = land(log, str(tmp_path / "landing"), days[:2])
    assert run() == set()
    land(log, str(tmp_path / "landing"), days[2:3])
    assert run() == {(1, 0, 180, None)}  # the day has come, without a line of this customer
    land(log, str(tmp_path / "landing"), days[3:4])
    assert run() == set()  # a late line of day 100 withdraws it
    land(log, str(tmp_path / "landing"), days[4:])
    assert run() == {(1, 100, 280, 290), (2, 100, 280, None)}
    assert run() == {(1, 100, 280, 290), (2, 100, 280, None)}
