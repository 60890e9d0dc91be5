"""Laws that hold for any order log: checked on generated logs (made up for the test) with Hypothesis."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from buyagain.operators.cleaning import dedup_first, fill_in_order
from buyagain.operators.labels import TRAIN_CUTOFF
from buyagain.plans import tables as tb
from buyagain.schema import ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, ORDER_LINE_SCHEMA

START = dt.datetime(2013, 1, 1)

line = st.fixed_dictionaries(
    {
        "order_id": st.integers(1, 12),
        "customer_id": st.one_of(st.none(), st.integers(1, 4)),
        "minutes": st.integers(0, 400 * 24 * 60),
        "gender": st.one_of(st.none(), st.integers(0, 2)),
        "city": st.one_of(st.none(), st.sampled_from(["a", "b", "Ç "])),
        "price": st.one_of(st.none(), st.floats(1, 100)),
    }
)


def build(spark, lines):
    rows = []
    for seq, ln in enumerate(lines, start=1):
        pay = START + dt.timedelta(minutes=ln["minutes"])
        rec = {f.name: None for f in ORDER_LINE_SCHEMA.fields}
        rec.update(
            line_seq=seq, order_id=ln["order_id"], order_detail_id=seq, customer_id=ln["customer_id"], goods_id=1,
            order_pay_time=pay, order_total_num=1, customer_gender=ln["gender"], customer_city=ln["city"],
            goods_price=ln["price"], goods_status=1, batch_date=pay.date(),
        )
        rows.append(tuple(rec[f.name] for f in ORDER_LINE_SCHEMA.fields))
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(st.lists(line, min_size=1, max_size=30), st.integers(1, 6))
def test_fill_ignores_partitioning_and_block_size(spark, lines, parts):
    orders = dedup_first(build(spark, lines))
    reference = orders.coalesce(1)
    w = Window.orderBy("line_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wb = Window.orderBy(F.col("line_seq").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = reference.select(
        "order_id",
        *[F.last(c, True).over(w).alias(c) for c in ATTRIBUTE_COLUMNS if c not in BACKFILL_COLUMNS],
        *[F.coalesce(F.last(c, True).over(w), F.last(c, True).over(wb)).alias(c) for c in BACKFILL_COLUMNS],
    )
    got = fill_in_order(orders.repartition(parts), ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, block_rows=1 + parts % 4)
    cols = want.columns
    assert sorted_rows(got.select(*cols)) == sorted_rows(want)
    twice = fill_in_order(got, ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, block_rows=3)
    assert sorted_rows(twice.select(*cols)) == sorted_rows(got.select(*cols))


@settings(**SETTINGS)
@given(st.lists(line, min_size=1, max_size=30))
def test_dedup_is_idempotent(spark, lines):
    once = dedup_first(build(spark, lines))
    assert sorted_rows(dedup_first(once.repartition(3))) == sorted_rows(once)
    assert once.select("order_id").distinct().count() == once.count()


@settings(**SETTINGS)
@given(st.lists(line, min_size=1, max_size=30), st.lists(line, min_size=1, max_size=5))
def test_orders_after_the_label_window_change_nothing(spark, lines, late):
    base = build(spark, lines)
    late_rows = build(spark, late).withColumns(
        {
            "line_seq": F.col("line_seq") + 1000,
            "order_id": F.col("order_id") + 1000,
            "order_pay_time": F.lit(dt.datetime(2013, 12, 28, 0, 0, 0)).cast("timestamp_ntz"),
            "customer_gender": F.lit(None).cast("int"),
        }
    )
    before = tb.training_table(tb.prepare_orders(base), TRAIN_CUTOFF, 180)
    after = tb.training_table(tb.prepare_orders(base.unionByName(late_rows)), TRAIN_CUTOFF, 180)
    assert sorted_rows(after) == sorted_rows(before)
