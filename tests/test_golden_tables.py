"""Feature tables on the golden order log, values worked out by hand."""

import datetime as dt

import pytest

from buyagain.operators import cadence as cad
from buyagain.operators.labels import SCORE_CUTOFF, TRAIN_CUTOFF
from buyagain.plans import tables as tb
from golden import golden_log


@pytest.fixture(scope="module")
def orders(spark):
    return tb.prepare_orders(golden_log(spark)).cache()


def by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_clean_orders_fill_and_dedup(orders):
    rows = {r["order_id"]: r for r in orders.collect()}
    assert sorted(rows) == [100, 101, 102, 103, 104, 105, 106, 108, 109]
    assert rows[101]["goods_price"] == 10.0
    assert rows[101]["order_detail_amount"] == 20.0
    assert rows[100]["customer_gender"] is None and rows[100]["customer_province"] == "P1"
    assert rows[104]["customer_gender"] == 2 and rows[104]["member_status"] == 2
    assert rows[108]["customer_province"] == "P3"
    assert rows[104]["goods_time"] == pytest.approx(-0.25)
    assert rows[100]["is_customer_rate"] == 0 and rows[100]["goods_time"] is None


def test_whole_log_cadence(orders):
    got = by_customer(orders.select("customer_id", "order_count", "gap_days_sum", "gap_days_per_order",
                                    "min_time_point").distinct())
    assert {c: (g["order_count"], g["gap_days_sum"], g["gap_days_per_order"]) for c, g in got.items()} == {
        1: (3, 174, 58.0), 2: (2, 0, 0.0), 3: (1, 0, 0.0), 4: (1, 0, 0.0), 5: (2, 333, 166.5)
    }
    assert got[1]["min_time_point"] == dt.date(2013, 7, 9)
    assert got[3]["min_time_point"] == dt.date(2014, 6, 29)


def test_purchase_gaps_equal_closed_form(orders):
    seq = cad.purchase_sequence(orders)
    gaps = {(r["customer_id"], r["purchase_no"]): r["gap_days"] for r in seq.collect()}
    assert gaps[(1, 1)] == 1 and gaps[(1, 2)] == 173 and gaps[(1, 3)] == 0
    assert gaps[(2, 1)] == 0 and (2, 2) not in gaps
    assert gaps[(5, 1)] == 333 and gaps[(5, 2)] == 0


def test_training_table(orders):
    got = by_customer(tb.training_table(orders, TRAIN_CUTOFF, 180))
    assert sorted(got) == [1, 2, 4, 5]
    c1, c2, c4, c5 = got[1], got[2], got[4], got[5]
    assert (c1["order_count"], c1["gap_days_sum"], c1["gap_days_per_order"]) == (2, 1, 0.5)
    assert (c1["goods_price_max"], c1["goods_price_min"], c1["goods_price_mean"]) == (30, 10, 20)
    assert (c1["recency_days"], c2["recency_days"], c4["recency_days"], c5["recency_days"]) == (172, 122, 1, 150)
    assert (c4["order_total_discount_max"], c4["order_total_discount_sum"], c4["order_total_discount_mean"]) == (
        None, 0.0, None)
    assert (c1["count_is_customer_rate_0"], c1["count_is_customer_rate_1"]) == (1, 1)
    assert (c2["count_goods_has_discount_0"], c2["count_goods_has_discount_1"]) == (0, 2)
    assert c1["goods_time_sum"] == pytest.approx(11.5) and c2["goods_time_sum"] == pytest.approx(1.75)
    assert c4["goods_time_sum"] == 0.0
    assert (c1["order_total_num_sum"], c2["order_total_num_sum"]) == (3, 4)
    assert (c4["count_goods_status_1"], c4["count_goods_status_2"]) == (0, 0)
    flags = {c: (g["customer_gender_0"], g["customer_gender_1"], g["customer_gender_2"]) for c, g in got.items()}
    assert flags == {1: (0, 1, 0), 2: (0, 0, 1), 4: (0, 0, 0), 5: (0, 1, 0)}
    assert {c: g["label"] for c, g in got.items()} == {1: 1, 2: 0, 4: 0, 5: 0}


def test_training_table_compat(orders):
    got = by_customer(tb.training_table_compat(orders, TRAIN_CUTOFF))
    assert (got[1]["gap_days_sum"], got[1]["gap_days_per_order"]) == (174, 58.0)
    assert got[5]["gap_days_sum"] == 333 and got[5]["label"] == 1
    assert {c: g["recency_days"] for c, g in got.items()} == {1: 173, 2: 123, 4: 2, 5: 151}
    assert (got[4]["count_goods_status_1"], got[4]["count_goods_status_2"]) == (None, None)
    codes = {c: [g[f"customer_gender_{k}"] for k in range(4)].index(1) for c, g in got.items()}
    assert codes == {1: 0, 2: 1, 4: 2, 5: 0}


def test_scoring_table(orders):
    got = by_customer(tb.scoring_table(orders, SCORE_CUTOFF))
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert {c: g["recency_days"] for c, g in got.items()} == {1: 184, 2: 306, 3: 1, 4: 185, 5: 2}
    assert (got[1]["gap_days_sum"], got[5]["gap_days_per_order"]) == (174, 166.5)
    assert (got[5]["goods_price_min"], got[5]["goods_price_mean"]) == (12, 16)
    flags = {c: (g["customer_gender_0"], g["customer_gender_1"], g["customer_gender_2"]) for c, g in got.items()}
    assert flags == {1: (0, 0, 1), 2: (0, 0, 1), 3: (0, 0, 0), 4: (0, 0, 0), 5: (0, 1, 0)}


def test_scoring_table_compat_codes(orders):
    got = by_customer(tb.scoring_table_compat(orders, SCORE_CUTOFF))
    codes = {c: [g[f"customer_gender_{k}"] for k in range(4)].index(1) for c, g in got.items()}
    assert codes == {1: 2, 2: 2, 3: 0, 4: 3, 5: 1}


def test_label_window_is_180_days(orders):
    late = orders.where("customer_id = 5")
    assert tb.training_table(late, TRAIN_CUTOFF, 180).first()["label"] == 0
    assert tb.training_table_compat(late, TRAIN_CUTOFF).first()["label"] == 1


def test_fill_does_not_depend_on_partitioning(spark):
    log = golden_log(spark)
    one = tb.prepare_orders(log.coalesce(1)).orderBy("order_id").collect()
    many = tb.prepare_orders(log.repartition(7)).orderBy("order_id").collect()
    small_blocks = tb.clean_orders(log.repartition(3))
    assert one == many
    assert sorted(small_blocks.columns) == sorted(set(small_blocks.columns))


def test_fill_with_tiny_blocks_matches_one_block(spark):
    from buyagain.operators.cleaning import dedup_first, fill_in_order
    from buyagain.schema import ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS

    orders = dedup_first(golden_log(spark))
    big = fill_in_order(orders, ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, block_rows=1 << 20)
    tiny = fill_in_order(orders.repartition(5), ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, block_rows=2)
    assert big.orderBy("order_id").collect() == tiny.orderBy("order_id").collect()
    by_customer_fill = fill_in_order(orders, ATTRIBUTE_COLUMNS, (), partition_by=("customer_id",), block_rows=2)
    rows = {r["order_id"]: r for r in by_customer_fill.collect()}
    assert rows[104]["customer_gender"] is None
    assert rows[108]["customer_gender"] is None and rows[106]["customer_gender"] == 0
