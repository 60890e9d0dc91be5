"""Streaming jobs: restart from the checkpoint, replays and micro-batch cuts never change the result."""

import os
import re
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from buyagain.operators.cleaning import dedup_first
from buyagain.operators.labels import SCORE_CUTOFF, TRAIN_CUTOFF
from buyagain.plans import tables as tb
from buyagain.schema import ORDER_LINE_SCHEMA
from buyagain.sources.tables import missing_as_null
from buyagain.streaming import jobs as S
from golden import golden_log


def land(df, folder, batches):
    """Write the given batch dates as one sub-folder each, modification times in batch order."""
    for rank, day in enumerate(batches):
        sub = os.path.join(folder, f"batch={day}")
        df.where(F.col("batch_date") == F.lit(day)).coalesce(1).write.mode("overwrite").parquet(sub)
        for name in os.listdir(sub):
            t = 946684800 + rank * 60
            os.utime(os.path.join(sub, name), (t, t))
    return f"{folder}/batch=*/*.parquet"


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-test-")


@pytest.fixture(scope="module")
def log(spark):
    return golden_log(spark).cache()


def batch_dates(log):
    return sorted(r[0] for r in log.select("batch_date").distinct().collect())


def rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_order_dedup_survives_restart(spark, log, run_dir):
    days = batch_dates(log)
    landing = os.path.join(run_dir, "landing")
    pattern = land(log, landing, days[:4])
    out, ckpt = os.path.join(run_dir, "orders"), os.path.join(run_dir, "ckpt")
    S.stream_order_dedup(S.line_stream(spark, pattern, 1), out, ckpt)
    land(log, landing, days[4:])
    got = S.stream_order_dedup(S.line_stream(spark, pattern, 2), out, ckpt)
    again = S.stream_order_dedup(S.line_stream(spark, pattern, 2), out, ckpt)
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("batch_date", "line_seq"))
    want = log.withColumn("_r", first).where("_r = 1").drop("_r")
    cols = ["order_id", "line_seq", "batch_date"]
    assert rows(got.select(*cols), "order_id") == rows(want.select(*cols), "order_id")
    assert again.count() == want.count()


def test_upsert_clean_orders_matches_batch_dedup(spark, log, run_dir):
    pattern = land(log, os.path.join(run_dir, "landing"), batch_dates(log))
    path, ckpt = os.path.join(run_dir, "orders"), os.path.join(run_dir, "ckpt")
    got = S.upsert_clean_orders(S.line_stream(spark, pattern, 3), path, ckpt)
    assert rows(got.select(*ORDER_LINE_SCHEMA.fieldNames()), "order_id") == rows(dedup_first(log), "order_id")


@pytest.mark.parametrize("block_rows", [2, 1 << 16])
def test_stream_features_equal_batch_scoring_table(spark, log, run_dir, block_rows):
    pattern = land(log, os.path.join(run_dir, "landing"), batch_dates(log))
    got = S.stream_customer_features(
        S.line_stream(spark, pattern, 2),
        os.path.join(run_dir, "orders"),
        os.path.join(run_dir, "features"),
        os.path.join(run_dir, "ckpt"),
        SCORE_CUTOFF,
        TRAIN_CUTOFF,
        block_rows,
    )
    want = tb.scoring_table(tb.prepare_orders(missing_as_null(log)), SCORE_CUTOFF)
    assert rows(got.select(*want.columns), "customer_id") == rows(want, "customer_id")


def test_repurchase_labels_and_new_customers(spark, log, run_dir):
    pattern = land(log, os.path.join(run_dir, "landing"), batch_dates(log))
    labels = S.stream_repurchase_labels(
        S.line_stream(spark, pattern, 1), os.path.join(run_dir, "labels"), os.path.join(run_dir, "ckpt1")
    )
    got = {r["customer_id"]: r["repurchased_180"] for r in labels.collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    new = S.stream_new_customers(
        S.line_stream(spark, pattern, 3), os.path.join(run_dir, "new"), os.path.join(run_dir, "ckpt2")
    )
    assert sum(r["n_new_customers"] for r in new.collect()) == 5
    assert sum(r["n_lines"] for r in new.collect()) == 11
