"""The main job end to end, the shared saved model, and reports that depend on a fitted model."""

import datetime as dt
import os

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from buyagain.operators.analytics import customer_scores_by_cohort
from buyagain.operators.analytics import gap_days_histogram
from buyagain.plans import jobs
from buyagain.plans.pipeline import repurchase_run


def test_main_job_scores_every_customer(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    run = repurchase_run(jobs.order_lines(spark, folder), str(tmp_path), n_trees=5)
    everybody = {r[0] for r in jobs.clean_orders_table(spark, folder).select("customer_id").distinct().collect()}
    scores = [(r["customer_id"], r["result"]) for r in run.scores.collect()]
    assert len(scores) == len(everybody) and {c for c, _ in scores} == everybody
    assert [c for c, _ in scores] == sorted(everybody)
    assert all(0 <= p <= 1 for _, p in scores)
    scored = {r[0] for r in spark.read.parquet(run.paths["scoring_table"]).select("customer_id").collect()}
    assert all(p == 0 for c, p in scores if c not in scored)
    assert run.chosen_trees == 5 and run.importance.count() > 0 and run.training_auc > 0.5


def test_main_job_takes_another_classifier(spark, data_dir, tmp_path):
    lines = jobs.order_lines(spark, os.path.join(data_dir, "sf0.001"))
    run = repurchase_run(lines, str(tmp_path), estimator=LogisticRegression(maxIter=20))
    assert run.importance is None and run.training_auc > 0.5


def test_scores_by_cohort(spark):
    day = lambda m, d: dt.date(2013, m, d)
    orders = spark.createDataFrame(
        [(1, day(1, 31)), (1, day(3, 1)), (2, day(1, 2)), (3, day(2, 1)), (4, day(2, 2)), (5, None)],
        "customer_id long, order_pay_date date",
    )
    scores = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 1.0)], "customer_id long, result double")
    rows = {tuple(r) for r in customer_scores_by_cohort(scores, orders).collect()}
    assert rows == {(day(1, 1), 2, 0.375), (day(2, 1), 1, 1.0)}


def test_a_purchase_on_day_180_is_within_half_a_year(spark):
    first = dt.datetime(2013, 1, 1, 9)
    rows = [(1, 1, 1, first), (1, 2, 2, first + dt.timedelta(days=180))]
    orders = spark.createDataFrame(rows, "customer_id long, order_id long, line_seq long, order_pay_time timestamp_ntz")
    found = gap_days_histogram(orders).where("n_gaps > 0").collect()
    assert [(r["bin_lower"], r["bin_upper"], r["n_gaps"]) for r in found] == [(91, 180, 1)]


def test_dashboard_estimates_stay_near_the_exact_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    month = F.trunc(F.to_date("order_pay_time"), "month").alias("pay_month")
    exact = jobs.order_lines(spark, folder).where("order_pay_time is not null").groupBy(month).agg(
        F.count_distinct("customer_id").alias("n")
    )
    for row in jobs.approx_distinct_customers_monthly(spark, folder).join(exact, "pay_month").collect():
        assert row["approx_customers"] == pytest.approx(row["n"], rel=0.05, abs=1)
    gaps = jobs.purchase_gaps(spark, folder).where("gap_days > 0")
    wanted = gaps.agg(F.percentile("gap_days", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))).first()[0]
    found = jobs.approx_gap_quantiles(spark, folder).first()
    assert found["n_gaps"] == gaps.count()
    assert [found["gap_p50"], found["gap_p90"], found["gap_p99"]] == pytest.approx(wanted, abs=1)
