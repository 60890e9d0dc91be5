"""Plan shape: no Python in the batch jobs, group limits before shuffles, no whole-table single task."""

import os

import pytest

from buyagain.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["dedup_first", "backward_fill", "purchase_gaps", "training_table_compat", "evaluate_runs", "ingest_order_export"],
)
def test_no_python_in_batch_plans(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    df = jobs.dedup_first(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_feature_aggregates_have_no_single_partition_exchange(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("customer_features", "purchase_cadence", "purchase_sequence", "first_purchase"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().sparkPlan().toString()
        assert "SinglePartition" not in plan, name


def test_history_filter_and_columns_reach_the_scan(spark, data_dir):
    from buyagain.operators.labels import TRAIN_CUTOFF
    from buyagain.plans import tables as tb

    orders = jobs.clean_orders_table(spark, os.path.join(data_dir, "sf0.001"))
    plan = tb.training_table(orders, TRAIN_CUTOFF, 180)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "LessThanOrEqual(order_pay_date" in scan
    assert "customer_city" not in scan and "order_detail_status" not in scan


def test_cleaning_reads_the_log_once_and_splits_a_large_customer(spark, data_dir, tmp_path):
    from buyagain.plans import tables as tb
    from buyagain.sources.tables import read_orders, table_path, write_table

    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    staged = []

    def stage(df, name):
        staged.append(name)
        return write_table(df, str(tmp_path / name))

    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # The log's largest customer holds about a tenth of all lines.
        log = read_orders(spark, table_path(os.path.join(data_dir, "sf0.01"), "order_lines"))
        orders = tb.prepare_orders(log, stage)
        orders.collect()
        plan = plan_text(orders)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert staged == ["deduplicated_orders", "customer_cadence"]
    assert "order_lines.parquet" not in plan
    assert "skew=true" in plan
