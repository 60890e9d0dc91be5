"""Classifier metrics on the ten golden scores."""

import math

import pytest

from buyagain.operators import metrics as M
from golden import GOLDEN_SCORES


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(i, "r", i, y, p) for i, (y, p) in enumerate(GOLDEN_SCORES)]
    return spark.createDataFrame(rows, "score_id long, run_id string, customer_id long, label int, p double")


def test_exact_auc_counts_ties_half(scores):
    row = M.roc_auc(scores).first()
    assert (row["n_pos"], row["n_neg"]) == (4, 6)
    assert row["auc"] == pytest.approx(20.5 / 24)


def test_exact_auc_with_few_buckets_is_still_exact(scores):
    assert M.roc_auc(scores, n_buckets=2).first()["auc"] == pytest.approx(20.5 / 24)


def test_binned_auc_close(scores):
    assert M.approx_roc_auc(scores).first()["auc"] == pytest.approx(20.5 / 24, rel=0.02)


def test_log_loss(scores):
    assert M.log_loss(scores).first()["log_loss"] == pytest.approx(0.439548, abs=1e-6)


@pytest.mark.parametrize(
    "threshold,counts,ratios,compat",
    [
        (0.45, (4, 2, 1, 3), (3 / 5, 3 / 4, 2 / 3), (2 / 3, 4 / 7, 8 / 13)),
        (0.5, (5, 1, 2, 2), (2 / 3, 1 / 2, 4 / 7), (5 / 6, 5 / 7, 10 / 13)),
    ],
)
def test_confusion_and_ratios(scores, threshold, counts, ratios, compat):
    cm = M.confusion_matrix(scores, threshold)
    row = cm.first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == counts
    prf = cm.select(*M.precision_recall_f1_columns()).first()
    assert tuple(prf) == pytest.approx(ratios)
    ref = cm.select(*M.compat_ratio_columns()).first()
    assert tuple(ref) == pytest.approx(compat)


def test_accuracy(scores):
    assert M.accuracy(scores, 0.5).first()["accuracy"] == pytest.approx(0.7)


def test_threshold_sweep_monotone(scores):
    rows = sorted(M.threshold_sweep(scores).collect(), key=lambda r: r["threshold"])
    assert len(rows) == 19 and rows[0]["threshold"] == 0.05 and rows[-1]["threshold"] == 0.95
    for a, b in zip(rows, rows[1:]):
        assert b["tp"] <= a["tp"] and b["fp"] <= a["fp"]
        assert a["tn"] + a["fp"] + a["fn"] + a["tp"] == 10


def test_evaluate_runs_keeps_runs_without_rows(spark, scores):
    runs = spark.createDataFrame(
        [("r", "boosted_trees", 0.45), ("empty", "neural_net", 0.5)], "run_id string, model_kind string, threshold double"
    )
    got = {r["run_id"]: r for r in M.evaluate_runs(scores, runs).collect()}
    assert (got["r"]["tn"], got["r"]["fp"], got["r"]["fn"], got["r"]["tp"]) == (4, 2, 1, 3)
    assert got["r"]["auc"] == pytest.approx(20.5 / 24)
    assert got["empty"]["n_rows"] == 0 and got["empty"]["auc"] is None and got["empty"]["f1"] is None
    assert not math.isnan(got["r"]["log_loss"])
