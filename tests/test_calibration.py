"""Calibrated scores against the least-squares function found by comparing all stretches."""

import random

import pytest

from buyagain.models.calibration import apply_calibration, fit_calibration


def best_fit(counts):
    """Value at each place: the largest, over starts, of the smallest mean, over ends, of a stretch around it."""
    mean = lambda a, b: sum(x[1] for x in counts[a : b + 1]) / sum(x[0] for x in counts[a : b + 1])
    return [max(min(mean(a, b) for b in range(i, len(counts))) for a in range(i + 1)) for i in range(len(counts))]


def test_calibration_is_the_best_never_falling_fit(spark):
    draw = random.Random(11)
    rows = [(run, draw.randrange(30) / 30, int(draw.random() < 0.4)) for run in ("a", "b") for _ in range(200)] + [("c", 0.5, 1)]
    scores = spark.createDataFrame(rows, "run_id string, p double, label int").repartition(5)
    steps = fit_calibration(scores).cache()
    got = {(r["run_id"], r["p"]): r["calibrated"] for r in apply_calibration(scores.select("run_id", "p").distinct(), steps).collect()}
    for run in "abc":
        places = sorted({p for r, p, _ in rows if r == run})
        labels = [[y for r, q, y in rows if (r, q) == (run, p)] for p in places]
        assert [got[run, p] for p in places] == pytest.approx(best_fit([(len(y), sum(y)) for y in labels]))


def test_saved_steps_apply_to_unseen_scores(spark):
    steps = spark.createDataFrame([("a", 0.2, 0.1), ("a", 0.6, 0.5)], "run_id string, p double, calibrated double")
    new = spark.createDataFrame([("a", p, 7) for p in (0.0, 0.2, 0.59, 0.6, 1.0)] + [("z", 0.3, 7)], "run_id string, p double, n int")
    got = {(r["run_id"], r["p"]): r["calibrated"] for r in apply_calibration(new, steps).collect()}
    assert got == {("a", 0.0): 0.1, ("a", 0.2): 0.1, ("a", 0.59): 0.1, ("a", 0.6): 0.5, ("a", 1.0): 0.5, ("z", 0.3): None}


def test_no_scores_have_no_steps(spark):
    assert fit_calibration(spark.createDataFrame([], "run_id string, p double, label int")).count() == 0
