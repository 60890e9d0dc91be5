import datetime as dt

from pyspark.sql import functions as F

from buyagain.functions.columns import parse_time_text
from buyagain.models.boosted import best_round
from buyagain.operators.metrics import approx_roc_auc


def test_patience_ends_the_search_before_a_later_higher_round():
    curve = [(1, 0.7)] + [(r, 0.6) for r in range(2, 80)] + [(80, 0.9), (81, 0.5)]
    assert best_round(curve, 50) == 1
    assert best_round(curve[:51], 50) == 1
    assert best_round(curve, 79) == 80
    assert best_round([(1, None), (2, 0.5), (3, 0.6)], 50) == 3


def test_times_that_do_not_exist_are_null(spark):
    texts = ["2013-02-01 23:59:59", "2013-02-01 23:59:60", "2013-02-30 10:00:00", "2013/02/01 24:00:00", "n/a"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [dt.datetime(2013, 2, 1, 23, 59, 59), None, None, None, None]


def test_binned_auc_of_two_scores(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("a", 1, 0.1), ("a", 0, 0.1)]
    assert approx_roc_auc(spark.createDataFrame(rows, "run_id string, label int, p double")).first()["auc"] == 0.75
