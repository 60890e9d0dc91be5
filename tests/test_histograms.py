"""Trees grown from histograms, on rows made up for these tests."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from buyagain.models.boosted import boosted_trees, fit_boosted_trees, positive_probability, score, select_rounds_cv


@pytest.fixture(scope="module")
def customers(spark):
    draw = np.random.default_rng(5)
    x = np.round(draw.normal(size=(1500, 3)), 1)
    label = (x[:, 0] * x[:, 1] + draw.normal(size=1500) / 2 > 0).astype(float)
    rows = [(i, *map(float, r), float(y)) for i, (r, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "customer_id long, a double, b double, c double, label double").cache()


def jobs_so_far(spark):
    spark.sparkContext.setJobGroup("counting", "counting")
    spark.sparkContext.parallelize([1], 1).count()
    last = max(spark.sparkContext.statusTracker().getJobIdsForGroup("counting"))
    spark.sparkContext._jsc.clearJobGroup()
    return last


def test_folds_share_their_jobs_and_no_tree_is_fitted_twice(spark, customers):
    before = jobs_so_far(spark)
    select_rounds_cv(customers, max_rounds=12, patience=12, start_rounds=3)
    assert jobs_so_far(spark) - before < 12 * 5 + 40


def test_looking_more_often_changes_no_figure(customers):
    often, once = (
        [r["mean_test_auc"] for r in select_rounds_cv(customers, 6, 6, start_rounds=n).curve.orderBy("round").collect()]
        for n in (2, 6)
    )
    assert often == pytest.approx(once, abs=1e-12)
    assert often[-1] > 0.7


def test_equal_features_give_single_leaves(spark):
    rows = spark.createDataFrame([(i, Vectors.dense(1.0), float(i % 2)) for i in range(90)], ["customer_id", "features", "label"])
    model = boosted_trees(2).fit(rows)
    assert [t.numNodes for t in model.trees] == [1, 1]


def test_the_model_grown_beside_the_folds_is_the_one_fitted_alone(customers):
    alone = select_rounds_cv(customers, 6, 6, start_rounds=4)
    tuned = select_rounds_cv(customers, 6, 6, start_rounds=4, with_model=True)
    assert tuned.curve.orderBy("round").collect() == alone.curve.orderBy("round").collect()
    fitted = fit_boosted_trees(customers, tuned.chosen).model
    by_key = lambda model: [r["result"] for r in score(model, customers).orderBy("customer_id").collect()]
    assert tuned.model.stages[-1].getNumTrees == tuned.chosen
    assert by_key(tuned.model) == pytest.approx(by_key(fitted), abs=1e-12)


def test_rows_beyond_those_needed_for_tuning_still_train_the_model(customers):
    few = select_rounds_cv(customers, 3, 3, most_rows=700)
    tuned = select_rounds_cv(customers, 3, 3, most_rows=700, with_model=True)
    assert tuned.curve.count() == few.curve.count() == 3
    fitted = fit_boosted_trees(customers, tuned.chosen).model
    by_key = lambda model: [r["result"] for r in score(model, customers).orderBy("customer_id").collect()]
    assert by_key(tuned.model) == pytest.approx(by_key(fitted), abs=1e-12)


def test_tuning_with_a_model_takes_no_jobs_of_its_own_for_each_tree(spark, customers):
    before = jobs_so_far(spark)
    tuned = select_rounds_cv(customers, max_rounds=12, patience=12, start_rounds=12, with_model=True)
    fit_boosted_trees(customers, tuned.chosen, tuned.model)
    assert jobs_so_far(spark) - before < 12 * 5 + 45
