"""Model matrix, learners and model inspection on the sf0.01 training table."""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from buyagain.models import boosted as B
from buyagain.operators.labels import SCORE_CUTOFF, TRAIN_CUTOFF
from buyagain.operators.metrics import roc_auc
from buyagain.plans import tables as tb
from buyagain.sources.tables import read_orders, table_path


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return tb.prepare_orders(read_orders(spark, table_path(os.path.join(data_dir, "sf0.01"), "order_lines"))).cache()


@pytest.fixture(scope="module")
def training(orders):
    return tb.training_table(orders, TRAIN_CUTOFF, 180).cache()


@pytest.fixture(scope="module")
def scoring(orders):
    return tb.scoring_table(orders, SCORE_CUTOFF).cache()


def heldout_auc(model, rows):
    scored = B.positive_probability(model.transform(rows)).withColumn("_g", F.lit(1))
    return roc_auc(scored, group=["_g"]).first()["auc"]


def test_boosted_trees_learn_and_reload(spark, training, scoring):
    is_valid = F.pmod(F.col("customer_id"), F.lit(5)) == 0
    fit = B.fit_boosted_trees(training.where(~is_valid), 10)
    assert fit.auc > 0.6
    assert heldout_auc(fit.model, training.where(is_valid)) > 0.65
    scores = B.score(fit.model, scoring)
    assert scores.where((F.col("result") < 0) | (F.col("result") > 1)).count() == 0
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    fit.model.write().overwrite().save(path)
    again = B.score(PipelineModel.load(path), scoring)
    a = {r[0]: r[1] for r in scores.collect()}
    b = {r[0]: r[1] for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-12 for k in a)
    importance = B.split_importance(spark, fit.model, path)
    trees = fit.model.stages[B.tree_stage(fit.model)].trees
    internal = sum(t.numNodes - (t.numNodes + 1) // 2 for t in trees)
    assert importance.agg(F.sum("importance")).first()[0] == internal
    assert importance.where(F.col("importance") < 1).count() == 0
    ranked = B.rank_features(importance).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranked, ranked[1:]))


def test_round_selection_laws(training):
    sel = B.select_rounds_cv(training, max_rounds=24, patience=4, start_rounds=8)
    curve = sel.curve.orderBy("round").collect()
    means = [r["mean_test_auc"] for r in curve]
    best = B.best_round(list(enumerate(means, start=1)), 4)
    assert sel.chosen == best
    assert len(curve) == min(best + 4, 24)
    assert all(r["chosen"] == best for r in curve)


def test_prefix_probabilities_end_at_the_whole_model(training):
    model = B.fit_boosted_trees(training, 6).model
    rows = model.transform(training)
    whole = B.positive_probability(rows).select("customer_id", F.col("p").alias("want"))
    plain = rows.select("customer_id", "label", "features")
    curve = B.round_probabilities(model.stages[-1], plain, ["customer_id"])
    assert curve.count() == 6 * training.count()
    last = curve.where("round = 6").join(whole, "customer_id")
    assert last.count() == training.count()
    assert last.agg(F.max(F.abs(F.col("p") - F.col("want")))).first()[0] < 1e-12
