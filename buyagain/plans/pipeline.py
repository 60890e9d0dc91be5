"""The main job: raw order lines to a score file with every known customer's repurchase probability.

Steps, each written to the run's folder so that a lost executor costs a
re-read rather than a recomputation: clean orders; training and scoring
tables; tree count by cross-validated AUC; the final fit on all training rows;
the saved model; the completed, sorted score file; split counts per feature.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.models.boosted import (
    fit_boosted_trees,
    fit_classifier,
    rank_features,
    score,
    select_rounds_cv,
    split_importance,
    tree_stage,
)
from buyagain.operators.cleaning import customer_universe
from buyagain.operators.labels import HORIZON_DAYS, SCORE_CUTOFF, TRAIN_CUTOFF
from buyagain.operators.scoring import complete_scores
from buyagain.plans import tables as tb
from buyagain.sources.tables import write_scores, write_table

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    scores: DataFrame
    chosen_trees: int | None
    training_accuracy: float | None
    training_auc: float | None
    heldout_auc: float | None
    model: PipelineModel
    importance: DataFrame | None
    paths: dict[str, str]


def repurchase_run(
    lines: DataFrame,
    run_folder: str,
    train_cutoff: dt.date = TRAIN_CUTOFF,
    score_cutoff: dt.date = SCORE_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    max_rounds: int = 2000,
    patience: int = 50,
    n_trees: int | None = None,
    estimator: Estimator | None = None,
) -> RunResult:
    """Run the whole job from an order-line log; every table and the model go under ``run_folder``.

    Boosted trees are fitted, their number chosen by cross-validation unless
    ``n_trees`` gives it.  Any other probabilistic classifier over the assembled
    ``features`` and ``label`` may be passed as ``estimator``.
    """
    spark = lines.sparkSession
    paths = {
        name: f"{run_folder}/{name}"
        for name in ("clean_orders", "training_table", "scoring_table", "model", "scores_csv")
    }
    orders = write_table(
        tb.prepare_orders(lines, lambda df, name: write_table(df, f"{run_folder}/{name}")), paths["clean_orders"]
    )
    training_features = write_table(tb.history_features(orders, train_cutoff, horizon_days), paths["training_table"] + "_raw")
    categories = tb.gender_categories(training_features)
    training = write_table(tb.gender_indicators(training_features), paths["training_table"])
    scoring = write_table(
        tb.gender_indicators(tb.history_features(orders, score_cutoff, None, with_label=False), categories),
        paths["scoring_table"],
    )

    heldout_auc = grown = None
    if estimator is None and n_trees is None:
        selection = select_rounds_cv(training, max_rounds=max_rounds, patience=patience, with_model=True)
        n_trees, grown = selection.chosen, selection.model
        heldout_auc = selection.curve.where(F.col("round") == n_trees).first()["mean_test_auc"]
        log.info("chosen tree count %d; held-out AUC (mean over folds) %s", n_trees, heldout_auc)

    fit = fit_classifier(training, estimator) if estimator else fit_boosted_trees(training, n_trees, grown)
    log.info("training accuracy %s; training AUC %s (training rows)", fit.accuracy, fit.auc)
    fit.model.write().overwrite().save(paths["model"])

    scored = score(fit.model, scoring)
    completed = complete_scores(customer_universe(orders), scored)
    write_scores(completed, paths["scores_csv"])
    scores = spark.read.schema("customer_id BIGINT, result DOUBLE").option("header", True).csv(paths["scores_csv"])

    importance = None
    if tree_stage(fit.model) is not None:
        importance = rank_features(split_importance(spark, fit.model, paths["model"]))
        for row in importance.collect():
            log.info("feature %s: %d splits (rank %d)", row["feature"], row["importance"], row["rank"])
    return RunResult(
        scores, n_trees, fit.accuracy, fit.auc, heldout_auc, fit.model, importance, paths
    )
