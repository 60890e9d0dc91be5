"""Boosted trees: fitting, and tree-count selection by cross-validated AUC.

Settings: depth 5, step 0.1, a child weight (Hessian sum) of at least 8, row and
feature sampling 0.8, seed 27.  The trees are grown in :mod:`buyagain.models.histograms`
and end up in MLlib's boosted classifier.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyagain.models.assemble import FEATURES, KEY, LABEL, assembler_stages, feature_names, predictor_columns
from buyagain.models.histograms import NO_FOLD, Boosting, HistogramTrees
from buyagain.operators.metrics import roc_auc
from buyagain.session import new_location
from buyagain.sources.tables import write_table

log = logging.getLogger(__name__)

SEED = 27
STEP = 0.1
DEPTH = 5
MAX_ROUNDS = 2000
PATIENCE = 50
N_FOLDS = 5


def boosted_trees(n_trees: int, step: float = STEP, depth: int = DEPTH, seed: int = SEED) -> HistogramTrees:
    """Logistic boosted trees with the main job's settings."""
    return HistogramTrees(n_trees, step, depth, seed)


def positive_probability(scored: DataFrame) -> DataFrame:
    """Add ``p``, the positive-class probability, from MLlib's probability vector."""
    return scored.withColumn("p", vector_to_array("probability").getItem(1))


def fit_pipeline(train: DataFrame, estimator, predictors: Sequence[str] | None = None) -> PipelineModel:
    """Imputation, assembly and ``estimator`` fitted on the training table."""
    predictors = list(predictors or predictor_columns(train))
    return Pipeline(stages=[*assembler_stages(train, predictors), estimator]).fit(train)


def fold_of(key: str = KEY, folds: int = N_FOLDS, seed: int = SEED):
    """Fold number from a hash of the key: independent of partitioning and row order."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)).cast("int")


def saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """(treeID, nodeData) of every node of a saved tree ensemble."""
    return spark.read.parquet(f"{path}/data")


def round_probabilities(model: GBTClassificationModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(keep..., round, p): the probability that each r-tree prefix of the model gives every row.

    One pass finds the leaf each tree sends a row to; the leaves' weighted
    predictions are then summed in tree order within the row.
    """
    path = new_location(rows.sparkSession, "fold_model")
    model.write().save(path)
    # At most 2^depth leaves a tree. Saved nodes are numbered in the order in which MLlib numbers leaves.
    leaves = saved_nodes(rows.sparkSession, path).where(F.col("nodeData.leftChild") < 0)
    found = leaves.select("treeID", "nodeData.id", "nodeData.prediction").toPandas().sort_values(["treeID", "id"])
    found["leaf"] = found.groupby("treeID").cumcount()
    value = np.zeros((model.getNumTrees, int(found["leaf"].max()) + 1))
    value[found["treeID"], found["leaf"]] = found["prediction"] * np.array(model.treeWeights)[found["treeID"]]

    @F.pandas_udf("array<double>")
    def curve(leaf: pd.Series) -> pd.Series:
        margins = (value[np.arange(len(value)), np.array(x, dtype=int)].cumsum() for x in leaf)
        return pd.Series([1 / (1 + np.exp(-2 * m)) for m in margins], dtype=object)

    placed = model.copy().setLeafCol("_leaf").transform(rows)
    curves = placed.select(*keep, curve(vector_to_array("_leaf")).alias("_p"))
    return curves.select(*keep, F.posexplode("_p").alias("_at", "p")).select(
        *keep, (F.col("_at") + 1).alias("round"), "p"
    )


@dataclass
class RoundSelection:
    """``model``, if asked for, has the chosen number of trees, grown on all training rows."""

    curve: DataFrame
    chosen: int
    model: PipelineModel | None = None


def best_round(means: list[tuple[int, float | None]], patience: int) -> int:
    """The best round before the first ``patience`` rounds in a row without a higher mean."""
    best, best_auc = 1, float("-inf")
    for r, auc in means:
        if auc is not None and auc > best_auc:
            best, best_auc = r, auc
        elif r - best >= patience:
            break
    return best


def select_rounds_cv(
    train: DataFrame,
    max_rounds: int = MAX_ROUNDS,
    patience: int = PATIENCE,
    folds: int = N_FOLDS,
    start_rounds: int = 50,
    most_rows: int = 1_000_000,
    with_model: bool = False,
) -> RoundSelection:
    """Tree count by mean held-out AUC over ``folds`` hash folds with early stopping.

    Tuning needs no more than ``most_rows`` customers; of a larger table, about
    that many are taken by a hash of the key.

    The folds' models grow side by side, ``start_rounds`` trees at a time, until
    the patience has run out or there are ``max_rounds``.  No tree is fitted twice.

    ``with_model`` grows the model of all training rows in the same jobs, which
    takes far less time than fitting it afterwards.
    """
    spark = train.sparkSession
    predictors = predictor_columns(train)
    prep = Pipeline(stages=assembler_stages(train, predictors)).fit(train)
    assembled, fold = prep.transform(train), fold_of(folds=folds)
    share = most_rows / max(train.count(), 1)
    if share < 1:
        taken = F.pmod(F.xxhash64(F.lit("tuning"), KEY), F.lit(1 << 20)) < int(share * (1 << 20))
        if with_model:
            fold = F.when(taken, fold).otherwise(F.lit(NO_FOLD))
        else:
            assembled = assembled.where(taken)
    assembled = write_table(
        assembled.select(LABEL, FEATURES, fold.alias("_fold"), F.xxhash64(KEY).alias("_mark")),
        new_location(spark, "tuning_rows"),
    )
    boosting = Boosting(assembled, folds, STEP, DEPTH, SEED, whole=with_model)
    means: list[float | None] = []
    while True:
        means += boosting.grow(min(start_rounds, max_rounds - len(means)))
        points = list(enumerate(means, start=1))
        best = best_round(points, patience)
        last = min(best + patience, max_rounds)
        if last <= len(means):
            break
    boosting.release()
    kept = [(r, a, best) for r, a in points if r <= last]
    curve = spark.createDataFrame(kept, "round int, mean_test_auc double, chosen int")
    log.info("tree count chosen by %d-fold AUC: %d (mean held-out AUC %.4f)", folds, best, dict(points)[best])
    model = PipelineModel([*prep.stages, boosting.ensemble(best)]) if with_model else None
    return RoundSelection(curve, best, model)


@dataclass
class FitReport:
    model: PipelineModel
    training: DataFrame
    accuracy: float | None
    auc: float | None


def fit_boosted_trees(train: DataFrame, n_trees: int, grown: PipelineModel | None = None) -> FitReport:
    """Boosted trees with the main job's settings, fitted on all training rows.

    ``grown`` is their model if the choice of the tree count has grown it already.
    """
    return report_fit(train, grown) if grown else fit_classifier(train, boosted_trees(n_trees))


def fit_classifier(train: DataFrame, estimator: Estimator) -> FitReport:
    """Fit any probabilistic classifier on all training rows; report training accuracy and AUC, labelled as such."""
    return report_fit(train, fit_pipeline(train, estimator))


def report_fit(train: DataFrame, model: PipelineModel) -> FitReport:
    """A fitted model's probabilities, accuracy and AUC on its training rows."""
    scored = positive_probability(model.transform(train)).select(
        KEY, "p", (F.col("p") > F.lit(0.5)).cast("int").alias("prediction"), LABEL
    )
    figures = scored.agg(
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy")
    ).first()
    auc_row = roc_auc(scored.withColumn("_all", F.lit(1)), group=["_all"]).first()
    acc = figures["accuracy"]
    auc = auc_row["auc"] if auc_row else None
    log.info("training accuracy %.4f, training AUC %s (measured on the training rows)", acc or float("nan"), auc)
    return FitReport(model, scored.select(KEY, "p", "prediction"), acc, auc)


def score(model: PipelineModel, table: DataFrame) -> DataFrame:
    """(customer_id, result): the positive-class probability, kept on the customer's own row."""
    return positive_probability(model.transform(table)).select(KEY, F.col("p").alias("result"))


def tree_stage(model: PipelineModel) -> int | None:
    """Position of the pipeline's tree ensemble, None for a model without trees."""
    return next((i for i, s in enumerate(model.stages) if hasattr(s, "treeWeights")), None)


def split_importance(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """(feature, importance): internal nodes splitting on each feature, read from the saved trees."""
    names = feature_names(model)
    at = tree_stage(model)
    nodes = saved_nodes(spark, f"{model_path}/stages/{at}_{model.stages[at].uid}")
    internal = nodes.where(F.col("nodeData.leftChild") >= 0)
    lookup = F.array(*[F.lit(n) for n in names])
    return (
        internal.groupBy(F.col("nodeData.split.featureIndex").alias("_i"))
        .agg(F.count(F.lit(1)).alias("importance"))
        .select(F.element_at(lookup, F.col("_i") + 1).alias("feature"), F.col("importance").cast("long"))
    )


def rank_features(importance: DataFrame) -> DataFrame:
    """Features by descending split count, ties by name; ``rank`` 1, 2, ... (one row per used feature)."""
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return importance.withColumn("rank", F.row_number().over(w).cast("int"))
