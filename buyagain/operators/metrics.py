"""Classifier evaluation over tables of (group, label, probability).

Every metric is computed per group (a model run, a fold, a boosting round) by
aggregates with map-side combining.  The exact ROC AUC needs, for each distinct
score, the number of negatives scored below it: a running count.  To keep one
large group from landing in one task, scores are cut into ``AUC_BUCKETS``
ordered buckets; the running count is taken inside each (group, bucket) and
offset by a window over the per-bucket totals, a table of at most
``AUC_BUCKETS`` rows per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 4096
LOG_LOSS_EPS = 1e-15
# Nineteen class cut-offs 0.05, 0.10, ..., 0.95, each the double nearest its two-decimal value.
SWEEP_THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]


def _t(threshold: Column | float) -> Column:
    return F.lit(threshold) if isinstance(threshold, (int, float)) else threshold


def confusion_counts(threshold: Column | float, label: str = "label", p: str = "p", suffix: str = "") -> list[Column]:
    """tn, fp, fn, tp as aggregate expressions; class 1 when p is strictly above the threshold."""
    pred = F.col(p) > _t(threshold)
    pos = F.col(label) == 1
    neg = F.col(label) == 0
    return [
        F.count_if(neg & ~pred).alias(f"tn{suffix}"),
        F.count_if(neg & pred).alias(f"fp{suffix}"),
        F.count_if(pos & ~pred).alias(f"fn{suffix}"),
        F.count_if(pos & pred).alias(f"tp{suffix}"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def precision_recall_f1_columns(tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp") -> list[Column]:
    precision = ratio(F.col(tp), F.col(tp) + F.col(fp))
    recall = ratio(F.col(tp), F.col(tp) + F.col(fn))
    return [
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    ]


def compat_ratio_columns() -> list[Column]:
    """Compatibility ratios: specificity captioned as recall, TN/(TN+TP) as precision, and their F1."""
    ref_recall = ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    ref_prec = ratio(F.col("tn"), F.col("tn") + F.col("tp"))
    return [
        ref_recall.alias("ref_recall"),
        ref_prec.alias("ref_prec"),
        ratio(F.lit(2.0) * ref_recall * ref_prec, ref_recall + ref_prec).alias("ref_f1"),
    ]


def confusion_matrix(df: DataFrame, threshold: Column | float, group: Sequence[str] = ("run_id",)) -> DataFrame:
    return df.groupBy(*group).agg(*confusion_counts(threshold))


def accuracy(df: DataFrame, threshold: float = 0.5, group: Sequence[str] = ("run_id",)) -> DataFrame:
    pred = (F.col("p") > _t(threshold)).cast("int")
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"), ratio(F.count_if(pred == F.col("label")), F.count(F.lit(1))).alias("accuracy")
    )


def log_loss_column(label: str = "label", p: str = "p") -> Column:
    """Mean binary cross-entropy with p clipped to [eps, 1 - eps], natural logarithm."""
    q = F.least(F.greatest(F.col(p), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    y = F.col(label).cast("double")
    return F.avg(-(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q)))


def log_loss(df: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    return df.groupBy(*group).agg(log_loss_column().alias("log_loss"))


def _score_bucket(p: Column, n_buckets: int) -> Column:
    return F.least(F.greatest(F.floor(p * F.lit(n_buckets)), F.lit(0)), F.lit(n_buckets - 1)).cast("int")


def roc_auc(
    df: DataFrame, group: Sequence[str] = ("run_id",), label: str = "label", p: str = "p", n_buckets: int = AUC_BUCKETS
) -> DataFrame:
    """Exact ROC AUC per group: P(positive scores above negative), ties counting one half.

    Output: group columns, n_pos, n_neg, auc (null when a class is absent).
    Scores are expected in [0, 1]; others are clipped into the end buckets,
    which keeps the result exact because buckets only order the work.
    """
    group = list(group)
    per_score = df.groupBy(*group, p).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    ).withColumn("_b", _score_bucket(F.col(p), n_buckets))
    in_bucket = Window.partitionBy(*group, "_b").orderBy(p).rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        per_score.groupBy(*group, "_b")
        .agg(F.sum("_neg").alias("_b_neg"))
        .withColumn("_neg_before_b", F.coalesce(F.sum("_b_neg").over(by_bucket), F.lit(0)))
        .drop("_b_neg")
    )
    per_score = per_score.withColumn("_neg_below_in_b", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0)))
    scored = per_score.join(buckets, on=[*group, "_b"], how="inner")
    wins = F.col("_pos").cast("double") * (
        (F.col("_neg_before_b") + F.col("_neg_below_in_b")).cast("double") + F.lit(0.5) * F.col("_neg")
    )
    out = scored.groupBy(*group).agg(
        F.sum("_pos").cast("long").alias("n_pos"), F.sum("_neg").cast("long").alias("n_neg"), F.sum(wins).alias("_wins")
    )
    return out.select(
        *group, "n_pos", "n_neg", ratio(F.col("_wins"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc")
    )


def approx_roc_auc(
    df: DataFrame, group: Sequence[str] = ("run_id",), label: str = "label", p: str = "p", n_bins: int = 1000
) -> DataFrame:
    """Binned ROC AUC: scores in one of ``n_bins`` equal-width bins count as tied; counts are exact."""
    group = list(group)
    bins = df.groupBy(*group, _score_bucket(F.col(p), n_bins).alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    wins = F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.lit(0.5) * F.col("_neg"))
    out = bins.groupBy(*group).agg(
        F.sum("_pos").cast("long").alias("n_pos"), F.sum("_neg").cast("long").alias("n_neg"), F.sum(wins).alias("_wins")
    )
    return out.select(*group, "n_pos", "n_neg", ratio(F.col("_wins"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"))


def threshold_sweep(
    df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS, group: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Confusion counts, precision and recall at each threshold, from one pass over the scores."""
    counts = [c for i, t in enumerate(thresholds) for c in confusion_counts(t, suffix=f"_{i}")]
    agg = df.groupBy(*group).agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                *[F.col(f"{m}_{i}").alias(m) for m in ("tn", "fp", "fn", "tp")],
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = agg.select(*group, F.inline(rows))
    return long.select(
        *group,
        "threshold",
        "tn",
        "fp",
        "fn",
        "tp",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def score_deciles(scores: DataFrame, stage: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Rows, buyers, lift and captured share of buyers per tenth of each run, highest scores first.

    Ties in p are ordered by score_id.  The rows are range-partitioned in that
    order, numbered within each range and offset by the ranges before it, so a
    large run or a common score spreads over many tasks.  ``stage`` should write
    the ranged rows, so that a lost task cannot move a range's borders.
    """
    order = [F.desc("p"), F.asc("score_id")]
    ranged = scores.select("run_id", "score_id", "label", "p").repartitionByRange("run_id", *order)
    ranged = stage(ranged.withColumn("_range", F.spark_partition_id()))
    run = Window.partitionBy("run_id")
    earlier = run.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("run_id", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "run_id", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(run).alias("_all")
    )
    place = F.row_number().over(Window.partitionBy("run_id", "_range").orderBy(*order))
    placed = ranged.withColumn("_place", place).join(ranges, ["run_id", "_range"])
    decile = F.ceil(10 * (F.col("_before") + F.col("_place")) / F.col("_all")).cast("int")
    tenths = placed.groupBy("run_id", decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_pos"), F.avg("p").alias("mean_p")
    )
    rate = ratio(F.col("n_pos"), F.col("n_rows"))
    positives = F.sum("n_pos").over(run)
    return tenths.select(
        "run_id",
        "decile",
        "n_rows",
        "n_pos",
        "mean_p",
        rate.alias("positive_rate"),
        ratio(rate, ratio(positives, F.sum("n_rows").over(run))).alias("lift"),
        ratio(F.sum("n_pos").over(run.orderBy("decile")), positives).alias("captured"),
    )


def with_run_threshold(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each score row's run threshold; rows of unknown runs are dropped.

    The run table is small, so adaptive execution broadcasts it once its size is seen.
    """
    return scores.join(runs.select("run_id", "threshold"), on="run_id", how="inner")


def apply_run_threshold(scores: DataFrame, runs: DataFrame) -> DataFrame:
    joined = with_run_threshold(scores, runs)
    return joined.select("score_id", "run_id", (F.col("p") > F.col("threshold")).cast("int").alias("prediction"))


def evaluate_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: counts, threshold metrics at the run's own threshold, exact AUC and log loss.

    A run with no scored rows keeps its row with zero counts and null metrics.
    """
    joined = with_run_threshold(scores, runs)
    counts = joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        *confusion_counts(F.col("threshold")),
        log_loss_column().alias("log_loss"),
    )
    auc = roc_auc(joined).select("run_id", "auc")
    zero = {c: 0 for c in ("n_rows", "n_pos", "tn", "fp", "fn", "tp")}
    out = runs.select("run_id", "model_kind", "threshold").join(counts, "run_id", "left").join(auc, "run_id", "left")
    out = out.fillna(zero)
    return out.select(
        "run_id",
        "model_kind",
        "threshold",
        *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_pos", "tn", "fp", "fn", "tp")],
        ratio(F.col("tp") + F.col("tn"), F.col("n_rows")).alias("accuracy"),
        *precision_recall_f1_columns(),
        "auc",
        "log_loss",
    )
