"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet file per table (``order_lines.parquet`` and so
on).  Clean orders are built by :func:`prepare_orders` once per input log and
session, written to the session's shared work folder, and every job that needs
them reads that written table.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyagain.functions.columns import listing_days as listing_days_expr
from buyagain.operators import activity
from buyagain.operators import cadence as cad
from buyagain.operators import cleaning as cl
from buyagain.operators import features as fb
from buyagain.operators import labels as lb
from buyagain.operators.encoding import label_encode as encode_labels
from buyagain.plans import tables as tb
from buyagain.schema import ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS
from buyagain.session import new_location
from buyagain.sources.tables import read_orders, table_path, write_table

_built: dict[tuple, str] = {}
_building = threading.RLock()


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line log of a table folder, under its declared schema."""
    return read_orders(spark, table_path(folder, "order_lines"))


def _source_stamp(spark: SparkSession, path: str) -> tuple:
    """Location, latest change and size of a table's files, on whatever storage holds it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    status = files.getFileStatus(where)
    parts = files.listStatus(where) if status.isDirectory() else [status]
    return (status.getPath().toString(), max((p.getModificationTime() for p in parts), default=0), sum(p.getLen() for p in parts))


def _built_once(spark: SparkSession, folder: str, name: str, build: Callable[[str], object]) -> str:
    """Location of what ``build`` writes from the folder's order log, built once per session and state of the log."""
    key = (name, id(spark), *_source_stamp(spark, table_path(folder, "order_lines")))
    with _building:
        path = _built.get(key)
        if path is not None:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            if where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
                return path
        path = new_location(spark, name)
        build(path)
        _built[key] = path
        return path


def clean_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders of the folder's log, written once to the work folder and read back."""

    def build(path: str) -> None:
        stage = lambda df, name: write_table(df, new_location(spark, name))
        write_table(tb.prepare_orders(order_lines(spark, folder), stage), path)

    return spark.read.parquet(_built_once(spark, folder, "clean_orders", build))


def _deduped(spark: SparkSession, folder: str) -> DataFrame:
    return cl.dedup_first(order_lines(spark, folder))


def _block_rows(spark: SparkSession, folder: str) -> int:
    return cl.block_size(order_lines(spark, folder).select("line_seq"), "line_seq")


def _train_history(spark: SparkSession, folder: str) -> DataFrame:
    return fb.history(clean_orders_table(spark, folder), lb.TRAIN_CUTOFF)


# --------------------------------------------------------------------------- log and cleaning


def read_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order log under its declared schema, every line kept, NaN money as null."""
    return order_lines(spark, folder)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: its first line in file order."""
    return _deduped(spark, folder).select(*tb.ORDER_COLUMNS)


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated orders with missing review flags and line amounts set to 0."""
    return cl.fill_constant(_deduped(spark, folder)).select("order_id", "is_customer_rate", "order_detail_amount")


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Customer attributes carried forward in file order across the whole log, the compatibility behaviour."""
    block_rows = _block_rows(spark, folder)
    filled = cl.forward_fill(_deduped(spark, folder), ATTRIBUTE_COLUMNS, "line_seq", block_rows=block_rows)
    return filled.select("order_id", "line_seq", *ATTRIBUTE_COLUMNS)


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """After the forward fill, leading missing provinces and cities taken from the next known value."""
    filled = cl.fill_in_order(
        _deduped(spark, folder), ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, "line_seq", block_rows=_block_rows(spark, folder)
    )
    return filled.select("order_id", *BACKFILL_COLUMNS)


def forward_fill_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected fill: each customer's attributes carried forward from its own earlier orders only."""
    orders = _deduped(spark, folder).where(F.col("customer_id").isNotNull())
    filled = cl.forward_fill(
        orders, ATTRIBUTE_COLUMNS, "line_seq", partition_by=("customer_id",), block_rows=_block_rows(spark, folder)
    )
    return filled.select("order_id", "customer_id", *ATTRIBUTE_COLUMNS)


def customer_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every known customer: the set that must receive a score."""
    return cl.customer_universe(order_lines(spark, folder))


def profile_log(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the log: lines, orders, customers, pay-time range, columns."""
    return cl.profile_log(order_lines(spark, folder))


def listing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Listing duration of the goods on each line, in fractional days."""
    lines = order_lines(spark, folder).dropDuplicates(["line_seq"])
    return lines.select("line_seq", listing_days_expr("goods_list_time", "goods_delist_time").alias("listing_days"))


def prepare_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders with whole-log cadence per customer (written once per log and session)."""
    return clean_orders_table(spark, folder)


# --------------------------------------------------------------------------- purchase cadence


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's earliest order, ties by file order."""
    return cad.first_purchase(clean_orders_table(spark, folder))


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Orders after each customer's earliest pay time."""
    return cad.repeat_purchases(
        clean_orders_table(spark, folder), stage=lambda df: write_table(df, new_location(spark, "earliest_times"))
    )


def purchase_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's purchases numbered 1, 2, ... (a purchase is one exact pay time)."""
    seq = cad.purchase_sequence(clean_orders_table(spark, folder))
    return seq.select("customer_id", "purchase_no", "order_pay_time", "order_pay_date", "order_id")


def nth_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of each customer's first three purchases."""
    return cad.nth_purchase_dates(clean_orders_table(spark, folder), 3)


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each purchase to the next, plus one; 0 for the last."""
    seq = cad.purchase_sequence(clean_orders_table(spark, folder))
    return seq.select("customer_id", "purchase_no", "order_pay_date", "gap_days")


def purchase_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer over the whole log: orders, purchases, summed gaps, gaps per order."""
    return cad.purchase_cadence(clean_orders_table(spark, folder))


def horizon_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First purchase date + 180 days, and the fixed end of the scoring horizon."""
    return cad.horizon_dates(clean_orders_table(spark, folder))


def attach_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-log cadence and first purchase dates copied onto every order."""
    return clean_orders_table(spark, folder).select(
        "order_id",
        "customer_id",
        "order_pay_date_1",
        "order_pay_date_2",
        "order_pay_date_3",
        "min_time_point",
        "max_time_point",
        "order_count",
        "gap_days_sum",
        "gap_days_per_order",
    )


def holdout_start(spark: SparkSession, folder: str) -> DataFrame:
    """Latest pay date and the start of the 180-day window ending there."""
    return cad.holdout_start(clean_orders_table(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's membership in the training history, label window and scoring history."""
    return lb.time_split(clean_orders_table(spark, folder))


# --------------------------------------------------------------------------- feature blocks at the training cutoff


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.order_count_block())


def price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Highest, lowest and mean goods price per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.price_block())


def purchase_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last pay date per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.date_range_block())


def discount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Largest, total and mean order discount per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.discount_block())


def listing_days_total(spark: SparkSession, folder: str) -> DataFrame:
    """Summed listing days per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.listing_days_block())


def quantity_total(spark: SparkSession, folder: str) -> DataFrame:
    """Items bought per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.quantity_block())


def discount_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without and with goods discount per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.value_counts_block("goods_has_discount", (0, 1)))


def goods_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with goods status 1 and 2 per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.value_counts_block("goods_status", (1, 2)))


def review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unreviewed and reviewed orders per customer in the training history."""
    return fb.per_customer(_train_history(spark, folder), fb.value_counts_block("is_customer_rate", (0, 1)))


def gender_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent gender per customer in the training history, and how often it occurs."""
    modes = fb.group_mode(_train_history(spark, folder), "customer_gender", count_name="gender_orders")
    return modes.withColumnRenamed("customer_gender_mode", "gender_mode")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, training-history orders for each value of five categorical columns."""
    blocks = [c for col, values in fb.CATEGORY_VALUES.items() for c in fb.value_counts_block(col, values)]
    return fb.per_customer(_train_history(spark, folder), blocks)


def membership_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent member status and activation flag per customer in the training history."""
    return fb.per_customer(
        _train_history(spark, folder), [*fb.mode_block("member_status"), *fb.mode_block("is_member_actived")]
    )


def dominant_category_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot flags of each customer's most frequent member status, activation and gender."""
    columns = {"member_status": (1, 2, 3), "is_member_actived": (0, 1), "customer_gender": fb.GENDER_CODES}
    modes = fb.per_customer(_train_history(spark, folder), [m for c in columns for m in fb.mode_block(c)])
    flags = [f for c, values in columns.items() for f in fb.indicator_flags(F.col(f"{c}_mode"), values, c)]
    return modes.select("customer_id", *flags)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Discount and no-discount order counts merged by a full outer join, absent side 0."""
    hist = _train_history(spark, folder)
    def side(v: int) -> DataFrame:
        return (
            hist.where(F.col("goods_has_discount") == v)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias(f"count_goods_has_discount_{v}"))
        )
    return fb.merge_counts(side(0), side(1))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """All feature blocks of the training history in one row per customer."""
    feats = tb.history_features(clean_orders_table(spark, folder), lb.TRAIN_CUTOFF, None, with_label=False)
    return tb.gender_indicators(feats)


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each customer's last training-history purchase to the cutoff, plus one."""
    hist = _train_history(spark, folder)
    return hist.groupBy("customer_id").agg(F.max("order_pay_date").alias("last_pay_date")).withColumn(
        "recency_days", fb.recency(hist, lb.TRAIN_CUTOFF)
    )


def label_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """1 for training customers who bought again within 180 days after the cutoff."""
    return lb.label_repurchase(clean_orders_table(spark, folder), lb.TRAIN_CUTOFF, lb.HORIZON_DAYS)


def label_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of training customers with a positive label."""
    return lb.label_rate(label_repurchase(spark, folder))


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each training customer's gender mode as a text-ordered category code."""
    modes = gender_mode(spark, folder)
    return encode_labels(modes, "gender_mode", "gender_text", "gender_code").select(
        "customer_id", "gender_text", "gender_code"
    )


def one_hot_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender indicators of scoring customers, categories fitted on the training table."""
    orders = clean_orders_table(spark, folder)
    categories = tb.gender_categories(tb.history_features(orders, lb.TRAIN_CUTOFF, None, with_label=False))
    scoring = tb.history_features(orders, lb.SCORE_CUTOFF, None, with_label=False)
    return tb.gender_indicators(scoring, categories).select("customer_id", *tb.GENDER_COLUMNS)


# --------------------------------------------------------------------------- feature tables


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table at 2013-06-30 with the 180-day label (written)."""
    table = tb.training_table(clean_orders_table(spark, folder), lb.TRAIN_CUTOFF, lb.HORIZON_DAYS)
    return write_table(table, new_location(spark, "training_table"))


def scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring table at 2013-12-31 (written)."""
    table = tb.scoring_table(clean_orders_table(spark, folder), lb.SCORE_CUTOFF)
    return write_table(table, new_location(spark, "scoring_table"))


def training_table_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The compatibility training table: whole-log cadence (label leak) and open label window included."""
    return tb.training_table_compat(clean_orders_table(spark, folder), lb.TRAIN_CUTOFF)


def scoring_table_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The compatibility scoring table: whole-log cadence, encoder refitted on the table."""
    return tb.scoring_table_compat(clean_orders_table(spark, folder), lb.SCORE_CUTOFF)


def backtest_training_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Training tables at the six month-ends of the first half of 2013, stacked."""
    cutoffs = tb.month_ends(dt.date(2013, 1, 1), dt.date(2013, 6, 1))
    return tb.backtest_training_tables(clean_orders_table(spark, folder), cutoffs, lb.HORIZON_DAYS)


def leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often the whole-log cadence alone reproduces the compat training label."""
    from buyagain.operators.analytics import leak_audit as audit

    return audit(training_table_compat(spark, folder))


# --------------------------------------------------------------------------- reports over the log


def order_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of dirt in the raw log, one row per check."""
    from buyagain.operators.analytics import order_log_quality as quality

    return quality(spark.read.parquet(table_path(folder, "order_lines")))


def cohort_repurchase_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers buying again within 180 days, by month of first purchase."""
    from buyagain.operators.analytics import cohort_repurchase_rates as cohorts

    return cohorts(clean_orders_table(spark, folder))


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a second purchase within any number of days of the first."""
    from buyagain.operators.analytics import repurchase_curve as curve

    return curve(clean_orders_table(spark, folder))


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact orders and approximate distinct customers per pay month."""
    from buyagain.operators.analytics import approx_distinct_customers_monthly as monthly

    return monthly(order_lines(spark, folder))


def gap_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of days between consecutive purchases."""
    from buyagain.operators.analytics import gap_days_histogram as histogram

    return histogram(clean_orders_table(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase gaps."""
    from buyagain.operators.analytics import approx_gap_quantiles as quantiles

    return quantiles(clean_orders_table(spark, folder))


# --------------------------------------------------------------------------- evaluation of held-out scores


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "holdout_scores"))


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "model_runs"))


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Each held-out probability turned into a class at its run's threshold."""
    from buyagain.operators.metrics import apply_run_threshold

    return apply_run_threshold(_scores(spark, folder), _runs(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out rows classified correctly at 0.5, per run."""
    from buyagain.operators.metrics import accuracy as acc

    return acc(_scores(spark, folder), 0.5)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each run's held-out scores."""
    from buyagain.operators.metrics import roc_auc as auc

    return auc(_scores(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Binned ROC AUC of each run, for runs with both classes."""
    from buyagain.operators.metrics import approx_roc_auc as auc

    return auc(_scores(spark, folder)).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per run at 0.45."""
    from buyagain.operators.metrics import confusion_matrix as cm

    return cm(_scores(spark, folder), 0.45)


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Standard precision, recall and F1 per run at 0.45."""
    from buyagain.operators.metrics import precision_recall_f1_columns

    return confusion_matrix(spark, folder).select("run_id", *precision_recall_f1_columns())


def precision_recall_f1_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The compatibility ratios per run at 0.45 (specificity, TN/(TN+TP) and their F1), for comparing old figures."""
    from buyagain.operators.metrics import compat_ratio_columns

    return confusion_matrix(spark, folder).select("run_id", *compat_ratio_columns())


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of each run's held-out scores."""
    from buyagain.operators.metrics import log_loss as ll

    return ll(_scores(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall per run at nineteen thresholds."""
    from buyagain.operators.metrics import threshold_sweep as sweep

    return sweep(_scores(spark, folder))


def evaluate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every model run scored on its held-out rows at its own threshold."""
    from buyagain.operators.metrics import evaluate_runs as evaluate

    return evaluate(_scores(spark, folder), _runs(spark, folder))


def score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers found in each tenth of a run's customers, from highest to lowest score."""
    from buyagain.operators.metrics import score_deciles as deciles

    return deciles(_scores(spark, folder), lambda df: write_table(df, new_location(spark, "ranged_scores")))


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's scores as probabilities that match how often customers really bought again.

    The fitted steps are saved, and the saved ones are applied, as later to new scores.
    """
    from buyagain.models.calibration import apply_calibration, fit_calibration

    scores = _scores(spark, folder)
    steps = write_table(fit_calibration(scores), new_location(spark, "calibration"))
    counts = scores.groupBy("run_id", "p").agg(F.count("*").alias("n_rows"), F.sum("label").cast("long").alias("n_pos"))
    return apply_calibration(counts, steps)


def complete_scores(spark: SparkSession, folder: str, run_id: str = "gbt_cv_2013h1_a") -> DataFrame:
    """A score for every known customer from one run's held-out scores, 0 when unscored."""
    from buyagain.operators.scoring import complete_scores as complete

    scores = _scores(spark, folder).where(F.col("run_id") == run_id).select("customer_id", F.col("p").alias("result"))
    return complete(cl.customer_universe(order_lines(spark, folder)), scores)


def write_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The completed scores written as a sorted, headed CSV and read back."""
    from buyagain.sources.tables import write_scores as write

    path = new_location(spark, "scores_csv")
    write(complete_scores(spark, folder), path)
    return spark.read.schema("customer_id BIGINT, result DOUBLE").option("header", True).csv(path)


# --------------------------------------------------------------------------- the raw text export


def _export_rows(spark: SparkSession, folder: str) -> DataFrame:
    from buyagain.sources.tables import read_export_rows

    return read_export_rows(spark, table_path(folder, "order_export_rows"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The export's three time fields typed, with a count of present but invalid ones."""
    from buyagain.plans.ingest import parse_export_times

    return parse_export_times(_export_rows(spark, folder))


def ingest_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export typed under a declared schema; failing rows quarantined (both written)."""
    from buyagain.plans.ingest import ingest_export

    result = ingest_export(
        _export_rows(spark, folder), new_location(spark, "export_typed"), new_location(spark, "export_quarantine")
    )
    return result.typed


# --------------------------------------------------------------------------- models


def _training(spark: SparkSession, folder: str) -> DataFrame:
    build = lambda path: write_table(tb.training_table(clean_orders_table(spark, folder)), path)
    return spark.read.parquet(_built_once(spark, folder, "model_training_table", build))


def _scoring(spark: SparkSession, folder: str) -> DataFrame:
    build = lambda path: write_table(tb.scoring_table(clean_orders_table(spark, folder)), path)
    return spark.read.parquet(_built_once(spark, folder, "model_scoring_table", build))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training table as a numeric matrix: imputed predictors and missing flags."""
    from buyagain.models.assemble import assemble_features as assemble

    return assemble(_training(spark, folder))


def select_rounds_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean held-out AUC per boosting round over five folds, and the chosen tree count."""
    from buyagain.models.boosted import select_rounds_cv as select

    build = lambda path: write_table(select(_training(spark, folder)).curve, path)
    return spark.read.parquet(_built_once(spark, folder, "round_curve", build))


def _saved_model(spark: SparkSession, folder: str) -> str:
    """Location of the boosted trees of the training table, their number chosen by cross-validation."""
    from buyagain.models.boosted import fit_boosted_trees as fit
    from buyagain.models.boosted import select_rounds_cv as select

    grown = None

    def tune(path: str) -> None:
        nonlocal grown
        selection = select(_training(spark, folder), with_model=True)
        write_table(selection.curve, path)
        grown = selection.model

    def build(path: str) -> None:
        curve = spark.read.parquet(_built_once(spark, folder, "round_curve", tune))
        report = fit(_training(spark, folder), curve.first()["chosen"], grown)
        report.model.write().overwrite().save(path)

    return _built_once(spark, folder, "repurchase_model", build)


def _load_model(spark: SparkSession, folder: str):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(_saved_model(spark, folder))


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on all training rows: each training customer's probability and class."""
    from buyagain.models.boosted import positive_probability

    scored = positive_probability(_load_model(spark, folder).transform(_training(spark, folder)))
    return scored.select("customer_id", "p", (F.col("p") > 0.5).cast("int").alias("prediction"))


def fit_boosted_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-learning trees, stopped early on a validation split, applied to the scoring table."""
    from buyagain.models.boosted import score
    from buyagain.models.growing import fit_boosted_holdout as fit

    return score(fit(_training(spark, folder)).model, _scoring(spark, folder))


def fit_neural_net(spark: SparkSession, folder: str) -> DataFrame:
    """A 128-32-8 network on standardised features, scoring the scoring table."""
    from buyagain.models.boosted import score
    from buyagain.models.network import fit_neural_net as fit

    return score(fit(_training(spark, folder)).model, _scoring(spark, folder))


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted boosted trees applied to the scoring table."""
    from buyagain.models.boosted import score

    return score(_load_model(spark, folder), _scoring(spark, folder))


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each predictor raised or lowered every scored customer's probability."""
    from buyagain.models.explain import explain_scores as explain

    return explain(_load_model(spark, folder), _training(spark, folder), _scoring(spark, folder))


def blend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees, slow trees and a network blended into one score for every known customer."""
    from buyagain.models import blending

    path = new_location(spark, "blended_models")
    blending.fit_blend(_training(spark, folder), blending.default_members(), path)
    scored = blending.score_blend(path, _scoring(spark, folder), cl.customer_universe(clean_orders_table(spark, folder)))
    return scored.select("customer_id", "p_boosted_trees", "p_boosted_holdout", "p_neural_net", "result")


def rescore_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved boosted-tree pipeline reloaded and applied to a freshly built scoring table."""
    from buyagain.models.boosted import score

    return score(_load_model(spark, folder), scoring_table(spark, folder))


def customer_scores_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted repurchase probability per month of first purchase, beside the observed cohort rates."""
    from buyagain.operators.analytics import customer_scores_by_cohort as by_cohort

    return by_cohort(score_customers(spark, folder), clean_orders_table(spark, folder))


def choose_estimator(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees, a network and a random forest fitted at an earlier cutoff and compared at a later one."""
    from buyagain.models.selection import choose_estimator as choose
    from buyagain.models.selection import default_candidates

    orders = clean_orders_table(spark, folder)
    fitting = write_table(tb.training_table(orders, dt.date(2013, 1, 1)), new_location(spark, "fitting_table"))
    chosen = choose(fitting, _training(spark, folder), default_candidates(fitting), new_location(spark, "estimators"))
    return chosen.comparison


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each predictor's distribution has moved between the training and the scoring table."""
    from buyagain.operators.analytics import feature_drift as drift

    return drift(_training(spark, folder), _scoring(spark, folder))


def split_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Internal nodes splitting on each feature in the fitted trees."""
    from buyagain.models.boosted import split_importance as importance

    return importance(spark, _load_model(spark, folder), _saved_model(spark, folder))


def rank_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features by split count, most used first."""
    from buyagain.models.boosted import rank_features as rank

    return rank(split_importance(spark, folder))


def repurchase_run(spark: SparkSession, folder: str) -> DataFrame:
    """The main job end to end: raw order lines to the completed, sorted score file."""
    from buyagain.plans.pipeline import repurchase_run as run

    return run(order_lines(spark, folder), new_location(spark, "repurchase_run")).scores


# ----------------------------------------------------------------------------- customer activity


def customer_base_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new, returned and lapsed customers of every day.

    The counts by day and previous purchase day are written first; the exact distinct customers of any
    range of days follow from that table alone (``operators.activity.distinct_customers``).
    """
    pairs = activity.day_pairs(activity.purchase_days(order_lines(spark, folder)))
    return activity.customer_base(write_table(pairs, new_location(spark, "customer_day_pairs")))


def goods_rebuy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, how many of its buyers buy it again within 180 days, and after how long."""
    return activity.goods_rebuy_rates(order_lines(spark, folder))
