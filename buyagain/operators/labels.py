"""Time windows and the repurchase label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_CUTOFF = dt.date(2013, 6, 30)
SCORE_CUTOFF = dt.date(2013, 12, 31)
HORIZON_DAYS = 180


def time_split(
    orders: DataFrame,
    cutoff: dt.date = TRAIN_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    score_cutoff: dt.date = SCORE_CUTOFF,
) -> DataFrame:
    """Flag each order's windows by comparing dates: training history, label window, scoring history.

    A null pay date is in no window.
    """
    d = F.col("order_pay_date")
    end = F.date_add(F.lit(cutoff), horizon_days)
    return orders.select(
        "order_id",
        "customer_id",
        "order_pay_date",
        F.coalesce(d <= F.lit(cutoff), F.lit(False)).alias("in_train_history"),
        F.coalesce((d > F.lit(cutoff)) & (d <= end), F.lit(False)).alias("in_label_window"),
        F.coalesce(d <= F.lit(score_cutoff), F.lit(False)).alias("in_score_history"),
    )


def label_repurchase(
    orders: DataFrame, cutoff: dt.date = TRAIN_CUTOFF, horizon_days: int | None = HORIZON_DAYS
) -> DataFrame:
    """1 for customers with a history order who also bought within ``horizon_days`` after the cutoff.

    One aggregate over the orders up to the end of the label window: no join
    and no collected key list.  ``horizon_days=None`` leaves the window open.
    """
    d = F.col("order_pay_date")
    in_hist = d <= F.lit(cutoff)
    in_window = d > F.lit(cutoff)
    scoped = orders.where(d.isNotNull() & F.col("customer_id").isNotNull())
    if horizon_days is not None:
        scoped = scoped.where(d <= F.date_add(F.lit(cutoff), horizon_days))
    return (
        scoped.groupBy("customer_id")
        .agg(F.count_if(in_hist).alias("_hist"), F.max(in_window.cast("int")).alias("label"))
        .where(F.col("_hist") > 0)
        .select("customer_id", F.col("label").cast("int"))
    )


def label_rate(labels: DataFrame, label: str = "label") -> DataFrame:
    """One row: rows, positives and their share (null when there are no rows)."""
    return labels.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
    ).withColumn("positive_rate", F.try_divide(F.col("n_pos").cast("double"), F.col("n_rows")))
