"""Purchase sequence and cadence per customer.

A *purchase* is every order of a customer sharing one exact pay time; the
customer's k-th purchase is its k-th smallest distinct pay time.  A gap is the
number of calendar days to the next purchase plus one, so two purchases on one
day are one day apart, and the last purchase has gap 0.

A customer can hold a large share of the log, so nothing here runs one window
over all of a customer's rows.  Ranks are built per (customer, pay date) and
offset by a per-customer running count over days, a table with at most one row
per active day.  Whole-log totals use a closed form instead of summed windows:
the gaps of a customer add up to (last date - first date) + purchases - 1.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed end of the scoring horizon: 2014-01-01 plus 180 days.
SCORING_HORIZON_START = dt.date(2014, 1, 1)
HORIZON_DAYS = 180


def purchases(orders: DataFrame, key: str = "customer_id", ts: str = "order_pay_time") -> DataFrame:
    """One row per (customer, distinct non-null pay time) with the order first in file order."""
    return (
        orders.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key, ts)
        .agg(F.min_by("order_id", "line_seq").alias("order_id"))
    )


def purchase_sequence(orders: DataFrame, key: str = "customer_id", ts: str = "order_pay_time") -> DataFrame:
    """Number each customer's purchases 1, 2, ... and add each purchase's gap in days.

    Columns: key, purchase_no, order_pay_time, order_pay_date, order_id, gap_days.
    """
    p = purchases(orders, key, ts).withColumn("order_pay_date", F.to_date(ts))
    day_keys = [key, "order_pay_date"]

    # Rank within one customer-day; a hot customer is spread over its days.
    in_day = Window.partitionBy(*day_keys).orderBy(ts)
    ranked = p.withColumn("_in_day", F.row_number().over(in_day))

    # One row per active customer-day: purchases before it and the next active day.
    over_days = Window.partitionBy(key).orderBy("order_pay_date")
    days = (
        p.groupBy(*day_keys)
        .agg(F.count(F.lit(1)).alias("_day_n"))
        .withColumn(
            "_before",
            F.coalesce(F.sum("_day_n").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_next_date", F.lead("order_pay_date").over(over_days))
    )
    seq = ranked.join(days, on=day_keys, how="inner")
    gap = (
        F.when(F.col("_in_day") < F.col("_day_n"), F.lit(1))
        .when(F.col("_next_date").isNotNull(), F.datediff("_next_date", "order_pay_date") + F.lit(1))
        .otherwise(F.lit(0))
    )
    return seq.select(
        key,
        (F.col("_before") + F.col("_in_day")).cast("int").alias("purchase_no"),
        ts,
        "order_pay_date",
        "order_id",
        gap.cast("int").alias("gap_days"),
    )


def first_purchase(orders: DataFrame, key: str = "customer_id", ts: str = "order_pay_time") -> DataFrame:
    """Each customer's earliest order by pay time, ties broken by file order.

    A plain aggregate of the smallest (pay time, position, order) triple, so a
    hot customer is reduced map-side before any shuffle.
    """
    first = F.min(F.struct(F.col(ts), F.col("line_seq"), F.col("order_id")))
    return (
        orders.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key)
        .agg(first.alias("_first"))
        .select(
            key,
            F.col("_first.order_id").alias("order_id"),
            F.col(f"_first.{ts}").alias(ts),
            F.to_date(F.col(f"_first.{ts}")).alias("order_pay_date"),
        )
    )


def repeat_purchases(
    orders: DataFrame,
    key: str = "customer_id",
    ts: str = "order_pay_time",
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Orders strictly later than the customer's earliest pay time; every order at that instant goes.

    ``stage`` may write the table of earliest times: only against a written
    table can adaptive execution split a very large customer in the join.
    """
    dated = orders.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    earliest = stage(dated.groupBy(key).agg(F.min(ts).alias("_first_time")))
    return (
        dated.join(earliest, on=key, how="inner")
        .where(F.col(ts) > F.col("_first_time"))
        .select("order_id", key, ts)
    )


def nth_purchase_dates(orders: DataFrame, n: int = 3, key: str = "customer_id", ts: str = "order_pay_time") -> DataFrame:
    """Dates of each customer's first ``n`` purchases as columns order_pay_date_1..n, null when absent.

    ``dense_rank() <= n`` lets Spark cut every customer to its first ``n`` pay
    times inside each task before the shuffle, so a hot customer moves at most
    ``n`` distinct times per task.
    """
    w = Window.partitionBy(key).orderBy(ts)
    top = (
        orders.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .select(key, ts)
        .withColumn("_k", F.dense_rank().over(w))
        .where(F.col("_k") <= n)
    )
    return top.groupBy(key).agg(
        *[F.max(F.when(F.col("_k") == k, F.to_date(ts))).alias(f"order_pay_date_{k}") for k in range(1, n + 1)]
    )


def gap_sum_expr(ts: Column, n_orders: Column | None = None) -> tuple[Column, Column, Column]:
    """Aggregate expressions for (purchase count, summed gaps, gaps per order) over pay times ``ts``.

    The gaps of consecutive purchases add up to (last date - first date) +
    (purchases - 1), which needs no window.  ``ts`` may be a conditional
    expression; nulls count nowhere.
    """
    d = F.to_date(ts)
    n_purchases = F.count_distinct(ts)
    gap_sum = F.coalesce(F.datediff(F.max(d), F.min(d)) + n_purchases - F.lit(1), F.lit(0)).cast("long")
    per_order = F.try_divide(gap_sum.cast("double"), (n_orders if n_orders is not None else F.count(F.lit(1))))
    return n_purchases, gap_sum, per_order


def purchase_cadence(orders: DataFrame, key: str = "customer_id", ts: str = "order_pay_time") -> DataFrame:
    """Per customer over all its orders: order count, purchase count, summed gaps and gaps per order."""
    n_purchases, gap_sum, per_order = gap_sum_expr(F.col(ts))
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            n_purchases.alias("purchase_count"),
            gap_sum.alias("gap_days_sum"),
            per_order.alias("gap_days_per_order"),
        )
    )


def horizon_dates(
    orders: DataFrame,
    key: str = "customer_id",
    ts: str = "order_pay_time",
    days: int = HORIZON_DAYS,
    horizon_start: dt.date = SCORING_HORIZON_START,
) -> DataFrame:
    """Per customer: first purchase date + ``days``, and the fixed end of the scoring horizon."""
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.date_add(F.to_date(F.min(ts)), days).alias("min_time_point"))
        .withColumn("max_time_point", F.date_add(F.lit(horizon_start), days))
    )


def holdout_start(orders: DataFrame, days: int = HORIZON_DAYS, ts: str = "order_pay_time") -> DataFrame:
    """One row: the latest pay date and the start of a ``days``-long validation window ending there."""
    last = F.max(F.to_date(ts))
    return orders.agg(last.alias("last_pay_date"), F.date_sub(last, days).alias("holdout_start"))


def whole_log_cadence(orders: DataFrame, key: str = "customer_id", ts: str = "order_pay_time") -> DataFrame:
    """Per customer: cadence, first three purchase dates and both horizon dates, as attached to orders."""
    cad = orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("order_count"),
        gap_sum_expr(F.col(ts))[1].alias("gap_days_sum"),
        F.min(ts).alias("_first_time"),
    )
    cad = cad.withColumn("gap_days_per_order", F.try_divide(F.col("gap_days_sum").cast("double"), F.col("order_count")))
    nth = nth_purchase_dates(orders, 3, key, ts)
    return (
        cad.join(nth, on=key, how="left")
        .withColumn("min_time_point", F.date_add(F.to_date("_first_time"), HORIZON_DAYS))
        .withColumn("max_time_point", F.date_add(F.lit(SCORING_HORIZON_START), HORIZON_DAYS))
        .drop("_first_time")
    )
