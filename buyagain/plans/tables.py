"""From the raw order log to clean orders and per-customer feature tables.

``prepare_orders`` is the only place the log is cleaned; everything downstream
reads its written result, so the deduplication and the file-order fills run
once however many windows and tables are built from it.

Feature tables come in two flavours.  The default one avoids the defects of
a naive build: cadence from history only (the whole-log cadence reveals
the label), a label window of exactly ``horizon_days`` days, one recency anchor,
and gender indicators by value with the categories fitted on training rows.
``training_table_compat`` and ``scoring_table_compat`` keep those defects, for
comparing against figures that were produced with them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyagain.functions.columns import listing_days
from buyagain.operators import features as fb
from buyagain.operators.cadence import whole_log_cadence
from buyagain.operators.cleaning import dedup_first, fill_constant, fill_in_order
from buyagain.operators.encoding import label_encode, one_hot
from buyagain.operators.labels import HORIZON_DAYS, SCORE_CUTOFF, TRAIN_CUTOFF
from buyagain.schema import ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, ORDER_LINE_COLUMNS

# Order columns with the order id first, as the order-level tables present them.
ORDER_COLUMNS = ["order_id", "line_seq", *ORDER_LINE_COLUMNS[2:]]
CLEAN_ORDER_COLUMNS = [
    *ORDER_COLUMNS[:6],
    "order_pay_date",
    *ORDER_COLUMNS[6:],
    "goods_time",
    "order_count",
    "gap_days_sum",
    "gap_days_per_order",
    "order_pay_date_1",
    "order_pay_date_2",
    "order_pay_date_3",
    "min_time_point",
    "max_time_point",
]

FEATURE_COLUMNS = [
    "gap_days_sum",
    "gap_days_per_order",
    "order_count",
    "goods_price_max",
    "goods_price_min",
    "goods_price_mean",
    "recency_days",
    "order_total_discount_max",
    "order_total_discount_sum",
    "order_total_discount_mean",
    "count_is_customer_rate_0",
    "count_is_customer_rate_1",
    "count_goods_has_discount_0",
    "count_goods_has_discount_1",
    "goods_time_sum",
    "order_total_num_sum",
    "count_goods_status_1",
    "count_goods_status_2",
]
GENDER_COLUMNS = [f"customer_gender_{v}" for v in fb.GENDER_CODES]
# The compat encoder ranks the texts '0', '1', '2' and 'nan': four indicator columns.
COMPAT_GENDER_COLUMNS = [f"customer_gender_{k}" for k in range(len(fb.GENDER_CODES) + 1)]


def deduplicated_orders(lines: DataFrame) -> DataFrame:
    """One row per order, its first line in file order; missing review flags and line amounts become 0."""
    return fill_constant(dedup_first(lines, ("order_id",), "line_seq"))


def fill_orders(orders: DataFrame) -> DataFrame:
    """Deduplicated orders with filled customer attributes and derived columns, null customers dropped.

    Attributes are filled forward in file order across customer boundaries;
    provinces and cities still missing are filled backwards.  Null customers
    feed the fills and are dropped after them.
    """
    filled = fill_in_order(orders, ATTRIBUTE_COLUMNS, BACKFILL_COLUMNS, "line_seq")
    return filled.where(F.col("customer_id").isNotNull()).withColumns(
        {
            "order_pay_date": F.to_date("order_pay_time"),
            "goods_time": listing_days("goods_list_time", "goods_delist_time"),
        }
    )


def clean_orders(lines: DataFrame) -> DataFrame:
    """Deduplicate, fill and derive per-order columns, without the per-customer cadence."""
    return fill_orders(deduplicated_orders(lines))


def prepare_orders(lines: DataFrame, stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Clean orders with each customer's whole-log cadence, first purchase dates and horizon dates.

    ``stage`` materialises a named intermediate table (for example with
    :func:`buyagain.sources.tables.write_table` to a shared folder).  The
    deduplicated orders pass through it, so the log is scanned and deduplicated
    once, and so does the cadence table: adaptive execution can split a very
    large customer in the final join only if the other side is a written table.
    """
    stage = stage or (lambda df, name: df)
    orders = stage(deduplicated_orders(lines), "deduplicated_orders")
    cadence = stage(whole_log_cadence(orders.where(F.col("customer_id").isNotNull())), "customer_cadence")
    return fill_orders(orders).join(cadence, on="customer_id", how="left").select(*CLEAN_ORDER_COLUMNS)


def _feature_aggregate(
    orders: DataFrame,
    cutoffs: Sequence[dt.date],
    horizon_days: int | None,
    with_label: bool,
    whole_log_cadence: bool,
) -> DataFrame:
    """Per cutoff and customer: history features, history gender mode and (optionally) the label.

    One group-by builds everything but the number of purchases.  That distinct
    count reads two columns in an aggregate of its own; beside the features it
    would give every pay time a full set of their buffers to shuffle.
    """
    d = F.col("order_pay_date")

    def counts_for(cutoff: dt.date) -> Column:
        if with_label and horizon_days is None:
            return F.lit(True)
        return d <= (F.date_add(F.lit(cutoff), horizon_days) if with_label else F.lit(cutoff))

    scoped = orders.where(d.isNotNull() & F.col("customer_id").isNotNull() & counts_for(max(cutoffs)))
    if len(cutoffs) == 1:
        scoped = scoped.withColumn("cutoff_date", F.lit(cutoffs[0]))
    else:
        windows = F.array_compact(F.array(*[F.when(counts_for(c), F.lit(c)) for c in cutoffs]))
        scoped = scoped.withColumn("cutoff_date", F.explode(windows))
    keys = ["cutoff_date", "customer_id"]
    in_hist = d <= F.col("cutoff_date")
    cond = in_hist if with_label else None
    blocks = [
        *fb.order_count_block(cond),
        *fb.price_block(cond),
        *fb.date_range_block(cond),
        *fb.discount_block(cond),
        *fb.value_counts_block("is_customer_rate", (0, 1), cond),
        *fb.value_counts_block("goods_has_discount", (0, 1), cond),
        *fb.listing_days_block(cond),
        *fb.quantity_block(cond),
        *fb.value_counts_block("goods_status", (1, 2), cond),
        *fb.mode_block("customer_gender", cond, "gender_mode"),
    ]
    if with_label:
        blocks.append(F.max((~in_hist).cast("int")).alias("label"))
    if whole_log_cadence:
        blocks += [F.max(c).alias(c) for c in ("gap_days_sum", "gap_days_per_order")]
        out = scoped.groupBy(*keys).agg(*blocks)
    else:
        purchases = scoped.where(in_hist).groupBy(*keys).agg(F.count_distinct("order_pay_time").alias("_purchases"))
        gap_sum = F.datediff("last_pay_date", "first_pay_date") + F.col("_purchases") - F.lit(1)
        out = scoped.groupBy(*keys).agg(*blocks).join(purchases, keys, "left").withColumns(
            {
                "gap_days_sum": gap_sum.cast("long"),
                "gap_days_per_order": F.try_divide(gap_sum.cast("double"), F.col("order_count")),
            }
        )
    return out.where(F.col("order_count") > 0) if with_label else out


def _features_at(orders: DataFrame, cutoffs: Sequence[dt.date], horizon_days: int | None, with_label: bool) -> DataFrame:
    agg = _feature_aggregate(orders, cutoffs, horizon_days, with_label, whole_log_cadence=False)
    recency = fb.recency(agg, F.col("cutoff_date")).alias("recency_days")
    cols = [recency if c == "recency_days" else F.col(c) for c in FEATURE_COLUMNS]
    label = [F.col("label").cast("int")] if with_label else []
    return agg.select("cutoff_date", "customer_id", *cols, "gender_mode", *label)


def history_features(
    orders: DataFrame,
    cutoff: dt.date,
    horizon_days: int | None = HORIZON_DAYS,
    with_label: bool = True,
) -> DataFrame:
    """Features of every customer with a history order on or before ``cutoff`` (default rules).

    Columns: customer_id, the 18 numeric features, ``gender_mode`` and, with
    ``with_label``, the label for a purchase after the cutoff within
    ``horizon_days`` days.  Encode the mode with :func:`gender_indicators`.
    """
    return _features_at(orders, [cutoff], horizon_days, with_label).drop("cutoff_date")


def gender_indicators(features: DataFrame, allowed: Sequence[int] | None = None) -> DataFrame:
    """Replace ``gender_mode`` by one indicator per gender code; unseen or missing modes give zeros."""
    cols = [c for c in features.columns if c not in ("gender_mode", "label")]
    flags = fb.indicator_flags(F.col("gender_mode"), fb.GENDER_CODES, "customer_gender", allowed)
    tail = [F.col("label")] if "label" in features.columns else []
    return features.select(*cols, *flags, *tail)


def gender_categories(training: DataFrame) -> list[int]:
    """Fit the gender encoder: the distinct non-null modes of the training table.

    The vocabulary is at most the gender domain, so it is collected like any
    fitted encoder's vocabulary.
    """
    rows = training.where(F.col("gender_mode").isin(*fb.GENDER_CODES)).select("gender_mode").distinct().collect()
    return sorted(int(r[0]) for r in rows)


def training_table(orders: DataFrame, cutoff: dt.date = TRAIN_CUTOFF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Training rows at ``cutoff``: history-only features, gender by value and the horizon label."""
    return gender_indicators(history_features(orders, cutoff, horizon_days, with_label=True))


def scoring_table(
    orders: DataFrame,
    cutoff: dt.date = SCORE_CUTOFF,
    categories: Sequence[int] | None = None,
    train_cutoff: dt.date = TRAIN_CUTOFF,
) -> DataFrame:
    """Scoring rows at ``cutoff``: as the training table, no label; genders outside ``categories`` give zeros.

    ``categories`` is the gender vocabulary fitted on the training table; when
    omitted it is fitted here from the training history at ``train_cutoff``.
    """
    if categories is None:
        categories = gender_categories(history_features(orders, train_cutoff, None, with_label=False))
    return gender_indicators(history_features(orders, cutoff, None, with_label=False), categories)


def _compat_table(orders: DataFrame, cutoff: dt.date, with_label: bool, anchor: DataFrame | None) -> DataFrame:
    agg = _feature_aggregate(orders, [cutoff], None, with_label, whole_log_cadence=True)
    # ``anchor`` is a one-row, one-column aggregate used as a scalar subquery: Spark computes it once.
    recency_anchor = F.lit(cutoff) if anchor is None else anchor.scalar()
    neither = (F.col("count_goods_status_1") + F.col("count_goods_status_2")) == 0
    agg = agg.withColumns(
        {
            "count_goods_status_1": F.when(~neither, F.col("count_goods_status_1")),
            "count_goods_status_2": F.when(~neither, F.col("count_goods_status_2")),
        }
    )
    encoded = label_encode(agg, "gender_mode", "_gender_text", "_gender_code")
    cols = [
        "customer_id",
        *[
            (F.datediff(recency_anchor, F.col("last_pay_date")) + F.lit(1)).cast("int").alias(c)
            if c == "recency_days"
            else F.col(c)
            for c in FEATURE_COLUMNS
        ],
        *one_hot(F.col("_gender_code"), len(COMPAT_GENDER_COLUMNS), "customer_gender"),
    ]
    if with_label:
        cols.append(F.col("label").cast("int"))
    return encoded.select(*cols)


def training_table_compat(orders: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """The compatibility training table, defects included, for comparing with figures built that way.

    Whole-log cadence (a label leak), an open-ended label window, recency from
    the first pay date after the cutoff, null status counts for customers with
    neither status, and gender codes ranked on this table.
    """
    first_after = orders.where(F.col("order_pay_date") > F.lit(cutoff)).agg(F.min("order_pay_date").alias("_anchor"))
    return _compat_table(orders, cutoff, True, first_after)


def scoring_table_compat(orders: DataFrame, cutoff: dt.date = SCORE_CUTOFF) -> DataFrame:
    """The compatibility scoring table: whole-log cadence and an encoder refitted on this table."""
    return _compat_table(orders, cutoff, False, None)


def backtest_training_tables(orders: DataFrame, cutoffs: Sequence[dt.date], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Training tables at several cutoffs stacked with a ``cutoff_date`` column; all share gender columns.

    Every order is counted for each cutoff whose history or label window holds
    it, so the orders are not read again for every cutoff.
    """
    return gender_indicators(_features_at(orders, cutoffs, horizon_days, with_label=True))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out
