"""Per-customer feature blocks over an order history.

Each block is a list of aggregate expressions, so any selection of blocks runs
as ONE ``groupBy(customer).agg(...)``: one shuffle of partial aggregates, with
map-side combining, instead of one group-by and one join per block.  Every
block takes an optional condition; rows outside it count nowhere, which lets a
single pass build history features and the label window side by side.

Missing money values have been turned into null before, so ``max``/``avg``
skip them.  Sums of nothing are 0, not null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gender codes of the customer record.
GENDER_CODES = (0, 1, 2)
# Value ranges of the categorical order columns counted by ``category_counts``.
CATEGORY_VALUES = {
    "member_status": (1, 2, 3),
    "is_member_actived": (0, 1),
    "customer_gender": (0, 1, 2),
    "order_detail_status": (1, 2, 3, 4, 5, 6),
    "order_status": (1, 2, 3, 4, 5, 6),
}


def _v(c: str, cond: Column | None) -> Column:
    return F.col(c) if cond is None else F.when(cond, F.col(c))


def _n(cond: Column | None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def order_count_block(cond: Column | None = None) -> list[Column]:
    return [_n(cond).alias("order_count")]


def price_block(cond: Column | None = None) -> list[Column]:
    p = _v("goods_price", cond)
    return [F.max(p).alias("goods_price_max"), F.min(p).alias("goods_price_min"), F.avg(p).alias("goods_price_mean")]


def date_range_block(cond: Column | None = None) -> list[Column]:
    d = _v("order_pay_date", cond)
    return [F.min(d).alias("first_pay_date"), F.max(d).alias("last_pay_date")]


def discount_block(cond: Column | None = None) -> list[Column]:
    d = _v("order_total_discount", cond)
    return [
        F.max(d).alias("order_total_discount_max"),
        F.coalesce(F.sum(d), F.lit(0.0)).alias("order_total_discount_sum"),
        F.avg(d).alias("order_total_discount_mean"),
    ]


def listing_days_block(cond: Column | None = None) -> list[Column]:
    return [F.coalesce(F.sum(_v("goods_time", cond)), F.lit(0.0)).alias("goods_time_sum")]


def quantity_block(cond: Column | None = None) -> list[Column]:
    return [F.coalesce(F.sum(_v("order_total_num", cond)), F.lit(0)).cast("long").alias("order_total_num_sum")]


def value_counts_block(col: str, values: Sequence[int], cond: Column | None = None) -> list[Column]:
    """``count_<col>_<v>``: orders whose ``col`` equals ``v``; nulls and other values count nowhere."""
    out = []
    for v in values:
        hit = F.col(col) == F.lit(v)
        out.append(F.count_if(hit if cond is None else (cond & hit)).alias(f"count_{col}_{v}"))
    return out


def mode_block(col: str, cond: Column | None = None, name: str | None = None) -> list[Column]:
    """Most frequent non-null value, ties to the smallest; null when all are null."""
    return [F.mode(_v(col, cond), True).alias(name or f"{col}_mode")]


def per_customer(df: DataFrame, blocks: Sequence[Column], key: str = "customer_id") -> DataFrame:
    """Run the given aggregate blocks in one group-by over non-null customers."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*blocks)


def history(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Clean orders with a pay date on or before the cutoff; null dates belong to no window."""
    return orders.where(F.col("order_pay_date") <= F.lit(cutoff))


def recency(df: DataFrame, cutoff: dt.date | Column, last_col: str = "last_pay_date") -> Column:
    anchor = F.lit(cutoff) if isinstance(cutoff, dt.date) else cutoff
    return (F.datediff(anchor, F.col(last_col)) + F.lit(1)).cast("int")


def group_mode(df: DataFrame, col: str, key: str = "customer_id", count_name: str | None = None) -> DataFrame:
    """Per key: the most frequent non-null value of ``col`` (ties to the smallest) and how often it occurs.

    Two partial aggregations: counts per (key, value), then the best count per
    key.  Keys whose values are all null keep a row with a null mode and count 0.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("_n"), (-F.col(col)).alias("_neg"))))
    out = counts.groupBy(key).agg(best.alias("_best"))
    return out.select(
        key,
        (-F.col("_best._neg")).cast(dict(df.dtypes)[col]).alias(f"{col}_mode"),
        F.coalesce(F.col("_best._n"), F.lit(0)).cast("long").alias(count_name or f"{col}_orders"),
    )


def indicator_flags(mode: Column, values: Sequence[int], prefix: str, allowed: Sequence[int] | None = None) -> list[Column]:
    """``<prefix>_<v>`` = 1 when the mode equals v (and v is allowed), else 0; a null mode gives all zeros."""
    out = []
    for v in values:
        if allowed is not None and v not in allowed:
            out.append(F.lit(0).alias(f"{prefix}_{v}"))
        else:
            out.append(F.coalesce((mode == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}_{v}"))
    return out


def merge_counts(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Full outer merge of two per-customer count tables; the side that lacks a customer gives 0."""
    merged = left.join(right, on=key, how="full")
    counts = [c for c in merged.columns if c != key]
    return merged.fillna(0, subset=counts)
