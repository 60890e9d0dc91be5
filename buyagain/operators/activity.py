"""Who is an active customer when: the customer base day by day, lapses, and products bought again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A customer stays active for so many days, counting the day of the purchase.
ACTIVE_DAYS = 180


def purchase_days(lines: DataFrame) -> DataFrame:
    """(customer_id, day): each day on which a known customer bought something, once."""
    known = lines.where("customer_id is not null and order_pay_time is not null")
    return known.select("customer_id", F.to_date("order_pay_time").alias("day")).distinct()


def day_pairs(days: DataFrame) -> DataFrame:
    """(day, previous_day, n_customers): customers who bought on a day, by the day of their purchase before it.

    This small table answers every question about distinct customers of a range of days: see
    :func:`distinct_customers`. It holds at most one row for each pair of days.
    """
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return days.select("day", previous.alias("previous_day")).groupBy("day", "previous_day").agg(F.count("*").alias("n_customers"))


def distinct_customers(pairs: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row: the exact number of distinct customers who bought from ``first`` to ``last``.

    Each of them has one purchase day in the range whose previous one is not in it.
    """
    inside = F.col("day").between(first, last) & (F.col("previous_day").isNull() | (F.col("previous_day") < first))
    return pairs.agg(F.coalesce(F.sum(F.when(inside, F.col("n_customers"))), F.lit(0)).alias("n_customers"))


def customer_base(pairs: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """(day, n_active, n_new, n_returned, n_lapsed) for every calendar day from the first to the last purchase.

    New customers buy for the first time, returned ones after having lapsed. A customer lapses on the day
    that is ``active_days`` after a purchase without another one in between or on that day.
    """
    away = F.datediff("day", "previous_day")
    n = F.col("n_customers")
    came = pairs.groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("previous_day").isNull(), n)), F.lit(0)).alias("n_new"),
        F.coalesce(F.sum(F.when(away > active_days, n)), F.lit(0)).alias("n_returned"),
    )
    # Those who bought on a day, without those who bought again in time.
    bought = pairs.select("day", n.alias("n"))
    again = pairs.where(away <= active_days).select(F.col("previous_day").alias("day"), (-n).alias("n"))
    lapsed = bought.unionByName(again).groupBy(F.date_add("day", active_days).alias("day")).agg(F.sum("n").alias("n_lapsed"))
    span = pairs.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    daily = calendar.join(came, "day", "left").join(lapsed, "day", "left").fillna(0)
    # One row per calendar day.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active = F.sum(F.col("n_new") + F.col("n_returned") - F.col("n_lapsed")).over(running)
    return daily.select("day", active.alias("n_active"), "n_new", "n_returned", "n_lapsed")


def goods_rebuy_rates(lines: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Per product: its buyers, those followed for the whole horizon, and how many of these bought it again in time.

    A buyer's second purchase is the next strictly later pay time of the same product. ``median_days`` is
    over the buyers who came back in time.
    """
    known = lines.where("customer_id is not null and order_pay_time is not null")
    times = known.select("goods_id", "customer_id", "order_pay_time").distinct()
    order = Window.partitionBy("goods_id", "customer_id").orderBy("order_pay_time")
    two = times.withColumn("_k", F.row_number().over(order)).where("_k <= 2")
    buyers = two.groupBy("goods_id", "customer_id").agg(
        F.to_date(F.min("order_pay_time")).alias("first"), F.to_date(F.max(F.when(F.col("_k") == 2, F.col("order_pay_time")))).alias("second")
    )
    latest = known.agg(F.to_date(F.max("order_pay_time"))).scalar()
    followed = F.col("first") <= F.date_sub(latest, horizon_days)
    days = F.datediff("second", "first")
    back = followed & (days <= horizon_days)
    rates = buyers.withColumns({"_followed": followed, "_back": back, "_days": days}).groupBy("goods_id").agg(
        F.count("*").alias("n_buyers"),
        F.count_if("_followed").alias("n_followed"),
        F.count_if("_back").alias("n_rebought"),
        F.median(F.when(F.col("_back"), F.col("_days"))).alias("median_days"),
    )
    rate = F.try_divide(F.col("n_rebought").cast("double"), F.col("n_followed")).alias("rebuy_rate")
    return rates.select("goods_id", "n_buyers", "n_followed", "n_rebought", rate, "median_days")
