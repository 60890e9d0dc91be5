"""Reports over the order log: data quality, cohorts, approximate dashboards and the leak audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyagain.operators.cadence import HORIZON_DAYS, purchase_sequence


def order_log_quality(raw: DataFrame) -> DataFrame:
    """Count each kind of dirt in the raw log (NaN not yet turned into null): one row per check.

    One aggregate per key (line, order, customer) serves all checks on that key.
    """
    nan_cells = sum(F.count_if(F.isnan(c)) for c in ("goods_price", "order_total_discount", "order_detail_amount"))
    lines = raw.groupBy("line_seq").agg(
        (F.count(F.lit(1)) - 1).alias("_copies"),
        nan_cells.alias("_nan"),
        F.max(F.col("goods_delist_time") < F.col("goods_list_time")).alias("_negative"),
        F.max(F.datediff("batch_date", F.to_date("order_pay_time")) > 1).alias("_late"),
    )
    orders = raw.groupBy("order_id").agg(
        (F.min("line_seq") < F.max("line_seq")).alias("_several"),
        F.max(F.col("customer_id").isNull()).alias("_no_customer"),
        F.max(F.col("order_pay_time").isNull()).alias("_no_time"),
    )
    genders = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        (F.min("customer_gender") < F.max("customer_gender")).alias("_several")
    )

    def checks(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        one_row = df.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(name) for name, n in counts.items()])
        return one_row.select(
            F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name in counts]))
        )

    of_lines = {
        "repeated_lines": F.sum("_copies"),
        "nan_values": F.sum("_nan"),
        "negative_listing_lines": F.count_if("_negative"),
        "late_lines": F.count_if("_late"),
    }
    of_orders = {
        "multi_line_orders": F.count_if("_several"),
        "null_customer_orders": F.count_if("_no_customer"),
        "null_pay_time_orders": F.count_if("_no_time"),
    }
    of_customers = {"customers_with_several_genders": F.count_if("_several")}
    return checks(lines, of_lines).union(checks(orders, of_orders)).union(checks(genders, of_customers))


def first_two_purchases(orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer: first_pay_date, and second_pay_date of the earliest strictly later pay time, null if none.

    Only each customer's two smallest distinct pay times matter; ``dense_rank()
    <= 2`` lets Spark keep at most those per task before the shuffle, so a very
    large customer costs no more than a small one.
    """
    ts = F.col("order_pay_time")
    w = Window.partitionBy(key).orderBy(ts)
    top = (
        orders.where(F.col(key).isNotNull() & ts.isNotNull())
        .select(key, "order_pay_time")
        .withColumn("_k", F.dense_rank().over(w))
        .where(F.col("_k") <= 2)
    )
    return top.groupBy(key).agg(
        F.to_date(F.min(ts)).alias("first_pay_date"),
        F.to_date(F.min(F.when(F.col("_k") == 2, ts))).alias("second_pay_date"),
    )


def repurchase_labels(orders: DataFrame, horizon_days: int = HORIZON_DAYS, key: str = "customer_id") -> DataFrame:
    """Per customer: first purchase date, the date of the next later purchase if within the horizon, and a flag."""
    within = F.col("second_pay_date") <= F.date_add("first_pay_date", horizon_days)
    repurchase = F.when(within, F.col("second_pay_date"))
    return first_two_purchases(orders, key).select(
        key,
        "first_pay_date",
        repurchase.alias("repurchase_date"),
        repurchase.isNotNull().cast("int").alias("repurchased_180"),
    )


def repurchase_curve(orders: DataFrame) -> DataFrame:
    """Share of customers who bought again within so many days of their first purchase (Kaplan-Meier).

    A customer without a second purchase counts as followed until the log's
    last pay date and leaves the estimate there.  One row per number of days on
    which somebody bought again; customers are reduced to counts per day first,
    so the running products see at most one row per day the log spans.
    """
    last = orders.agg(F.max("order_pay_date")).scalar()
    days = F.datediff(F.coalesce("second_pay_date", last), "first_pay_date")
    per_day = first_two_purchases(orders).withColumn("days", days).groupBy("days").agg(
        F.count(F.lit(1)).alias("_n"), F.count("second_pay_date").alias("n_repurchased")
    )
    onward = Window.orderBy(F.desc("days"))
    at_risk = per_day.withColumn("n_at_risk", F.sum("_n").over(onward)).where("n_repurchased > 0")
    # The product as a sum of logarithms; it is 0 from the day on which everybody at risk buys.
    kept = 1 - F.col("n_repurchased") / F.col("n_at_risk")
    upto = Window.orderBy("days")
    product = F.when(F.min(kept).over(upto) == 0, 0.0).otherwise(F.exp(F.sum(F.log(kept)).over(upto)))
    return at_risk.select("days", "n_at_risk", "n_repurchased", (1 - product).alias("repurchase_prob"))


def customer_scores_by_cohort(scores: DataFrame, orders: DataFrame) -> DataFrame:
    """Scored customers and their mean score per month of first purchase; customers without a score are left out."""
    first = orders.where("customer_id is not null").groupBy("customer_id").agg(F.min("order_pay_date").alias("_first"))
    return (
        scores.join(first, "customer_id")
        .groupBy(F.trunc("_first", "month").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("n_customers"), F.avg("result").alias("mean_result"))
    )


def feature_drift(training: DataFrame, scoring: DataFrame, digits: int = 6) -> DataFrame:
    """Per shared predictor: shares missing, means, and the Kolmogorov-Smirnov distance of the two tables.

    Rows are counted per (feature, value) before anything is ordered.  Each
    feature's values are cut into blocks at approximate quantiles, running counts
    are taken within a block and the totals of the blocks before it are added;
    where the cuts fall does not change the result.
    """
    features = [c for c in training.columns if c in scoring.columns and c not in ("customer_id", "label")]

    def long(table: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features]
        counts = table.select(F.inline(F.array(*cells))).groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("feature", "v", *[(F.col("n") if s == side else F.lit(0)).alias(s) for s in ("t", "s")])

    counts = long(training, "t").unionByName(long(scoring, "s"))
    known = F.col("v").isNotNull()
    mean = lambda side: F.try_divide(F.sum(F.col("v") * F.col(side)), F.sum(F.when(known, F.col(side))))
    missing = lambda side: F.try_divide(F.sum(F.when(known, 0).otherwise(F.col(side))), F.sum(side))
    summary = counts.groupBy("feature").agg(
        missing("t").alias("missing_train"),
        missing("s").alias("missing_score"),
        mean("t").alias("mean_train"),
        mean("s").alias("mean_score"),
        F.sum(F.when(known, F.col("t"))).alias("_t"),
        F.sum(F.when(known, F.col("s"))).alias("_s"),
    )
    values = counts.where(known).groupBy("feature", F.round("v", digits).alias("v")).agg(
        F.sum("t").alias("t"), F.sum("s").alias("s")
    )
    cuts = values.groupBy("feature").agg(F.percentile_approx("v", [i / 256 for i in range(1, 256)]).alias("_cuts"))
    block = F.size(F.filter("_cuts", lambda cut: cut < F.col("v")))
    values = values.join(cuts, "feature").select("feature", block.alias("_block"), "v", "t", "s")
    in_block = Window.partitionBy("feature", "_block").orderBy("v")
    earlier = Window.partitionBy("feature").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = values.groupBy("feature", "_block").agg(F.sum("t").alias("_bt"), F.sum("s").alias("_bs")).select(
        "feature", "_block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_bt", "_bs")]
    )
    running = values.select("feature", "_block", *[F.sum(c).over(in_block).alias(c) for c in ("t", "s")])
    running = running.join(before, ["feature", "_block"]).select(
        "feature", (F.col("t") + F.col("_bt")).alias("t"), (F.col("s") + F.col("_bs")).alias("s")
    )
    gap = F.abs(F.try_divide(F.col("t"), F.col("_t")) - F.try_divide(F.col("s"), F.col("_s")))
    ks = running.join(summary, "feature").groupBy("feature").agg(F.max(gap).alias("ks"))
    return summary.join(ks, "feature", "left").select(
        "feature", "missing_train", "missing_score", "mean_train", "mean_score", "ks"
    )


def cohort_repurchase_rates(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Share of customers buying again within the horizon of their first purchase, by month of first purchase."""
    labels = repurchase_labels(orders, horizon_days)
    return (
        labels.groupBy(F.trunc("first_pay_date", "month").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("repurchased_180") == 1).alias("n_repurchased"))
        .withColumn("repurchase_rate", F.try_divide(F.col("n_repurchased").cast("double"), F.col("n_customers")))
    )


def approx_distinct_customers_monthly(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pay month: exact distinct orders and a HyperLogLog++ estimate of distinct customers."""
    paid = lines.where(F.col("order_pay_time").isNotNull())
    month = F.trunc(F.to_date("order_pay_time"), "month").alias("pay_month")
    # Apart, because an exact distinct count beside the sketch would give every order a sketch of its own.
    orders = paid.groupBy(month).agg(F.count_distinct("order_id").alias("n_orders"))
    customers = paid.groupBy(month).agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    return orders.join(customers, "pay_month")


def approx_gap_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of gaps between consecutive purchases, with the exact count."""
    gaps = purchase_sequence(orders).where(F.col("gap_days") > 0)
    # Every purchase but a customer's last has a next purchase, and only those have a gap above 0.
    q = F.percentile_approx("gap_days", [0.5, 0.9, 0.99], accuracy)
    return gaps.agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")).select(
        "n_gaps",
        F.col("_q")[0].cast("int").alias("gap_p50"),
        F.col("_q")[1].cast("int").alias("gap_p90"),
        F.col("_q")[2].cast("int").alias("gap_p99"),
    )


def leak_audit(table: DataFrame) -> DataFrame:
    """How often the whole-log cadence recovers the label: lifetime orders above history orders means 1."""
    # The sum over the mean is a whole number of orders but for the last bits.
    lifetime = F.round(F.try_divide(F.col("gap_days_sum").cast("double"), F.col("gap_days_per_order")))
    rule = F.when((F.col("gap_days_per_order") > 0) & (lifetime > F.col("order_count")), 1).otherwise(0)
    return (
        table.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(rule == F.col("label")).alias("n_match"))
        .withColumn("match_rate", F.try_divide(F.col("n_match").cast("double"), F.col("n_rows")))
    )


# Lower edges of the gap histogram bins in plain days between purchases: same or next day, within a week, two weeks, a month,
# two months, a quarter, half a year, a year, and longer.
GAP_BIN_EDGES = (0, 2, 8, 15, 31, 61, 91, 181, 366)


def gap_days_histogram(orders: DataFrame, edges: tuple[int, ...] = GAP_BIN_EDGES) -> DataFrame:
    """Exact counts of gaps between consecutive purchases per bin, with each bin's share of all gaps.

    One row per bin: ``bin_lower`` and ``bin_upper`` in days (upper null for
    the last, open bin), ``n_gaps`` and ``share``.  Bins come from a fixed
    edge list, so binning is a single global aggregate of per-bin counts.
    """
    gaps = purchase_sequence(orders).where(F.col("gap_days") > 0)
    days = F.col("gap_days") - 1  # gaps carry one day more than the dates are apart
    bin_index = F.lit(0)
    for i, edge in enumerate(edges[1:], start=1):
        bin_index = F.when(days >= edge, F.lit(i)).otherwise(bin_index)
    counts = gaps.agg(*[F.count_if(bin_index == i).alias(f"b{i}") for i in range(len(edges))])
    total = sum(F.col(f"b{i}") for i in range(len(edges)))
    rows = F.array(
        *[
            F.struct(
                F.lit(lo).alias("bin_lower"),
                F.lit(edges[i + 1] - 1 if i + 1 < len(edges) else None).cast("int").alias("bin_upper"),
                F.col(f"b{i}").alias("n_gaps"),
                F.try_divide(F.col(f"b{i}").cast("double"), total).alias("share"),
            )
            for i, lo in enumerate(edges)
        ]
    )
    return counts.select(F.inline(rows))
