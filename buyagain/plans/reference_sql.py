"""Reference SQL for the deterministic jobs, written for DuckDB over views named as the tables.

Each statement states what a job returns in plain SQL, in a form deliberately
different from the Spark plan: global window functions instead of blocked
fills, summed ``lead`` gaps instead of the closed-form cadence, self-joins
instead of running counts.  The tests run both and compare.
"""

from __future__ import annotations

# Order lines with NaN money turned into null.
_LINES = """
lines AS (
  SELECT * REPLACE (
    CASE WHEN isnan(order_total_discount) THEN NULL ELSE order_total_discount END AS order_total_discount,
    CASE WHEN isnan(order_detail_amount) THEN NULL ELSE order_detail_amount END AS order_detail_amount,
    CASE WHEN isnan(goods_price) THEN NULL ELSE goods_price END AS goods_price)
  FROM order_lines
)"""

_DEDUP = _LINES + """,
dedup AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_seq) AS rn_ FROM lines) WHERE rn_ = 1
)"""

_FILLED = _DEDUP + """,
filled AS (
  SELECT * REPLACE (
    coalesce(is_customer_rate, 0) AS is_customer_rate,
    coalesce(order_detail_amount, 0.0) AS order_detail_amount,
    last_value(customer_gender IGNORE NULLS) OVER up AS customer_gender,
    coalesce(last_value(customer_province IGNORE NULLS) OVER up,
             first_value(customer_province IGNORE NULLS) OVER down) AS customer_province,
    coalesce(last_value(customer_city IGNORE NULLS) OVER up,
             first_value(customer_city IGNORE NULLS) OVER down) AS customer_city,
    last_value(member_status IGNORE NULLS) OVER up AS member_status,
    last_value(is_member_actived IGNORE NULLS) OVER up AS is_member_actived)
  FROM dedup
  WINDOW up AS (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (ORDER BY line_seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""

_CLEAN = _FILLED + """,
base AS (
  SELECT *, CAST(order_pay_time AS DATE) AS order_pay_date,
         date_diff('microsecond', goods_list_time, goods_delist_time) / 86400000000.0 AS goods_time
  FROM filled WHERE customer_id IS NOT NULL
),
purch AS (
  SELECT customer_id, order_pay_time, arg_min(order_id, line_seq) AS order_id
  FROM base WHERE order_pay_time IS NOT NULL GROUP BY customer_id, order_pay_time
),
seq AS (
  SELECT customer_id, order_pay_time, CAST(order_pay_time AS DATE) AS order_pay_date, order_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_pay_time) AS INTEGER) AS purchase_no,
         lead(CAST(order_pay_time AS DATE)) OVER (PARTITION BY customer_id ORDER BY order_pay_time) AS next_date
  FROM purch
),
gaps AS (
  SELECT *, CAST(coalesce(date_diff('day', order_pay_date, next_date) + 1, 0) AS INTEGER) AS gap_days FROM seq
),
cad AS (
  SELECT b.customer_id, b.order_count,
         CAST(coalesce(g.gap_sum, 0) AS BIGINT) AS gap_days_sum,
         coalesce(g.gap_sum, 0) / b.order_count AS gap_days_per_order,
         g.d1 AS order_pay_date_1, g.d2 AS order_pay_date_2, g.d3 AS order_pay_date_3,
         g.d1 + INTERVAL 180 DAY AS min_time_point
  FROM (SELECT customer_id, count(*) AS order_count FROM base GROUP BY customer_id) b
  LEFT JOIN (SELECT customer_id, sum(gap_days) AS gap_sum,
                    max(CASE WHEN purchase_no = 1 THEN order_pay_date END) AS d1,
                    max(CASE WHEN purchase_no = 2 THEN order_pay_date END) AS d2,
                    max(CASE WHEN purchase_no = 3 THEN order_pay_date END) AS d3
             FROM gaps GROUP BY customer_id) g USING (customer_id)
),
clean AS (
  SELECT base.*, cad.order_count, cad.gap_days_sum, cad.gap_days_per_order,
         cad.order_pay_date_1, cad.order_pay_date_2, cad.order_pay_date_3,
         CAST(cad.min_time_point AS DATE) AS min_time_point, DATE '2014-06-30' AS max_time_point
  FROM base JOIN cad USING (customer_id)
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


DEDUP_FIRST_SQL = _with(_DEDUP, "SELECT order_id, line_seq, * EXCLUDE (order_id, line_seq) FROM dedup")
FILL_CONSTANT_SQL = _with(_FILLED, "SELECT order_id, is_customer_rate, order_detail_amount FROM filled")
FORWARD_FILL_SQL = _with(
    _DEDUP,
    """
SELECT order_id, line_seq,
  last_value(customer_gender IGNORE NULLS) OVER up AS customer_gender,
  last_value(customer_province IGNORE NULLS) OVER up AS customer_province,
  last_value(customer_city IGNORE NULLS) OVER up AS customer_city,
  last_value(member_status IGNORE NULLS) OVER up AS member_status,
  last_value(is_member_actived IGNORE NULLS) OVER up AS is_member_actived
FROM dedup WINDOW up AS (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)
BACKWARD_FILL_SQL = _with(_FILLED, "SELECT order_id, customer_province, customer_city FROM filled")
FORWARD_FILL_BY_CUSTOMER_SQL = _with(
    _DEDUP,
    """
SELECT order_id, customer_id,
  last_value(customer_gender IGNORE NULLS) OVER up AS customer_gender,
  last_value(customer_province IGNORE NULLS) OVER up AS customer_province,
  last_value(customer_city IGNORE NULLS) OVER up AS customer_city,
  last_value(member_status IGNORE NULLS) OVER up AS member_status,
  last_value(is_member_actived IGNORE NULLS) OVER up AS is_member_actived
FROM dedup WHERE customer_id IS NOT NULL
WINDOW up AS (PARTITION BY customer_id ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)
CUSTOMER_UNIVERSE_SQL = "SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL\n"
PROFILE_LOG_SQL = """
SELECT count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       min(order_pay_time) AS first_pay_time, max(order_pay_time) AS last_pay_time, 24 AS n_columns
FROM order_lines
"""
LISTING_DAYS_SQL = """
SELECT DISTINCT line_seq,
       date_diff('microsecond', goods_list_time, goods_delist_time) / 86400000000.0 AS listing_days
FROM order_lines
"""
PREPARE_ORDERS_SQL = _with(
    _CLEAN,
    """
SELECT order_id, line_seq, order_detail_id, customer_id, goods_id, order_pay_time, order_pay_date,
  order_total_num, order_total_discount, order_detail_goods_num, order_detail_amount, is_customer_rate,
  customer_gender, customer_province, customer_city, member_status, is_member_actived, goods_price,
  goods_status, goods_has_discount, goods_list_time, goods_delist_time, order_status, order_detail_status,
  batch_date, goods_time, order_count, gap_days_sum, gap_days_per_order, order_pay_date_1, order_pay_date_2,
  order_pay_date_3, min_time_point, max_time_point
FROM clean""",
)
FIRST_PURCHASE_SQL = _with(
    _CLEAN,
    """
SELECT customer_id, order_id, order_pay_time, order_pay_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_pay_time, line_seq) AS r
  FROM clean WHERE order_pay_time IS NOT NULL) WHERE r = 1""",
)
REPEAT_PURCHASES_SQL = _with(
    _CLEAN,
    """
SELECT c.order_id, c.customer_id, c.order_pay_time FROM clean c
WHERE c.order_pay_time > (SELECT min(x.order_pay_time) FROM clean x WHERE x.customer_id = c.customer_id)""",
)
PURCHASE_SEQUENCE_SQL = _with(_CLEAN, "SELECT customer_id, purchase_no, order_pay_time, order_pay_date, order_id FROM seq")
NTH_PURCHASE_DATES_SQL = _with(
    _CLEAN,
    """
SELECT customer_id,
  max(CASE WHEN purchase_no = 1 THEN order_pay_date END) AS order_pay_date_1,
  max(CASE WHEN purchase_no = 2 THEN order_pay_date END) AS order_pay_date_2,
  max(CASE WHEN purchase_no = 3 THEN order_pay_date END) AS order_pay_date_3
FROM seq GROUP BY customer_id""",
)
PURCHASE_GAPS_SQL = _with(_CLEAN, "SELECT customer_id, purchase_no, order_pay_date, gap_days FROM gaps")
PURCHASE_CADENCE_SQL = _with(
    _CLEAN,
    """
SELECT b.customer_id, b.order_count, coalesce(p.n, 0) AS purchase_count,
  CAST(coalesce(g.s, 0) AS BIGINT) AS gap_days_sum, coalesce(g.s, 0) / b.order_count AS gap_days_per_order
FROM (SELECT customer_id, count(*) AS order_count FROM base GROUP BY customer_id) b
LEFT JOIN (SELECT customer_id, count(*) AS n FROM purch GROUP BY customer_id) p USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(gap_days) AS s FROM gaps GROUP BY customer_id) g USING (customer_id)""",
)
HORIZON_DATES_SQL = _with(
    _CLEAN,
    """
SELECT customer_id, CAST(min(order_pay_date) + INTERVAL 180 DAY AS DATE) AS min_time_point,
       DATE '2014-06-30' AS max_time_point
FROM clean GROUP BY customer_id""",
)
ATTACH_CADENCE_SQL = _with(
    _CLEAN,
    """
SELECT order_id, customer_id, order_pay_date_1, order_pay_date_2, order_pay_date_3, min_time_point,
       max_time_point, order_count, gap_days_sum, gap_days_per_order FROM clean""",
)
HOLDOUT_START_SQL = _with(
    _CLEAN,
    """
SELECT max(order_pay_date) AS last_pay_date, CAST(max(order_pay_date) - INTERVAL 180 DAY AS DATE) AS holdout_start
FROM clean""",
)
TIME_SPLIT_SQL = _with(
    _CLEAN,
    """
SELECT order_id, customer_id, order_pay_date,
  coalesce(order_pay_date <= DATE '2013-06-30', false) AS in_train_history,
  coalesce(order_pay_date > DATE '2013-06-30' AND order_pay_date <= DATE '2013-12-27', false) AS in_label_window,
  coalesce(order_pay_date <= DATE '2013-12-31', false) AS in_score_history
FROM clean""",
)

# Training history at the 2013-06-30 cutoff.
_HIST = _CLEAN + """,
hist AS (SELECT * FROM clean WHERE order_pay_date <= DATE '2013-06-30')"""


def _hist(body: str) -> str:
    return _with(_HIST, body)


ORDER_COUNT_SQL = _hist("SELECT customer_id, count(*) AS order_count FROM hist GROUP BY customer_id")
PRICE_STATS_SQL = _hist(
    """
SELECT customer_id, max(goods_price) AS goods_price_max, min(goods_price) AS goods_price_min,
       avg(goods_price) AS goods_price_mean FROM hist GROUP BY customer_id"""
)
PURCHASE_DATE_RANGE_SQL = _hist(
    "SELECT customer_id, min(order_pay_date) AS first_pay_date, max(order_pay_date) AS last_pay_date "
    "FROM hist GROUP BY customer_id"
)
DISCOUNT_STATS_SQL = _hist(
    """
SELECT customer_id, max(order_total_discount) AS order_total_discount_max,
  coalesce(sum(order_total_discount), 0.0) AS order_total_discount_sum,
  avg(order_total_discount) AS order_total_discount_mean FROM hist GROUP BY customer_id"""
)
LISTING_DAYS_TOTAL_SQL = _hist(
    "SELECT customer_id, coalesce(sum(goods_time), 0.0) AS goods_time_sum FROM hist GROUP BY customer_id"
)
QUANTITY_TOTAL_SQL = _hist(
    "SELECT customer_id, CAST(coalesce(sum(order_total_num), 0) AS BIGINT) AS order_total_num_sum "
    "FROM hist GROUP BY customer_id"
)


def _counts(col: str, values: tuple[int, ...]) -> str:
    return ", ".join(f"count(*) FILTER (WHERE {col} = {v}) AS count_{col}_{v}" for v in values)


DISCOUNT_FLAG_COUNTS_SQL = _hist(f"SELECT customer_id, {_counts('goods_has_discount', (0, 1))} FROM hist GROUP BY customer_id")
GOODS_STATUS_COUNTS_SQL = _hist(f"SELECT customer_id, {_counts('goods_status', (1, 2))} FROM hist GROUP BY customer_id")
REVIEW_COUNTS_SQL = _hist(f"SELECT customer_id, {_counts('is_customer_rate', (0, 1))} FROM hist GROUP BY customer_id")
CATEGORY_COUNTS_SQL = _hist(
    "SELECT customer_id, "
    + ", ".join(
        [
            _counts("member_status", (1, 2, 3)),
            _counts("is_member_actived", (0, 1)),
            _counts("customer_gender", (0, 1, 2)),
            _counts("order_detail_status", (1, 2, 3, 4, 5, 6)),
            _counts("order_status", (1, 2, 3, 4, 5, 6)),
        ]
    )
    + " FROM hist GROUP BY customer_id"
)


def _mode_cte(name: str, col: str, source: str = "hist") -> str:
    """Per customer: most frequent non-null value (ties to smallest) and its count; all customers of source."""
    return f"""
{name} AS (
  SELECT c.customer_id, m.{col} AS mode_value, coalesce(m.n, 0) AS mode_n
  FROM (SELECT DISTINCT customer_id FROM {source}) c
  LEFT JOIN (
    SELECT customer_id, {col}, n FROM (
      SELECT customer_id, {col}, count(*) AS n,
             row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {col} ASC) AS r
      FROM {source} WHERE {col} IS NOT NULL GROUP BY customer_id, {col}) WHERE r = 1
  ) m USING (customer_id)
)"""


GENDER_MODE_SQL = _with(
    _HIST + "," + _mode_cte("gm", "customer_gender"),
    "SELECT customer_id, mode_value AS gender_mode, CAST(mode_n AS BIGINT) AS gender_orders FROM gm",
)
MEMBERSHIP_MODES_SQL = _with(
    _HIST + "," + _mode_cte("ms", "member_status") + "," + _mode_cte("ma", "is_member_actived"),
    """
SELECT ms.customer_id, ms.mode_value AS member_status_mode, ma.mode_value AS is_member_actived_mode
FROM ms JOIN ma USING (customer_id)""",
)


def _flags(mode: str, prefix: str, values: tuple[int, ...]) -> str:
    return ", ".join(f"CAST(coalesce({mode} = {v}, false) AS INTEGER) AS {prefix}_{v}" for v in values)


DOMINANT_CATEGORY_FLAGS_SQL = _with(
    _HIST
    + ","
    + _mode_cte("ms", "member_status")
    + ","
    + _mode_cte("ma", "is_member_actived")
    + ","
    + _mode_cte("gm", "customer_gender"),
    f"""
SELECT ms.customer_id, {_flags('ms.mode_value', 'member_status', (1, 2, 3))},
  {_flags('ma.mode_value', 'is_member_actived', (0, 1))}, {_flags('gm.mode_value', 'customer_gender', (0, 1, 2))}
FROM ms JOIN ma USING (customer_id) JOIN gm USING (customer_id)""",
)
MERGE_COUNTS_SQL = _hist(
    """
SELECT * FROM (
  SELECT customer_id, count(*) FILTER (WHERE goods_has_discount = 0) AS count_goods_has_discount_0,
         count(*) FILTER (WHERE goods_has_discount = 1) AS count_goods_has_discount_1
  FROM hist GROUP BY customer_id)
WHERE count_goods_has_discount_0 + count_goods_has_discount_1 > 0"""
)
RECENCY_DAYS_SQL = _hist(
    """
SELECT customer_id, max(order_pay_date) AS last_pay_date,
       CAST(date_diff('day', max(order_pay_date), DATE '2013-06-30') + 1 AS INTEGER) AS recency_days
FROM hist GROUP BY customer_id"""
)

def _feature_sql(cutoff: str, source: str, gap_from_clean: bool = False, gaps: str = "hgaps") -> str:
    """Per-customer features of ``source`` (orders on or before ``cutoff``), before gender encoding."""
    if gap_from_clean:
        gap = "max(gap_days_sum) AS gap_days_sum, max(gap_days_per_order) AS gap_days_per_order"
    else:
        gap = (
            f"CAST(coalesce((SELECT sum(gp.gap_days) FROM {gaps} gp WHERE gp.customer_id = s.customer_id), 0) AS BIGINT)"
            f" AS gap_days_sum, coalesce((SELECT sum(gp.gap_days) FROM {gaps} gp WHERE gp.customer_id = s.customer_id), 0)"
            " / count(*) AS gap_days_per_order"
        )
    return f"""
SELECT s.customer_id, {gap}, count(*) AS order_count,
  max(goods_price) AS goods_price_max, min(goods_price) AS goods_price_min, avg(goods_price) AS goods_price_mean,
  CAST(date_diff('day', max(order_pay_date), DATE '{cutoff}') + 1 AS INTEGER) AS recency_days,
  max(order_total_discount) AS order_total_discount_max,
  coalesce(sum(order_total_discount), 0.0) AS order_total_discount_sum,
  avg(order_total_discount) AS order_total_discount_mean,
  {_counts('is_customer_rate', (0, 1))}, {_counts('goods_has_discount', (0, 1))},
  coalesce(sum(goods_time), 0.0) AS goods_time_sum,
  CAST(coalesce(sum(order_total_num), 0) AS BIGINT) AS order_total_num_sum,
  {_counts('goods_status', (1, 2))}, max(order_pay_date) AS last_pay_date
FROM {source} s GROUP BY s.customer_id"""


def _history_gaps(name: str, source: str) -> str:
    """Gaps of purchases made within ``source`` only: summed lead differences plus one."""
    return f"""
{name} AS (
  SELECT customer_id,
    coalesce(date_diff('day', CAST(order_pay_time AS DATE),
      lead(CAST(order_pay_time AS DATE)) OVER (PARTITION BY customer_id ORDER BY order_pay_time)) + 1, 0) AS gap_days
  FROM (SELECT DISTINCT customer_id, order_pay_time FROM {source})
)"""


_FEATURE_NAMES = (
    "customer_id, gap_days_sum, gap_days_per_order, order_count, goods_price_max, goods_price_min, goods_price_mean, "
    "recency_days, order_total_discount_max, order_total_discount_sum, order_total_discount_mean, "
    "count_is_customer_rate_0, count_is_customer_rate_1, count_goods_has_discount_0, count_goods_has_discount_1, "
    "goods_time_sum, order_total_num_sum, count_goods_status_1, count_goods_status_2"
)

_TRAIN_FEATURES = (
    _HIST
    + ","
    + _history_gaps("hgaps", "hist")
    + ","
    + _mode_cte("gm", "customer_gender")
    + ",\nfeat AS ("
    + _feature_sql("2013-06-30", "hist")
    + "\n),\nlab AS (SELECT customer_id, CAST(count(*) > 0 AS INTEGER) AS label FROM clean "
    "WHERE order_pay_date BETWEEN DATE '2013-07-01' AND DATE '2013-12-27' GROUP BY customer_id)"
)

CUSTOMER_FEATURES_SQL = _with(
    _TRAIN_FEATURES,
    f"SELECT {_FEATURE_NAMES}, {_flags('gm.mode_value', 'customer_gender', (0, 1, 2))} "
    "FROM feat JOIN gm USING (customer_id)",
)
TRAINING_TABLE_SQL = _with(
    _TRAIN_FEATURES,
    f"SELECT {_FEATURE_NAMES}, {_flags('gm.mode_value', 'customer_gender', (0, 1, 2))}, "
    "CAST(coalesce(lab.label, 0) AS INTEGER) AS label FROM feat JOIN gm USING (customer_id) "
    "LEFT JOIN lab USING (customer_id)",
)
LABEL_REPURCHASE_SQL = _with(
    _TRAIN_FEATURES, "SELECT customer_id, CAST(coalesce(lab.label, 0) AS INTEGER) AS label FROM feat LEFT JOIN lab USING (customer_id)"
)
LABEL_RATE_SQL = _with(
    _TRAIN_FEATURES,
    """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE lab.label = 1) AS n_pos,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE lab.label = 1)) / count(*) END AS positive_rate
FROM feat LEFT JOIN lab USING (customer_id)""",
)
LABEL_ENCODE_SQL = _with(
    _HIST + "," + _mode_cte("gm", "customer_gender"),
    """
SELECT customer_id, t AS gender_text, CAST(dense_rank() OVER (ORDER BY t) - 1 AS INTEGER) AS gender_code
FROM (SELECT customer_id, coalesce(CAST(mode_value AS VARCHAR), 'nan') AS t FROM gm)""",
)

_SCORE_FEATURES = (
    _HIST
    + ",\nshist AS (SELECT * FROM clean WHERE order_pay_date <= DATE '2013-12-31'),"
    + _history_gaps("hgaps", "shist")
    + ","
    + _mode_cte("tgm", "customer_gender", "hist")
    + ","
    + _mode_cte("gm", "customer_gender", "shist")
    + ",\ncats AS (SELECT DISTINCT mode_value FROM tgm WHERE mode_value IS NOT NULL),"
    + "\nfeat AS ("
    + _feature_sql("2013-12-31", "shist")
    + "\n)"
)


def _seen_flags() -> str:
    return ", ".join(
        f"CAST(coalesce(gm.mode_value = {v} AND {v} IN (SELECT mode_value FROM cats), false) AS INTEGER) "
        f"AS customer_gender_{v}"
        for v in (0, 1, 2)
    )


ONE_HOT_GENDER_SQL = _with(_SCORE_FEATURES, f"SELECT customer_id, {_seen_flags()} FROM gm")
SCORING_TABLE_SQL = _with(
    _SCORE_FEATURES, f"SELECT {_FEATURE_NAMES}, {_seen_flags()} FROM feat JOIN gm USING (customer_id)"
)


def _compat_sql(cutoff: str, source: str, training: bool) -> str:
    anchor = (
        "(SELECT min(order_pay_date) FROM clean WHERE order_pay_date > DATE '2013-06-30')"
        if training
        else f"DATE '{cutoff}'"
    )
    label = (
        ", CAST(EXISTS (SELECT 1 FROM clean c WHERE c.customer_id = f.customer_id "
        "AND c.order_pay_date > DATE '2013-06-30') AS INTEGER) AS label"
        if training
        else ""
    )
    flags = ", ".join(f"CAST(coalesce(code = {k}, false) AS INTEGER) AS customer_gender_{k}" for k in range(4))
    return f"""
SELECT customer_id, gap_days_sum, gap_days_per_order, order_count, goods_price_max, goods_price_min,
  goods_price_mean, CAST(date_diff('day', last_pay_date, {anchor}) + 1 AS INTEGER) AS recency_days,
  order_total_discount_max, order_total_discount_sum, order_total_discount_mean,
  count_is_customer_rate_0, count_is_customer_rate_1, count_goods_has_discount_0, count_goods_has_discount_1,
  goods_time_sum, order_total_num_sum,
  CASE WHEN count_goods_status_1 + count_goods_status_2 = 0 THEN NULL ELSE count_goods_status_1 END AS count_goods_status_1,
  CASE WHEN count_goods_status_1 + count_goods_status_2 = 0 THEN NULL ELSE count_goods_status_2 END AS count_goods_status_2,
  {flags}{label}
FROM (
  SELECT feat.*, CAST(dense_rank() OVER (ORDER BY t) - 1 AS INTEGER) AS code
  FROM ({_feature_sql(cutoff, source, gap_from_clean=True)}) feat
  JOIN (SELECT customer_id, coalesce(CAST(mode_value AS VARCHAR), 'nan') AS t FROM gm) USING (customer_id)
) f"""


TRAINING_TABLE_COMPAT_SQL = _with(
    _HIST + "," + _mode_cte("gm", "customer_gender"), _compat_sql("2013-06-30", "hist", training=True)
)
SCORING_TABLE_COMPAT_SQL = _with(
    _CLEAN
    + ",\nshist AS (SELECT * FROM clean WHERE order_pay_date <= DATE '2013-12-31'),"
    + _mode_cte("gm", "customer_gender", "shist"),
    _compat_sql("2013-12-31", "shist", training=False),
)
LEAK_AUDIT_SQL = _with(
    _HIST + "," + _mode_cte("gm", "customer_gender") + ",\nt AS (" + _compat_sql("2013-06-30", "hist", True) + ")",
    """
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN gap_days_per_order > 0 AND round(gap_days_sum / gap_days_per_order) > order_count
                          THEN 1 ELSE 0 END) = label) AS n_match,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE (CASE WHEN gap_days_per_order > 0
       AND round(gap_days_sum / gap_days_per_order) > order_count THEN 1 ELSE 0 END) = label)) / count(*) END AS match_rate
FROM t""",
)
COHORT_REPURCHASE_RATES_SQL = _with(
    _CLEAN
    + """,
fp AS (SELECT customer_id, min(order_pay_time) AS t1 FROM clean WHERE order_pay_time IS NOT NULL GROUP BY customer_id),
sp AS (SELECT fp.customer_id, CAST(fp.t1 AS DATE) AS d1,
         (SELECT CAST(min(c.order_pay_time) AS DATE) FROM clean c
          WHERE c.customer_id = fp.customer_id AND c.order_pay_time > fp.t1) AS d2 FROM fp)""",
    """
SELECT CAST(date_trunc('month', d1) AS DATE) AS cohort_month, count(*) AS n_customers,
  count(*) FILTER (WHERE d2 <= d1 + INTERVAL 180 DAY) AS n_repurchased,
  (count(*) FILTER (WHERE d2 <= d1 + INTERVAL 180 DAY)) / count(*) AS repurchase_rate
FROM sp GROUP BY 1""",
)
ORDER_LOG_QUALITY_SQL = """
SELECT 'repeated_lines' AS "check", (SELECT count(*) - count(DISTINCT line_seq) FROM order_lines) AS n
UNION ALL SELECT 'multi_line_orders', (SELECT count(*) FROM (SELECT order_id FROM order_lines GROUP BY order_id
  HAVING count(DISTINCT line_seq) >= 2))
UNION ALL SELECT 'null_customer_orders', (SELECT count(DISTINCT order_id) FROM order_lines WHERE customer_id IS NULL)
UNION ALL SELECT 'null_pay_time_orders', (SELECT count(DISTINCT order_id) FROM order_lines WHERE order_pay_time IS NULL)
UNION ALL SELECT 'nan_values', (SELECT count(*) FILTER (WHERE isnan(goods_price)) + count(*) FILTER (WHERE
  isnan(order_total_discount)) + count(*) FILTER (WHERE isnan(order_detail_amount)) FROM order_lines)
UNION ALL SELECT 'negative_listing_lines', (SELECT count(DISTINCT line_seq) FROM order_lines
  WHERE goods_delist_time < goods_list_time)
UNION ALL SELECT 'late_lines', (SELECT count(DISTINCT line_seq) FROM order_lines
  WHERE date_diff('day', CAST(order_pay_time AS DATE), batch_date) > 1)
UNION ALL SELECT 'customers_with_several_genders', (SELECT count(*) FROM (SELECT customer_id FROM order_lines
  WHERE customer_id IS NOT NULL AND customer_gender IS NOT NULL GROUP BY customer_id
  HAVING count(DISTINCT customer_gender) > 1))
"""


# ---------------------------------------------------------------- held-out score evaluation

_CONFUSION_045 = """
SELECT run_id,
  count(*) FILTER (WHERE label = 0 AND NOT p > 0.45) AS tn, count(*) FILTER (WHERE label = 0 AND p > 0.45) AS fp,
  count(*) FILTER (WHERE label = 1 AND NOT p > 0.45) AS fn, count(*) FILTER (WHERE label = 1 AND p > 0.45) AS tp
FROM holdout_scores GROUP BY run_id"""


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / ({den}) END"


APPLY_THRESHOLD_SQL = """
SELECT s.score_id, s.run_id, CAST(s.p > r.threshold AS INTEGER) AS prediction
FROM holdout_scores s JOIN model_runs r USING (run_id)
"""
ACCURACY_SQL = """
SELECT run_id, count(*) AS n_rows, avg(CAST(CAST(p > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy
FROM holdout_scores GROUP BY run_id
"""
CONFUSION_MATRIX_SQL = _CONFUSION_045.strip() + "\n"
PRECISION_RECALL_F1_SQL = f"""
WITH c AS ({_CONFUSION_045}),
r AS (SELECT run_id, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT run_id, precision, recall, {_div('2 * precision * recall', 'precision + recall')} AS f1 FROM r
"""
PRECISION_RECALL_F1_COMPAT_SQL = f"""
WITH c AS ({_CONFUSION_045}),
r AS (SELECT run_id, {_div('tn', 'tn + fp')} AS ref_recall, {_div('tn', 'tn + tp')} AS ref_prec FROM c)
SELECT run_id, ref_recall, ref_prec, {_div('2 * ref_recall * ref_prec', 'ref_recall + ref_prec')} AS ref_f1 FROM r
"""
LOG_LOSS_SQL = """
SELECT run_id, avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15))
                     + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
FROM holdout_scores GROUP BY run_id
"""
# Exact AUC by comparing every positive with every negative of the same run.
ROC_AUC_SQL = """
WITH pos AS (SELECT run_id, p FROM holdout_scores WHERE label = 1),
neg AS (SELECT run_id, p FROM holdout_scores WHERE label = 0),
cnt AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
        FROM holdout_scores GROUP BY run_id),
w AS (SELECT pos.run_id, sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS wins
      FROM pos JOIN neg USING (run_id) GROUP BY pos.run_id)
SELECT cnt.run_id, cnt.n_pos, cnt.n_neg,
       CASE WHEN cnt.n_pos = 0 OR cnt.n_neg = 0 THEN NULL ELSE w.wins / (cnt.n_pos * cnt.n_neg) END AS auc
FROM cnt LEFT JOIN w USING (run_id)
"""
THRESHOLD_SWEEP_SQL = f"""
WITH t AS (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(k)),
c AS (
  SELECT s.run_id, t.threshold,
    count(*) FILTER (WHERE label = 0 AND NOT p > t.threshold) AS tn,
    count(*) FILTER (WHERE label = 0 AND p > t.threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT p > t.threshold) AS fn,
    count(*) FILTER (WHERE label = 1 AND p > t.threshold) AS tp
  FROM holdout_scores s CROSS JOIN t GROUP BY s.run_id, t.threshold)
SELECT run_id, threshold, tn, fp, fn, tp, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall
FROM c
"""
EVALUATE_RUNS_SQL = f"""
WITH j AS (SELECT s.*, r.threshold FROM holdout_scores s JOIN model_runs r USING (run_id)),
c AS (
  SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_pos,
    count(*) FILTER (WHERE label = 0 AND NOT p > threshold) AS tn,
    count(*) FILTER (WHERE label = 0 AND p > threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT p > threshold) AS fn,
    count(*) FILTER (WHERE label = 1 AND p > threshold) AS tp,
    avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15))
          + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM j GROUP BY run_id),
a AS ({ROC_AUC_SQL}),
m AS (
  SELECT r.run_id, r.model_kind, r.threshold,
    coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_pos, 0) AS n_pos, coalesce(c.tn, 0) AS tn,
    coalesce(c.fp, 0) AS fp, coalesce(c.fn, 0) AS fn, coalesce(c.tp, 0) AS tp, a.auc, c.log_loss
  FROM model_runs r LEFT JOIN c USING (run_id) LEFT JOIN a USING (run_id)),
q AS (SELECT *, {_div('tp + tn', 'n_rows')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
        {_div('tp', 'tp + fn')} AS recall FROM m)
SELECT run_id, model_kind, threshold, n_rows, n_pos, tn, fp, fn, tp, accuracy, precision, recall,
  {_div('2 * precision * recall', 'precision + recall')} AS f1, auc, log_loss
FROM q
"""
COMPLETE_SCORES_SQL = """
SELECT u.customer_id, coalesce(s.p, 0.0) AS result
FROM (SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL) u
LEFT JOIN (SELECT customer_id, p FROM holdout_scores WHERE run_id = 'gbt_cv_2013h1_a') s USING (customer_id)
"""


# ---------------------------------------------------------------- the raw text export

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_EXPORT_FIELDS = [
    ("order_id", "int64"),
    ("customer_id", "int64"),
    ("order_pay_time", "time"),
    ("order_total_num", "int64"),
    ("order_total_discount", "double"),
    ("order_detail_amount", "double"),
    ("is_customer_rate", "int32"),
    ("customer_gender", "int32"),
    ("customer_province", "text"),
    ("customer_city", "text"),
    ("member_status", "int32"),
    ("is_member_actived", "int32"),
    ("goods_price", "double"),
    ("goods_status", "int32"),
    ("goods_has_discount", "int32"),
    ("goods_list_time", "time"),
    ("goods_delist_time", "time"),
    ("order_status", "int32"),
    ("order_detail_status", "int32"),
]


def _text_value(col: str, kind: str) -> str:
    t = f"t_{col}"
    if kind == "text":
        return t
    if kind in ("int64", "int32"):
        sql_type = "BIGINT" if kind == "int64" else "INTEGER"
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(split_part({t}, '.', 1) AS {sql_type}) END"
    if kind == "double":
        return (
            f"CASE WHEN lower({t}) <> 'nan' AND regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END"
        )
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"OR regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(substr({t}, 1, 4) || '-' || substr({t}, 6, 2) || '-' || substr({t}, 9, 2) || ' ' "
        f"|| substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S') END"
    )


def _text_failed(col: str, kind: str) -> str:
    if kind == "text":
        return "false"
    present = f"t_{col} IS NOT NULL" + (f" AND lower(t_{col}) <> 'nan'" if kind == "double" else "")
    return f"({present} AND v_{col} IS NULL)"


def _typed_export_sql(fields: list[tuple[str, str]]) -> str:
    trims = ", ".join(f"nullif(trim({c}, {_WS}), '') AS t_{c}" for c, _ in fields)
    values = ", ".join(f"{_text_value(c, k)} AS v_{c}" for c, k in fields)
    fails = ", ".join(f"{_text_failed(c, k)} AS f_{c}" for c, k in fields)
    return f"""
rows AS (SELECT DISTINCT ON (export_file, line_no) * FROM order_export_rows),
trimmed AS (SELECT export_file, line_no, {trims} FROM rows),
typed AS (SELECT *, {values} FROM trimmed),
flagged AS (SELECT *, {fails} FROM typed)"""


INGEST_ORDER_EXPORT_SQL = _with(
    _typed_export_sql(_EXPORT_FIELDS),
    "SELECT export_file, line_no, "
    + ", ".join(f"v_{c} AS {c}" for c, _ in _EXPORT_FIELDS)
    + " FROM flagged WHERE NOT ("
    + " OR ".join(f"f_{c}" for c, _ in _EXPORT_FIELDS)
    + ")",
)
_TIME_FIELDS = [(c, k) for c, k in _EXPORT_FIELDS if k == "time"]
PARSE_TIMESTAMPS_SQL = _with(
    _typed_export_sql(_TIME_FIELDS),
    "SELECT export_file, line_no, "
    + ", ".join(f"v_{c} AS {c}" for c, _ in _TIME_FIELDS)
    + ", CAST("
    + " + ".join(f"CAST(f_{c} AS INTEGER)" for c, _ in _TIME_FIELDS)
    + " AS INTEGER) AS bad_time_fields FROM flagged",
)


GAP_DAYS_HISTOGRAM_SQL = _with(
    _CLEAN
    + """,
bins AS (SELECT * FROM (VALUES (0, 1), (2, 7), (8, 14), (15, 30), (31, 60), (61, 90), (91, 180), (181, 365),
                               (366, NULL)) b(bin_lower, bin_upper)),
g AS (SELECT gap_days - 1 AS gap_days FROM gaps WHERE gap_days > 0)""",
    """
SELECT bin_lower, CAST(bin_upper AS INTEGER) AS bin_upper,
  (SELECT count(*) FROM g WHERE gap_days >= bin_lower AND (bin_upper IS NULL OR gap_days <= bin_upper)) AS n_gaps,
  CASE WHEN (SELECT count(*) FROM g) = 0 THEN NULL ELSE
    (SELECT count(*) FROM g WHERE gap_days >= bin_lower AND (bin_upper IS NULL OR gap_days <= bin_upper))
    / (SELECT count(*) FROM g) END AS share
FROM bins""",
)


# Training tables at the month-ends of January to June 2013, each with its own 180-day label window.
_BACKTEST_CUTOFFS = [
    ("2013-01-31", "2013-07-30"),
    ("2013-02-28", "2013-08-27"),
    ("2013-03-31", "2013-09-27"),
    ("2013-04-30", "2013-10-27"),
    ("2013-05-31", "2013-11-27"),
    ("2013-06-30", "2013-12-27"),
]


def _backtest_ctes(k: int, cutoff: str, label_end: str) -> str:
    return (
        f"\nhist{k} AS (SELECT * FROM clean WHERE order_pay_date <= DATE '{cutoff}'),"
        + _history_gaps(f"hgaps{k}", f"hist{k}")
        + ","
        + _mode_cte(f"gm{k}", "customer_gender", f"hist{k}")
        + f",\nfeat{k} AS ({_feature_sql(cutoff, f'hist{k}', gaps=f'hgaps{k}')}\n),"
        + f"\nlab{k} AS (SELECT customer_id, 1 AS label FROM clean WHERE order_pay_date > DATE '{cutoff}'"
        + f" AND order_pay_date <= DATE '{label_end}' GROUP BY customer_id)"
    )


BACKTEST_TRAINING_TABLES_SQL = _with(
    _CLEAN + "," + ",".join(_backtest_ctes(k, c, e) for k, (c, e) in enumerate(_BACKTEST_CUTOFFS)),
    "\nUNION ALL\n".join(
        f"SELECT DATE '{c}' AS cutoff_date, {_FEATURE_NAMES}, {_flags(f'gm{k}.mode_value', 'customer_gender', (0, 1, 2))}, "
        f"CAST(coalesce(lab{k}.label, 0) AS INTEGER) AS label FROM feat{k} JOIN gm{k} USING (customer_id) "
        f"LEFT JOIN lab{k} USING (customer_id)"
        for k, (c, _) in enumerate(_BACKTEST_CUTOFFS)
    ),
)

SCORE_DECILES_SQL = """
WITH placed AS (
  SELECT *, CAST(ceil(10 * row_number() OVER (PARTITION BY run_id ORDER BY p DESC, score_id)
    / count(*) OVER (PARTITION BY run_id)) AS INTEGER) AS decile FROM holdout_scores),
runs AS (SELECT run_id, avg(label) AS base, sum(label) AS buyers FROM holdout_scores GROUP BY run_id),
tenths AS (SELECT run_id, decile, count(*) AS n_rows, sum(label) AS n_pos, avg(p) AS mean_p FROM placed GROUP BY ALL)
SELECT run_id, decile, n_rows, n_pos, mean_p, n_pos / n_rows AS positive_rate,
  n_pos / n_rows / nullif(base, 0) AS lift,
  sum(n_pos) OVER (PARTITION BY run_id ORDER BY decile) / nullif(buyers, 0) AS captured
FROM tenths JOIN runs USING (run_id)"""

REPURCHASE_CURVE_SQL = _with(
    _CLEAN
    + """,
times AS (SELECT customer_id, order_pay_time AS t, min(order_pay_time) OVER (PARTITION BY customer_id) AS t1
  FROM clean WHERE order_pay_time IS NOT NULL),
ends AS (SELECT customer_id, CAST(min(t1) AS DATE) AS d1, CAST(min(t) FILTER (WHERE t > t1) AS DATE) AS d2
  FROM times GROUP BY customer_id),
followed AS (SELECT d2 IS NOT NULL AS again,
  date_diff('day', d1, coalesce(d2, (SELECT CAST(max(t) AS DATE) FROM times))) AS days FROM ends),
steps AS (SELECT f.days, (SELECT count(*) FROM followed g WHERE g.days >= f.days) AS n_at_risk, count(*) AS n_repurchased
  FROM followed f WHERE again GROUP BY f.days)""",
    """
SELECT CAST(days AS INTEGER) AS days, n_at_risk, n_repurchased,
  1 - (SELECT product(1 - b.n_repurchased / b.n_at_risk) FROM steps b WHERE b.days <= a.days) AS repurchase_prob
FROM steps a""",
)

FEATURE_DRIFT_SQL = f"""
WITH both_tables AS (
  SELECT 1 AS t, feature, v FROM (
    SELECT CAST(COLUMNS(* EXCLUDE (customer_id, label)) AS DOUBLE) FROM ({TRAINING_TABLE_SQL}))
    UNPIVOT INCLUDE NULLS (v FOR feature IN (*))
  UNION ALL
  SELECT 0 AS t, feature, v FROM (
    SELECT CAST(COLUMNS(* EXCLUDE (customer_id)) AS DOUBLE) FROM ({SCORING_TABLE_SQL}))
    UNPIVOT INCLUDE NULLS (v FOR feature IN (*))),
summary AS (
  SELECT feature, avg(CAST(v IS NULL AS INTEGER)) FILTER (WHERE t = 1) AS missing_train,
    avg(CAST(v IS NULL AS INTEGER)) FILTER (WHERE t = 0) AS missing_score,
    avg(v) FILTER (WHERE t = 1) AS mean_train, avg(v) FILTER (WHERE t = 0) AS mean_score,
    count(v) FILTER (WHERE t = 1) AS nt, count(v) FILTER (WHERE t = 0) AS ns FROM both_tables GROUP BY feature),
running AS (
  SELECT feature, sum(t) OVER upto AS ct, sum(1 - t) OVER upto AS cs
  FROM (SELECT feature, t, round(v, 6) AS v FROM both_tables WHERE v IS NOT NULL)
  WINDOW upto AS (PARTITION BY feature ORDER BY v)),
ks AS (SELECT feature, max(abs(ct / nullif(nt, 0) - cs / nullif(ns, 0))) AS ks
  FROM running JOIN summary USING (feature) GROUP BY feature)
SELECT feature, missing_train, missing_score, mean_train, mean_score, ks FROM summary LEFT JOIN ks USING (feature)"""

# Customers by day: for each day the customers with a purchase in the 180 days that end with it, by direct comparison.
CUSTOMER_BASE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_pay_time AS DATE) AS day FROM order_lines
           WHERE customer_id IS NOT NULL AND order_pay_time IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
a AS (SELECT DISTINCT d.customer_id, cal.day FROM cal JOIN d ON d.day BETWEEN cal.day - 179 AND cal.day),
firsts AS (SELECT customer_id, min(day) AS day FROM d GROUP BY 1),
s AS (SELECT a.day, a.customer_id, f.day = a.day AS is_new,
             f.day < a.day AND y.customer_id IS NULL AS is_back
      FROM a JOIN firsts f USING (customer_id) LEFT JOIN a y ON y.customer_id = a.customer_id AND y.day = a.day - 1),
gone AS (SELECT y.day + 1 AS day, count(*) AS n FROM a y LEFT JOIN a ON a.customer_id = y.customer_id AND a.day = y.day + 1
         WHERE a.customer_id IS NULL GROUP BY 1)
SELECT cal.day, count(s.customer_id) AS n_active, count(*) FILTER (is_new) AS n_new, count(*) FILTER (is_back) AS n_returned,
       coalesce(any_value(gone.n), 0) AS n_lapsed
FROM cal LEFT JOIN s USING (day) LEFT JOIN gone USING (day) GROUP BY 1
"""

GOODS_REBUY_RATES_SQL = """
WITH t AS (SELECT DISTINCT goods_id, customer_id, order_pay_time AS t FROM order_lines
           WHERE customer_id IS NOT NULL AND order_pay_time IS NOT NULL),
w AS (SELECT goods_id, CAST(t AS DATE) AS a, CAST(lead(t) OVER g AS DATE) AS b, row_number() OVER g AS r,
             (SELECT CAST(max(t) AS DATE) FROM t) - 180 AS until
      FROM t WINDOW g AS (PARTITION BY goods_id, customer_id ORDER BY t)),
f AS (SELECT goods_id, a <= until AS followed, CASE WHEN a <= until AND b - a <= 180 THEN b - a END AS days FROM w WHERE r = 1)
SELECT goods_id, count(*) AS n_buyers, count(*) FILTER (followed) AS n_followed, count(days) AS n_rebought,
       CASE WHEN count(*) FILTER (followed) > 0 THEN count(days) / count(*) FILTER (followed) END AS rebuy_rate,
       median(days) AS median_days
FROM f GROUP BY 1
"""

# The best never-falling fit at a score: over all starts up to it, the largest of the smallest mean over all ends from it on.
CALIBRATE_SCORES_SQL = """
WITH c AS (SELECT run_id, p, count(*) AS n, sum(label) AS pos FROM holdout_scores GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS cn, sum(pos) OVER w AS cp FROM c WINDOW w AS (PARTITION BY run_id ORDER BY p)),
m AS (SELECT a.run_id, a.i AS j, b.i AS k, min((b.cp - a.cp + a.pos) / (b.cn - a.cn + a.n)) OVER (PARTITION BY a.run_id, a.i ORDER BY b.i DESC) AS v
      FROM o a JOIN o b ON a.run_id = b.run_id AND b.i >= a.i),
f AS (SELECT run_id, k, max(v) AS v FROM m GROUP BY 1, 2)
SELECT o.run_id, o.p, o.n AS n_rows, CAST(o.pos AS BIGINT) AS n_pos, f.v AS calibrated FROM o JOIN f ON f.run_id = o.run_id AND f.k = o.i
"""
