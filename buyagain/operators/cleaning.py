"""Cleaning the order log: deduplication, constant fills and file-order fills.

The fills follow file order (``line_seq``), never task order.  A table-wide fill
is a window over the whole table; run naively it would put every row into one
task.  Here the ordering column is cut into blocks of ``block_rows`` positions:
each block is filled on its own, reduced to its last known value, and a window
over that small per-block table tells every block what it inherits from the
blocks before it.  The same cut bounds the work of a single customer's fill, so
a customer holding a third of the log is spread over many tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyagain.functions.columns import nan_to_null

# Positions per fill block: None sizes blocks from the data (see ``block_size``).
DEFAULT_BLOCK_ROWS = None
# Bounds of the data-driven block size, in positions per block.  Within them the
# fill gets about four blocks per shuffle partition; on a very long log the cap
# keeps each block's window to about a million rows.
MIN_BLOCK_ROWS = 1 << 10
MAX_BLOCK_ROWS = 1 << 20

_BLOCK = "_fill_block"


def dedup_first(df: DataFrame, keys: Sequence[str] = ("order_id",), order_by: str = "line_seq") -> DataFrame:
    """Keep, per key, the whole row that comes first by ``order_by``.

    Rows that tie on ``order_by`` must be identical copies, so the pick is
    deterministic in content.  ``row_number() = 1`` lets Spark apply the group
    limit before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fill_constant(df: DataFrame, values: dict[str, object] | None = None) -> DataFrame:
    """Replace missing values (null or NaN) by constants; present values, zeros included, stay."""
    values = values if values is not None else {"is_customer_rate": 0, "order_detail_amount": 0.0}
    types = dict(df.dtypes)
    replaced = {}
    for name, value in values.items():
        c = F.col(name)
        if types[name] in ("double", "float"):
            c = nan_to_null(c)
        replaced[name] = F.coalesce(c, F.lit(value).cast(types[name]))
    return df.withColumns(replaced)


def block_size(df: DataFrame, order_by: str, blocks_per_partition: int = 4) -> int:
    """Positions per fill block so that the fill spreads over a few blocks per shuffle partition.

    One aggregate over the ordering column gives its span; the size is a power
    of two between ``MIN_BLOCK_ROWS`` and ``MAX_BLOCK_ROWS``.
    """
    lo, hi = df.agg(F.min(order_by), F.max(order_by)).first()
    if lo is None:
        return MIN_BLOCK_ROWS
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    target = max(1, (int(hi) - int(lo) + 1) // max(1, blocks_per_partition * partitions))
    size = 1 << max(0, target - 1).bit_length()
    return max(MIN_BLOCK_ROWS, min(MAX_BLOCK_ROWS, size))


def fill_in_order(
    df: DataFrame,
    forward: Sequence[str] = (),
    backward: Sequence[str] = (),
    order_by: str = "line_seq",
    partition_by: Sequence[str] = (),
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Fill missing values from neighbours in ``order_by`` order, in one shuffle.

    Columns in ``forward`` take the nearest earlier non-null value; columns in
    ``backward`` then take the nearest later non-null value where still null
    (a column in both is filled forward first).  With ``partition_by`` the
    neighbours come from the same partition key only.

    ``block_rows`` positions of ``order_by`` form one block; by default the size
    follows the data (:func:`block_size`).

    Plan: one exchange on (partition key, block); one window fills each block
    on its own; the same windowed rows, already clustered by block, reduce to
    each block's edge values; a window over that small per-block table yields
    what each block inherits from the blocks before and after it, joined back
    on the block key.
    """
    forward, backward = list(forward), list(backward)
    if block_rows is None:
        block_rows = block_size(df, order_by)
    order = F.col(order_by)
    keys = [*partition_by, _BLOCK]
    base = df.withColumn(_BLOCK, F.floor(order / F.lit(block_rows)).cast("long"))

    # Both directions are running frames (Spark evaluates a frame that is open
    # towards the end row by row); the backward one runs over descending order.
    upto = Window.partitionBy(*keys).orderBy(order.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(*keys).orderBy(order.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = base.withColumns(
        {
            **{f"_f_{c}": F.last(c, ignorenulls=True).over(upto) for c in forward},
            **{f"_b_{c}": F.last(c, ignorenulls=True).over(onward) for c in backward},
        }
    )

    # Per block: the last known value it hands forward and the first one it hands back.
    edges = filled.groupBy(*keys).agg(
        *[F.max_by(f"_f_{c}", order).alias(f"_ef_{c}") for c in forward],
        *[F.min_by(f"_b_{c}", order).alias(f"_eb_{c}") for c in backward],
    )
    block = F.col(_BLOCK)
    by_part = Window.partitionBy(*partition_by) if partition_by else Window
    before = by_part.orderBy(block.asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = by_part.orderBy(block.desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(
        *keys,
        *[F.last(f"_ef_{c}", ignorenulls=True).over(before).alias(f"_cf_{c}") for c in forward],
        *[F.last(f"_eb_{c}", ignorenulls=True).over(after).alias(f"_cb_{c}") for c in backward],
    )
    joined = filled.join(carried, on=keys, how="left")

    def result(c: str) -> Column:
        parts = [F.col(f"_f_{c}"), F.col(f"_cf_{c}")] if c in forward else [F.col(c)]
        if c in backward:
            parts += [F.col(f"_b_{c}"), F.col(f"_cb_{c}")]
        return F.coalesce(*parts).alias(c)

    touched = set(forward) | set(backward)
    return joined.select(*[result(c) if c in touched else F.col(c) for c in df.columns])


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order_by: str = "line_seq",
    partition_by: Sequence[str] = (),
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """A missing value takes the nearest earlier non-null value of its column in ``order_by`` order.

    With no ``partition_by`` the fill runs across the whole table, ignoring
    customer boundaries; leading nulls stay null.  Values already present are
    never changed, so filling twice changes nothing.
    """
    return fill_in_order(df, cols, (), order_by, partition_by, block_rows)


def backward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order_by: str = "line_seq",
    partition_by: Sequence[str] = (),
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """A missing value takes the nearest later non-null value of its column in ``order_by`` order."""
    return fill_in_order(df, (), cols, order_by, partition_by, block_rows)


def customer_universe(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct non-null customers: the set that must receive a score."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def profile_log(lines: DataFrame) -> DataFrame:
    """One row: lines, distinct orders, distinct customers, pay-time range and column count."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("order_pay_time").alias("first_pay_time"),
        F.max("order_pay_time").alias("last_pay_time"),
        F.lit(len(lines.columns)).alias("n_columns"),
    )
