"""A file-order fill kept current while lines land in any order.

A batch fill reads every order. Here each order is stored with the block of positions it lies in and the
last known value up to it within that block, and each block with the value that it hands on. A line that
lands, moves or goes refills its own block. The blocks after it change only where they inherited a value
that is now another one, and in them only the orders before their first own value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyagain.streaming.tables import BATCH, UpsertLog

#: Positions per block: the most that one late line refills.
BLOCK_ROWS = 1 << 16


class OrderedFill:
    """Forward fill of one column over all orders by ``line_seq``, updated by numbered batches."""

    def __init__(self, spark: SparkSession, path: str, column: str, kind: str, block_rows: int = BLOCK_ROWS):
        self.column = column
        self.block = F.floor(F.col("line_seq") / F.lit(block_rows)).cast("long").alias("block")
        shape = f"block bigint, order_id bigint, line_seq bigint, customer_id bigint, {column} {kind}, filled {kind}"
        self.rows = UpsertLog(spark, f"{path}/rows", ["block", "order_id"], shape, bucket_by=["block"])
        self.edges = UpsertLog(spark, f"{path}/edges", ["block"], f"block bigint, last {kind}")

    def update(self, changed: DataFrame, replaced: DataFrame, batch_id: int) -> DataFrame:
        """Take in orders' new lines and the lines that they replace; (customer_id) whose filled values may differ now.

        Both tables have order_id, line_seq, customer_id and the column. Running a batch again changes nothing.
        """
        new = changed.select(self.block, "order_id", "line_seq", "customer_id", self.column)
        old = replaced.select(self.block, "order_id")
        blocks = new.select("block").union(old.select("block")).distinct()
        stored = self.rows.read(before_batch=batch_id, touched=blocks)
        held = new
        if stored is not None:
            held = stored.drop("filled").join(new.select("order_id"), "order_id", "left_anti").unionByName(new)
        upto = Window.partitionBy("block").orderBy("line_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        refilled = held.withColumn("filled", F.last(self.column, ignorenulls=True).over(upto))
        moved = refilled if stored is None else refilled.exceptAll(stored.select(*refilled.columns))
        self.rows.write(moved, batch_id, deleted=old.join(new, ["block", "order_id"], "left_anti"))

        # A block that lost its last order hands on nothing.
        last = refilled.groupBy("block").agg(F.max_by("filled", "line_seq").alias("last"))
        self.edges.write(blocks.join(last, "block", "left"), batch_id)
        now, before = self._inherited(), self._inherited(before_batch=batch_id)
        if before is not None:
            was = before.withColumnRenamed("inherited", "was")
            now = now.join(was, "block", "left").where(~F.col("inherited").eqNullSafe(F.col("was")))
        heirs = self.rows.read(touched=now.select("block")).where(F.col("filled").isNull())
        written = self.rows.spark.read.parquet(f"{self.rows.path}/{BATCH}={batch_id}")
        return written.select("customer_id").union(heirs.select("customer_id"))

    def _inherited(self, before_batch: int | None = None) -> DataFrame | None:
        """(block, inherited): the last known value before each block; one small row per block."""
        edges = self.edges.read(before_batch=before_batch)
        if edges is None:
            return None
        earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        return edges.select("block", F.last("last", ignorenulls=True).over(earlier).alias("inherited"))

    def apply(self, orders: DataFrame) -> DataFrame:
        """``orders`` with the column filled; only their own blocks are read."""
        placed = orders.drop(self.column).withColumn("block", self.block)
        own = self.rows.read(touched=placed).select("block", "order_id", "filled")
        found = placed.join(own, ["block", "order_id"], "left").join(self._inherited(), "block", "left")
        return found.withColumn(self.column, F.coalesce("filled", "inherited")).drop("block", "filled", "inherited")
