"""Scores as probabilities: the never-falling function of a run's scores that fits its labels best."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POOL = "run_id string, p double, n long, n_pos long"
#: Score ranges that are looked up apart, so that a large run spreads over many tasks.
_RANGES = 4096


def _pooled(rows: Iterable[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Pool neighbouring rows of a run until the share of positives rises from each row to the next."""
    pools: list[tuple[str, float, int, int]] = []
    for run, p, n, pos in rows:
        while pools and pools[-1][0] == run and pools[-1][3] * n >= pos * pools[-1][2]:
            _, p, n_before, pos_before = pools.pop()
            n, pos = n + n_before, pos + pos_before
        pools.append((run, p, n, pos))
    return pools


def _table(pools: list[tuple]) -> pa.Table:
    kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*pools)) or [()] * 4, kinds)], [x.split()[0] for x in _POOL.split(", ")])


def fit_calibration(scores: DataFrame) -> DataFrame:
    """(run_id, p, calibrated): each run's steps, where ``calibrated`` holds from score ``p`` to the next step.

    Among all functions of the score that never fall, this one has the least squared error to the labels.
    Each task pools its own range of scores, and then each run pools what is left. That is little: shares
    of n rows that rise from pool to pool allow only about n^(2/3) pools.
    """

    def pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _table(_pooled(rows)).to_batches()

    def pool_run(run: pa.Table) -> pa.Table:
        return _table(_pooled(zip(*(c.to_pylist() for c in run.sort_by("p").columns))))

    counts = scores.groupBy("run_id", "p").agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("n_pos"))
    ordered = counts.repartitionByRange("run_id", "p").sortWithinPartitions("run_id", "p")
    pools = ordered.mapInArrow(pool_range, _POOL).groupBy("run_id").applyInArrow(pool_run, _POOL)
    return pools.select("run_id", "p", (F.col("n_pos") / F.col("n")).alias("calibrated"))


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """``scores`` (run_id, p and more) with ``calibrated``, also for scores that the fit never saw.

    A score below a run's first step gets that step's value; a run without steps gets null.
    """
    place = F.floor(F.col("p") * _RANGES).alias("_range")
    steps = steps.select("run_id", "p", place, F.col("calibrated").alias("_step"))
    rows = scores.select("*", place, F.lit(None).cast("double").alias("_step"))
    every = rows.withColumn("_row", F.lit(True)).unionByName(steps.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    within = Window.partitionBy("run_id", "_range").orderBy("p", "_row")
    # One row per run and range: the last step of the ranges before it.
    ends = every.groupBy("run_id", "_range").agg(F.max(F.when(~F.col("_row"), F.col("_step"))).alias("_end"))
    earlier = F.max("_end").over(Window.partitionBy("run_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("run_id", "_range", earlier.alias("_before"))
    lowest = steps.groupBy("run_id").agg(F.min("_step").alias("_lowest"))
    found = every.withColumn("_here", F.max("_step").over(within)).where("_row").join(ends, ["run_id", "_range"]).join(lowest, "run_id", "left")
    return found.select(*scores.columns, F.coalesce("_here", "_before", "_lowest").alias("calibrated"))
