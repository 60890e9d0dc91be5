"""Exact top-k search by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and cut into rings of neighbouring
distances. A query first searches the ring next to it, which bounds how far its k-th neighbour can be.
By the triangle inequality, a ring that is further away than this bound along the line to its pivot
holds no better vector, and is never sent to the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyagain.llm import vectors
from buyagain.llm.storage import written

PIVOTS, RING_ROWS = 32, 4096
#: Queries that one task holds together; more are dealt to several tasks per ring.
QUERY_ROWS = 20_000


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query among ``rows``.

    Both tables are (vec_id long, v array<double>). A row with the query's own id is no candidate. Ties
    go to the smaller vec_id; fewer candidates give fewer rows. Repeated rows count once; of queries that
    share an id but not a vector, the one with the smallest vector is searched.
    """
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    pivots = vectors.sampled(rows, PIVOTS)
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    most = rows.agg(F.max(vectors.square())).first()[0]
    pivots = vectors.lift(pivots, most)

    def distances(lifted: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((lifted**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * lifted @ pivots.T, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                d = distances(vectors.lift(vectors.matrix(batch.column("v")), most))
                near = d.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.astype(np.int32)), pa.array(d[np.arange(len(d)), near]), *batch.columns], ["pivot", "distance", "vec_id", "v"]
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring, held, last = (TaskContext.get().partitionId() << 32) - 1, RING_ROWS, (-1,)
        for batch in batches:
            rings, fresh = [], []
            for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in ("pivot", "distance", "vec_id")))):
                if row == last:
                    continue  # a repeated row is as far from its pivot
                if row[0] != last[0] or held == RING_ROWS:
                    ring, held = ring + 1, 0
                last, held = row, held + 1
                rings.append(ring)
                fresh.append(i)
            kept = batch.take(pa.array(fresh, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(rings, pa.int64()), *kept.columns], ["ring", *kept.schema.names])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = vectors.matrix(batch.column("v"))
                d = distances(np.hstack((v, np.zeros((len(v), 1)))))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * len(pivots), pa.int32()), pa.array(d.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "v", "away"])

    keyed = written(rows.mapInArrow(key, "pivot int, distance double, vec_id long, v array<double>"), "pivot_keys")
    keyed = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    rings = written(keyed.mapInArrow(cut, "ring long, pivot int, distance double, vec_id long, v array<double>"), "pivot_rings")
    edges = written(
        rings.groupBy("ring").agg(F.first("pivot").alias("pivot"), F.min("distance").alias("inner"), F.max("distance").alias("outer")), "ring_edges"
    )
    asked = written(queries.mapInArrow(look, "vec_id long, v array<double>, away array<double>"), "pivot_queries")
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    copies = rings.select("ring", "vec_id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def search(sent: DataFrame) -> DataFrame:
        """Best rows of each query in the rings that it is sent to."""
        return vectors.search_groups(copies, sent.join(asked.select("vec_id", "v", part), "vec_id"), ["ring", "part"], k)

    # The gap to a ring: how far the query's distance to the pivot lies outside the ring's distances.
    gaps = asked.select("vec_id", vectors.square().alias("length"), F.posexplode("away").alias("pivot", "d")).join(edges, "pivot")
    gaps = gaps.withColumn("gap", F.greatest(F.col("inner") - F.col("d"), F.col("d") - F.col("outer"), F.lit(0.0)))
    nearest = Window.partitionBy("vec_id").orderBy("gap", "d", "ring")
    first = gaps.withColumn("place", F.row_number().over(nearest)).where("place = 1").select("vec_id", "ring")
    found = vectors.ranked(search(first), k).where(F.col("rank") == k)
    bound = written(found.select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth")), "search_bounds")
    reach = F.sqrt(F.greatest(F.col("length") + most - 2 * F.col("kth"), F.lit(0.0))) * (1 + 1e-9) + 1e-6 * most**0.5
    open_rings = gaps.join(bound, "vec_id", "left").where(F.col("kth").isNull() | (F.col("gap") <= reach))
    return vectors.ranked(search(open_rings.select("vec_id", "ring")), k)
