"""Approximate nearest neighbours by balanced posting lists.

Centroids of a bounded sample stand for the lists. Each vector joins its nearest list and, near a
boundary, further ones whose centroids are almost as close. Centroids are found by a greedy walk over
their neighbour graph, which fits in every task's memory. A query reads all lists whose centroids are,
compared with its nearest one, within a certain ratio of the distance. The ratio that gives the wanted
recall is measured against brute force over all rows for a sample of the queries. A list too long for one task is searched in parts, all of them. The k-th best row of the
sample bounds a query's k-th best of all, so lists need not return what scores less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import vectors
from buyagain.llm.storage import written

SAMPLE, LIST_ROWS, MOST_LISTS = 20_000, 400, 4096
NEIGHBOURS, BEAM = 12, 24
#: Lists a vector joins: at most so many, within this ratio of the nearest distance.
JOIN, JOIN_RATIO = 4, 1.12
#: The ratio for queries is wide enough to find this share of the true neighbours of so many sampled queries.
RECALL, MEASURED = 0.95, 256
PART_ROWS = 4096


@dataclass
class CentroidGraph:
    """Centroids and each one's nearest neighbours; searched from a few fixed entries."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, v: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """(numbers, distances) of about the ``beam`` nearest centroids of each vector, nearest first.

        A beam as wide as the graph finds all. A centroid listed twice is infinitely far the second time.
        """
        step = max(1, 256 * BEAM // beam)
        found = [self._walk(v[a : a + step], min(beam, len(self.points))) for a in range(0, len(v), step)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _walk(self, v: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        norms = (self.points**2).sum(axis=1)
        held = np.tile(self.entries if beam < len(self.points) else np.arange(beam), (len(v), 1))
        while True:
            near = np.sort(np.concatenate((held, self.links[held].reshape(len(v), -1)), axis=1), axis=1)
            away = norms[near] - 2 * np.einsum("ijk,ik->ij", self.points[near], v)
            away[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :beam]
            new, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
            if new.shape == held.shape and (new == held).all():
                return new, np.sqrt(np.maximum(away + (v**2).sum(axis=1)[:, None], 0))
            held = new

    def to_read(self, queries: np.ndarray, ratio: float, others: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query, list, whether nearer lists hold k rows) for all lists within ``ratio`` and those needed for k rows.

        ``others`` are the rows that each list is sure to add. The beam grows until it ends outside the ratio.
        """
        found, todo, beam, lifted = [], np.arange(len(queries)), BEAM, np.hstack((queries, np.zeros((len(queries), 1))))
        while len(todo):
            number, away = self.nearest(lifted[todo], beam)
            before = np.cumsum(others[number] * np.isfinite(away), axis=1) - others[number]
            read = np.isfinite(away) & ((away <= ratio * away[:, :1] + 1e-9) | (before < k))
            done = ~read[:, -1] | (beam >= len(self.points))
            row, place = np.nonzero(read & done[:, None])
            found.append((todo[row], number[row, place], before[row, place] >= k))
            todo, beam = todo[~done], 2 * beam
        return tuple(np.concatenate(x) for x in zip(*found))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 5) -> CentroidGraph:
    """Balanced k-means: a list that grew too long pushes its border vectors to the next ones."""
    draw = np.random.default_rng(seed)
    distinct = np.unique(sample, axis=0)
    points = distinct[draw.permutation(len(distinct))[:lists]]
    penalty = np.zeros(len(points))
    for _ in range(rounds):
        away = (points**2).sum(axis=1) - 2 * sample @ points.T
        home = (away + penalty).argmin(axis=1)
        n = np.bincount(home, minlength=len(points))
        sums = np.stack([np.bincount(home, sample[:, i], len(points)) for i in range(sample.shape[1])], axis=1)
        points = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], points)
        penalty = np.maximum(0, penalty + 0.02 * away.std() * (n / (len(sample) / len(points)) - 1))
    away = (points**2).sum(axis=1) - 2 * points @ points.T
    links = np.argsort(away, axis=1, kind="stable")[:, : NEIGHBOURS + 1]
    return CentroidGraph(points, links, draw.permutation(len(points))[:BEAM])


def ratio_to_read(posted: DataFrame, queries: DataFrame, graph: CentroidGraph, k: int) -> float:
    """The distance ratio within which a query must read lists so that ``RECALL`` of the true neighbours are found.

    The true neighbours of at most ``MEASURED`` queries come from one pass over all rows.
    """
    some = queries.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).toArrow()
    if not some.num_rows:
        return 1.0
    ids, asked = some["vec_id"].to_numpy(), vectors.matrix(some["v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = vectors.best_of(batch.column("vec_id").to_numpy(), vectors.matrix(batch.column("v")), ids, asked, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    hits = posted.where("home").select("vec_id", "v").mapInArrow(compare, "query_id long, vec_id long, score double")
    true = F.broadcast(vectors.ranked(hits.distinct(), k).select("query_id", "vec_id"))
    # At most MEASURED * k neighbours, each in at most JOIN lists.
    held = posted.select("vec_id", "list").join(true, "vec_id").groupBy("query_id", "vec_id").agg(F.collect_set("list").alias("lists")).collect()
    if not held:
        return 1.0
    away = (graph.points**2).sum(axis=1) - 2 * asked @ graph.points[:, :-1].T + (asked**2).sum(axis=1)[:, None]
    away = dict(zip(ids.tolist(), np.sqrt(np.maximum(away, 0))))
    needed = np.sort([away[r["query_id"]][r["lists"]].min() / max(away[r["query_id"]].min(), 1e-12) for r in held])
    return float(needed[int(np.ceil(RECALL * len(needed))) - 1])


def approximate_top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products of each query among ``rows``.

    Both tables are (vec_id long, v array<double>). Every row is indexed; repeated rows count once. A row with the query's own id is no candidate. Ties go to the smaller vec_id. A query gets
    fewer than k rows only if there are no more.
    """
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "v").toArrow()
    if not drawn.num_rows:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.matrix(drawn["v"])
    # One row of each id, as repeated rows are one hit.
    sample_ids, first = np.unique(drawn["vec_id"].to_numpy(), return_index=True)
    known = sample[first]
    total, most = rows.agg(F.count("*"), F.max(vectors.square())).first()
    graph = fit_centroids(vectors.lift(sample, most), min(MOST_LISTS, max(1, total // LIST_ROWS)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, away = graph.nearest(vectors.lift(vectors.matrix(batch.column("v")), most))
                row, place = np.nonzero(away[:, :JOIN] <= JOIN_RATIO * away[:, :1] + 1e-9)
                lists = [pa.array(number[row, place].astype(np.int64)), pa.array(place == 0)]
                yield pa.RecordBatch.from_arrays([*lists, *(c.take(pa.array(row)) for c in batch.columns)], ["list", "home", "vec_id", "v"])

    posted = rows.select("vec_id", "v").mapInArrow(post, "list long, home boolean, vec_id long, v array<double>")
    posted = written(posted, "posting_lists")
    ratio = ratio_to_read(posted, queries, graph, k)
    # One row per centroid, so at most MOST_LISTS rows. One id in each list may be the query's own.
    others = np.zeros(len(graph.points), np.int64)
    for r in posted.where("home").groupBy("list").agg(F.count_distinct("vec_id").alias("n")).collect():
        others[r["list"]] = r["n"] - 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                some = batch.slice(a, 256)
                v = vectors.matrix(some.column("v"))
                scores = np.where(some.column("vec_id").to_numpy()[:, None] == sample_ids, -np.inf, v @ known.T)
                kth = np.partition(scores, -k, axis=1)[:, -k] if len(known) >= k else np.full(len(v), -np.inf)
                floor = np.where(np.isfinite(kth), kth - 1e-9 * (1 + np.abs(kth)), -np.inf)
                row, number, enough = graph.to_read(v, ratio, others, k)
                # The first lists return k rows whatever they score.
                lists = [pa.array(number.astype(np.int64)), pa.array(np.where(enough, floor[row], -np.inf))]
                yield pa.RecordBatch.from_arrays([*lists, *(c.take(pa.array(row)) for c in some.columns)], ["list", "floor", "vec_id", "v"])

    parts = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")))
    posted = posted.drop("home").join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    asked = queries.select("vec_id", "v").mapInArrow(ask, "list long, floor double, vec_id long, v array<double>").join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    hits = vectors.search_groups(posted.drop("parts"), asked.drop("parts"), ["list", "part"], k)
    return vectors.ranked(hits.distinct(), k)
