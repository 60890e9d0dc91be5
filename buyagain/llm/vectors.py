"""Shared parts of the vector searches: usable rows, the lift to nearest neighbours, and scoring groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_HITS = "query_id long, vec_id long, score double"


def usable(embeddings: DataFrame, component=lambda x: x) -> DataFrame:
    """(vec_id long, v array<double>) of the vectors whose components are all present and finite.

    ``component`` maps each component. Shorter vectors are filled up with zeros, which adds nothing to
    an inner product. Rows with a null vec_id are left out; repeated rows stay.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where("vec_id is not null and embedding is not null").where(fine)
    rows = rows.select(F.col("vec_id").cast("long"), F.transform(x, component).cast("array<double>").alias("v"))
    size = F.size("v")
    least, most = rows.agg(F.min(size), F.max(size)).first()
    return rows if least == most else rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(most) - size)))


def square(v: str = "v") -> Column:
    """Squared length of a vector column."""
    return F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as one row per vector."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = pa.concat_arrays(rows.chunks) if isinstance(rows, pa.ChunkedArray) else rows
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def lift(v: np.ndarray, most: float) -> np.ndarray:
    """Add a coordinate that gives every candidate the squared length ``most``.

    With 0 there for a query, the largest inner product is the smallest distance.
    """
    return np.hstack((v, np.sqrt(np.maximum(most - (v * v).sum(axis=1), 0))[:, None]))


def best_of(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of each query's k largest inner products with ``rows``, ties to the smaller id."""
    out = []
    for a in range(0, len(queries), 256):
        some, own = queries[a : a + 256], query_ids[a : a + 256]
        scores = rows @ some.T
        scores[ids[:, None] == own] = -np.inf
        kth = np.partition(scores, -k, axis=0)[-k] if len(rows) > k else np.full(len(some), -np.inf)
        # Equal vectors may differ in the last bits here, so near-ties are scored again one by one.
        slack = np.where(np.isfinite(kth), 1e-9 * (1 + np.abs(kth)), 0)
        row, query = np.nonzero((scores >= kth - slack) & (scores > -np.inf))
        exact = (rows[row] * some[query]).sum(axis=1)
        order = np.lexsort((ids[row], -exact, query))
        row, query, exact = row[order], query[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < k
        out.append((own[query[top]], ids[row[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


def without_repeats(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors with equal rows kept once."""
    if len(np.unique(ids)) < len(ids):
        _, first = np.unique(np.column_stack((ids.view(np.float64), rows)), axis=0, return_index=True)
        ids, rows = ids[first], rows[first]
    return ids, rows


def search_groups(rows: DataFrame, queries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best rows of each query within every group that the query is sent to.

    If ``queries`` has a column ``floor``, only rows that score at least that much are returned.
    """

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [x.split()[0] for x in _HITS.split(", ")]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        found = best_of(*without_repeats(left["vec_id"].to_numpy(), matrix(left["v"])), right["vec_id"].to_numpy(), matrix(right["v"]), k)
        if "floor" in right.column_names:
            order = np.argsort(right["vec_id"].to_numpy())
            least = right["floor"].to_numpy()[order][np.searchsorted(right["vec_id"].to_numpy()[order], found[0])]
            found = [x[found[2] >= least] for x in found]
        return pa.table(list(found), names)

    return rows.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(search, _HITS)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best hits, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return hits.select("query_id", "rank", "vec_id", "score")


def sampled(rows: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors, chosen by a hash of vec_id."""
    found = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("v").toArrow()
    return matrix(found["v"]) if found.num_rows else np.zeros((0, 1))


