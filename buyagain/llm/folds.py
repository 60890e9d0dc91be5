"""Bounded training samples and the fold kept out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept for testing: about a quarter, chosen by a checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def about(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all rows if there are no more."""
    share = most / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
