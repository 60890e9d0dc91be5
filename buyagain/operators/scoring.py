"""Completing a score table so that every known customer gets a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_scores(universe: DataFrame, scores: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every customer of ``universe`` with its score, 0.0 when unscored; scores of unknown customers drop."""
    return universe.select(key).join(scores.select(key, "result"), on=key, how="left").select(
        key, F.coalesce(F.col("result").cast("double"), F.lit(0.0)).alias("result")
    )
