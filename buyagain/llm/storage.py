"""Tables that the operators write between steps, in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyagain.session import new_location


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that a lost executor costs a re-read and no recomputation."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
