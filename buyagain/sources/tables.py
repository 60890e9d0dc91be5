"""Scans and sinks.

Tables live as ``<folder>/<name>.parquet``.  The order log is always read under
its declared schema: an absent Parquet column or one of another type, or a CSV
value that does not fit, fails the read instead of turning silently into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyagain.functions.columns import nan_to_null
from buyagain.schema import EXPORT_TEXT_SCHEMA, FLOAT_COLUMNS, ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the order-line log under its declared schema, NaN in money columns turned into null.

    ``line_seq`` carries each line's position in the export, so later steps can
    follow file order whatever the partitioning.  ``fmt`` is ``parquet`` or
    ``csv`` (with a header); CSV is read with ``FAILFAST`` so a malformed value
    stops the job.
    """
    if fmt == "parquet":
        absent = set(ORDER_LINE_SCHEMA.names) - set(spark.read.parquet(path).columns)
        if absent:
            raise ValueError(f"{path} lacks the columns {sorted(absent)}")
        lines = spark.read.schema(ORDER_LINE_SCHEMA).parquet(path)
    elif fmt == "csv":
        lines = (
            spark.read.schema(ORDER_LINE_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported order log format: {fmt}")
    return missing_as_null(lines)


def missing_as_null(lines: DataFrame) -> DataFrame:
    """Order lines in declared column order with NaN in the money columns turned into null."""
    return lines.select(*[nan_to_null(c).alias(c) if c in FLOAT_COLUMNS else F.col(c) for c in ORDER_LINE_COLUMNS])


def read_export_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw text export under its all-text schema (file name, line number, 19 text fields)."""
    if fmt == "parquet":
        return spark.read.schema(EXPORT_TEXT_SCHEMA).parquet(path)
    if fmt == "csv":
        return spark.read.schema(EXPORT_TEXT_SCHEMA).option("header", True).csv(path)
    raise ValueError(f"unsupported export format: {fmt}")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table as Parquet (replacing it) and return it read back, with the lineage cut."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_scores(scores: DataFrame, path: str, single_file: bool = False, key: str = "customer_id") -> None:
    """Write ``customer_id,result`` as headed CSV, sorted by customer id within and across files.

    A range shuffle sorts the rows so each output file holds one ascending key
    range and file names follow the ranges; the data is only funnelled into one
    file when ``single_file`` is asked for.
    """
    ordered = scores.select(F.col(key).cast("long").alias(key), F.col("result").cast("double"))
    if single_file:
        ordered = ordered.coalesce(1).sortWithinPartitions(key)
    else:
        ordered = ordered.orderBy(key)
    ordered.write.mode("overwrite").option("header", True).csv(path)
