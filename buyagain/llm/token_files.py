"""Token ids of a corpus as ORC files: sorted by document id, run-length encoded, indexed.

ORC stores integer columns with run-length encoding, keeps minima and maxima per stripe and per
10,000 rows, and a Bloom filter on the document id. A reader of one document skips nearly all stripes,
and a reader of the whole corpus takes the stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyagain.llm import tokens
from buyagain.llm.storage import written

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(32 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write (doc_id, tokens) under ``folder`` in ascending doc_id order.

    Each document ends with ``end_id``. A null or empty text is the end id alone; a null doc_id sorts
    first; equal doc_ids stay separate rows. Only doc_id and text are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer, memory=96 << 20)
        for batch in batches:
            ids = batch.column("doc_id")
            for row, found, bounds in encoder.encode(batch.column("text")):
                found, bounds = tokens.with_end(found, bounds, end_id)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(bounds) - 1), lists], ["doc_id", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, tokens array<int>").write.options(**ORC_OPTIONS).orc(folder)


def read_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """The tokens of one document; stripes that cannot hold it are skipped."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(folder).where(F.col("doc_id") == doc_id)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document its place in the corpus-wide id stream, its length and a checksum.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0  # rows of one block of a file come in their order there
        for batch in batches:
            lists = batch.column("tokens")
            bounds = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().view("<u4")).cast("B")  # no copy: batches can be large
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()), pa.array(np.arange(at, at + batch.num_rows)), batch.column("file"), batch.column("block")],
                ["doc_id", "n_tokens", "ids_crc32", "at", "file", "block"],
            )
            at += batch.num_rows

    stored = spark.read.schema("doc_id long, tokens array<int>").orc(folder)
    rows = written(
        stored.select("doc_id", "tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block")).mapInArrow(
            digest, "doc_id long, n_tokens long, ids_crc32 long, at long, file string, block long"
        ),
        "token_index",
    )
    # One row per file, so the window over all of them stays small.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"))
    before = Window.orderBy(F.col("least").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("file").orderBy("block", "at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("ahead") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
