"""Import of the raw order log: CSV files with a header and no column for a line's place.

Deduplication and fills follow file order, which Spark does not keep. The import gives every line its
place once: a line is known by its file, the block of the file that one task read, and its offset in
that block. Sums over the blocks turn this into one number for the whole log, and the written table
carries it as ``line_seq`` from then on.

Where fields may hold line breaks, a block can begin inside a field. A first pass finds how each block
ends if it begins inside a field and if it does not; from block to block this tells where every one begins.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buyagain.schema import ORDER_LINE_SCHEMA
from buyagain.session import new_location
from buyagain.sources.tables import read_orders

POSITION = "line_seq"
QUOTES = {"quote": '"', "escape": '"'}
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|)'
#: Text whose quoted fields all end in it.
_ENDED = re.compile(f"{_FIELD}(?:,{_FIELD})*+")
_HEADER_LENGTH = 1 << 16


def with_positions(rows: DataFrame, position: str = POSITION) -> DataFrame:
    """``rows`` of a file scan numbered from 1 without gaps: by file name, then by place in the file.

    ``rows`` must come straight from the files, since a line's offset is that within its scan. They are
    written first, so that no later step can number them anew.
    """
    spark = rows.sparkSession
    path = new_location(spark, "numbered_lines")
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    rows.select("*", *place).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    # One row per block of a file, so the window over all of them stays small.
    blocks = placed.groupBy("_file", "_block").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_ahead"))
    numbered = placed.join(blocks, ["_file", "_block"]).withColumn(position, F.col("_at") + F.col("_ahead"))
    return numbered.drop("_file", "_block", "_at", "_ahead")


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was open before it."""
    if '"' not in line:
        return inside
    return _ENDED.fullmatch('"' + line if inside else line) is None


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    """((file, block), its lines in pieces) in the order of the scan."""

    def pieces() -> Iterator[tuple[tuple[str, int], pa.Array]]:
        for batch in batches:
            file, block, lines = (batch.column(c) for c in ("file", "block", "value"))
            at = 0
            while at < len(lines):
                key, end = (file[at].as_py(), block[at].as_py()), len(lines)
                if (file[end - 1].as_py(), block[end - 1].as_py()) != key:
                    end = next(i for i in range(at, end) if (file[i].as_py(), block[i].as_py()) != key)
                yield key, lines.slice(at, end - at)
                at = end

    for key, found in groupby(pieces(), key=lambda piece: piece[0]):
        yield key, (lines for _, lines in found)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block its first line, and for a start outside and inside a field: records begun, and whether it ends inside."""
    for (file, block), pieces in _by_block(batches):
        first, begun, inside = None, [0, 0], [False, True]
        for lines in pieces:
            filled = ~pc.is_in(lines, pa.array(["", "\r"], lines.type)).to_numpy(zero_copy_only=False)
            if first is None and filled.any():
                first = lines[int(filled.argmax())].as_py()[:_HEADER_LENGTH]
            quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist()
            # Only a line with a quote can change whether a field is open.
            before, at = np.concatenate(([0], np.cumsum(filled))).tolist(), 0
            for upto in [*quoted, len(lines) - 1]:
                for start in (0, 1):
                    begun[start] += 0 if inside[start] else before[upto + 1] - before[at]
                    inside[start] = ends_inside(lines[upto].as_py(), inside[start]) if at <= upto else inside[start]
                at = upto + 1
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "first": first if block == 0 else None, "begun": begun, "inside": inside}])


def _records(batches: Iterator[pa.RecordBatch], starts: dict[tuple[str, int], tuple[bool, int]]) -> Iterator[pa.RecordBatch]:
    """Every record but the headers with its place; one that reaches into another block comes in parts, each with its block."""
    for (file, block), pieces in _by_block(batches):
        inside, at = starts[file, block]
        part, held, header = (block if inside else None), [], block == 0
        for lines in pieces:
            places, parts, records = [], [], []
            for line in lines.to_pylist():
                if not inside:
                    if line in ("", "\r"):
                        continue
                    at += 1
                inside = ends_inside(line, inside) if '"' in line else inside
                if inside or held:
                    held.append(line)
                if inside:
                    continue
                if not header:
                    places.append(at)
                    parts.append(part)
                    records.append(("\n".join(held) if held else line).removesuffix("\r"))
                part, held, header = None, [], False
            yield _batch(places, parts, records)
        if held:
            yield _batch([at], [block], ["\n".join(held)])


def _batch(places: list[int], parts: list[int | None], records: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(parts, pa.int64()), pa.array(records, pa.string())], ["at", "part", "record"])


def read_quoted(spark: SparkSession, files: str, fields: T.StructType, position: str = POSITION) -> DataFrame | None:
    """The numbered rows of CSV files whose quoted fields may hold line breaks, read in blocks.

    None if the files' lines end with a carriage return alone, at which text cannot be cut here.
    """
    text = spark.read.text(files, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    surveyed = text.mapInArrow(_survey, "file string, block long, first string, begun array<long>, inside array<boolean>")
    starts, at, inside, before, cut = {}, 0, False, None, False
    for b in sorted(surveyed.collect(), key=lambda b: (b["file"], b["block"])):  # one row per block of a file
        if b["file"] != before:
            before, inside = b["file"], False
        header = b["first"]
        if header is not None:
            header = header.removesuffix("\r")
            if "\r" in header:
                return None
            names = next(csv.reader([header]))
            if [n.lower() for n in names] != [n.lower() for n in fields.names]:
                raise ValueError(f"{before} has the header {names}, not {fields.names}")
        # The header counts as the record before the file's first.
        starts[b["file"], b["block"]] = (inside, at - (header is not None))
        at += b["begun"][inside] - (header is not None)
        inside = b["inside"][inside]
        cut = cut or inside
    pieces = text.mapInArrow(lambda batches: _records(batches, starts), "at long, part long, record string")
    records = pieces.where("part is null").select("at", "record")
    if cut:
        parts = pieces.where("part is not null").groupBy("at").agg(F.sort_array(F.collect_list(F.struct("part", "record"))).alias("parts"))
        records = records.unionByName(parts.select("at", F.array_join("parts.record", "\n").alias("record")))
    row = F.from_csv("record", fields.simpleString()[len("struct<"):-1].replace(":", " "), {"mode": "FAILFAST", "multiLine": "true", **QUOTES})
    return records.select(F.col("at").alias(position), row.alias("row")).select(position, "row.*")


def import_raw_log(spark: SparkSession, files: str, out: str, line_breaks: bool = True) -> DataFrame:
    """Read a raw log from CSV, write it as the order-line table ``out`` with ``line_seq``, and return that table.

    Files count in ascending order of their names. Values must fit their declared types, and headers
    their names, or the import stops. Empty fields, empty text and NaN are missing. Text keeps its case
    and white space. Fields in quotes may hold commas, doubled quotes and, with ``line_breaks``, line
    breaks. Files of any size are read in blocks, unless lines end with a carriage return alone.
    """
    fields = T.StructType([f for f in ORDER_LINE_SCHEMA.fields if f.name != POSITION])
    lines = read_quoted(spark, files, fields) if line_breaks else None
    if lines is None:
        options = {"header": True, "enforceSchema": False, "mode": "FAILFAST", "multiLine": line_breaks, **QUOTES}
        lines = with_positions(spark.read.schema(fields).options(**options).csv(files))
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    lines = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    lines.select(*ORDER_LINE_SCHEMA.names).write.parquet(out)
    return read_orders(spark, out)
