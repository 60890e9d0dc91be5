"""Drop lines that repeat across documents, keeping each in the first document that has it.

Lines are hashed inside the tasks; only (hash, document, position) rows are shuffled. One aggregate
finds the lines held by enough documents and the smallest doc_id of each, and every other document
gets the positions it must drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.storage import written

MIN_CHARS = 10

_LINES = "doc_id long, line_key long, key_bytes int, position int"


def line_keys(batches: Iterator[pa.RecordBatch], min_chars: int = MIN_CHARS) -> Iterator[pa.RecordBatch]:
    """Hash, length and position of every line whose trimmed, A-Z-lowered text has at least ``min_chars`` code points."""
    for batch in batches:
        ids = batch.column("doc_id")
        for row, raw, offsets in words.text_runs(batch.column("text")):
            if not len(raw):
                continue
            # Lines of a run: cut at every \n and at every start of a text.
            breaks = np.flatnonzero(raw == 10)
            starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
            ends = np.sort(np.concatenate((breaks, offsets[1:])))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
            first_line = np.searchsorted(text, np.arange(len(offsets) - 1))
            # Trim: move to the first and last byte that is no white space.
            solid = np.flatnonzero(~words.is_space(raw))
            a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
            some = np.flatnonzero(a < b)
            starts, ends, text = solid[a[some]], solid[b[some] - 1] + 1, text[some]
            chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
            long = np.flatnonzero(chars[ends] - chars[starts] >= min_chars)
            starts, ends, text, line = starts[long], ends[long], text[long], some[long]
            if not len(long):
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(text + row)),
                    pa.array(words.span_hashes(raw, starts, ends).view(np.int64)),
                    pa.array((ends - starts).astype(np.int32)),
                    pa.array((line - first_line[text]).astype(np.int32)),
                ],
                ["doc_id", "line_key", "key_bytes", "position"],
            )


def dedup_lines(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """Every document with its lines after dropping those repeated across documents.

    A line's key is its text without white space at both ends and with A-Z lowered. Keys of at least
    ``MIN_CHARS`` code points found in at least ``min_docs`` documents lose all their lines, except in
    the smallest doc_id that has them, where every copy stays. A null or empty text is one empty line.
    Rows with a null doc_id are kept whole and not counted; rows that share a doc_id count as one
    document. All columns of ``docs`` are returned, ``text`` with the kept lines joined by \\n (null
    stays null), plus n_lines (before dropping) and n_dropped.
    """
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    lines = written(named.mapInArrow(line_keys, _LINES), "line_keys")
    key = ["line_key", "key_bytes"]
    holders = F.count_distinct("doc_id") >= min_docs if min_docs > 2 else F.min("doc_id") < F.max("doc_id")
    repeated = lines.groupBy(key).agg(F.min("doc_id").alias("first_doc"), holders.alias("repeats")).where("repeats")
    # Written, so that the join below can split the rows of a very common line.
    repeated = written(repeated.select(*key, "first_doc"), "repeated_lines")
    dropped = lines.join(repeated, key).where("doc_id > first_doc").select("doc_id", "position")
    dropped = written(dropped, "dropped_lines").groupBy("doc_id").agg(F.collect_set("position").alias("__dropped"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, gone = [], [], []
            for text, drop in zip(batch.column("__text").to_pylist(), batch.column("__dropped").to_pylist()):
                rows = (text or "").split("\n")
                before.append(len(rows))
                gone.append(len(drop or ()))
                if drop:
                    away = set(drop)
                    text = "\n".join(x for i, x in enumerate(rows) if i not in away)
                kept.append(text)
            columns = [c for c in batch.schema.names if not c.startswith("__")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
                [*columns, "__text", "__n_lines", "__n_dropped"],
            )

    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.select(*others, F.col("text").alias("__text")).join(
        dropped.withColumnRenamed("doc_id", "__doc"), F.col("doc_id").cast("long") == F.col("__doc"), "left"
    )
    shape = docs.select(*others).schema.add("__text", "string").add("__n_lines", "long").add("__n_dropped", "long")
    out = joined.drop("__doc").mapInArrow(keep, shape)
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(
        *(F.col("__text").alias("text") if c == "text" else F.col(c) for c in order),
        F.col("__n_lines").alias("n_lines"),
        F.col("__n_dropped").alias("n_dropped"),
    )
