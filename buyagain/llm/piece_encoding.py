"""Corpus-wide SentencePiece encoding: best unigram segmentation per document, with byte fallback."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.pieces import UnigramEncoder


def piece_encoder(path: str) -> UnigramEncoder:
    """One encoder per model file and Python worker."""
    return words.kept_in_worker(f"pieces {path}", lambda: UnigramEncoder(path))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, pieces) for every row: piece ids of the whole text, empty for a null or empty one.

    Only doc_id and text are read; repeated rows stay separate.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, found, bounds in piece_encoder(model).encode(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(lists)), lists], ["doc_id", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, pieces array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, pieces, text): the exact text back from its piece ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            lists = batch.column("pieces")
            flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [encoder.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "pieces", "text"]
            )

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, pieces array<int>, text string")


def piece_digest(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_pieces, ids_crc32, text_crc32) for every row, the last of the text decoded from its ids.

    Checksums are unsigned; ids count as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            ids = batch.column("doc_id")
            for row, found, bounds in encoder.encode(batch.column("text")):
                each = [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [bounds[1:] - bounds[:-1], [zlib.crc32(x.astype("<u4")) for x in each], [zlib.crc32(encoder.decode(x)) for x in each]]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(each)), *(pa.array(c, pa.int64()) for c in columns)],
                    ["doc_id", "n_pieces", "ids_crc32", "text_crc32"],
                )

    shape = "doc_id long, n_pieces long, ids_crc32 long, text_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, shape)
