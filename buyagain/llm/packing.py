"""Fixed-length training sequences from whole documents, similar documents side by side.

Each document's hashed token counts are projected to four coordinates. A Hilbert curve through that
space gives every document one sortable key under which neighbours are alike. Documents are
range-partitioned by key, and every partition is poured into sequences without gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import tokens, words
from buyagain.llm.storage import written

AXES, BITS = 4, 10
#: Stretches the mean projection of a text over the grid; other values only move documents on the curve.
SPREAD = 12.0

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tokens binary"
)


def hilbert_key(grid: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below 2^bits, one row a point."""
    x = grid.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of every sub-cube, from the largest
        low = (1 << level) - 1
        for i in range(axes):
            turned = (x[i] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | (x[i] >> level & 1)
    return key


def project(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Grid coordinates of each text: the mean of a fixed pseudo-random vector per token id."""
    width = int(ids.max(initial=0)) + 1
    noise = words.mix(np.arange(1, width * AXES + 1, dtype=np.uint64)).reshape(width, AXES)
    table = noise.astype(np.float64) / 2.0**63 - 1
    out = np.empty((len(bounds) - 1, AXES))
    for k in range(AXES):
        sums = np.concatenate(([0.0], np.cumsum(table[ids, k])))
        out[:, k] = np.diff(sums[bounds])
    mean = out / np.maximum(np.diff(bounds), 1)[:, None]
    return np.clip((0.5 + 0.5 * np.tanh(SPREAD * mean)) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def cut_lengths(left: int, size: int) -> list[int]:
    """Sequence lengths for the end of a partition: powers of two, which need no padding."""
    return [1 << k for k in range(size.bit_length() - 1, -1, -1) if left >> k & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens (a power of two).

    Every document is its token ids and ``end_id``; a null or empty text is the end id alone. A
    document may be cut anywhere; each id lies in exactly one piece. All sequences are full but the
    last few of each partition, whose lengths are powers of two, so none needs padding. Equal texts
    and equal doc_ids stay separate documents. Only doc_id and text are read.

    Returns one row per piece, ``PIECES``: where it starts in its document and in its sequence, and
    its ids as little-endian unsigned 32-bit integers in ``tokens``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        narrow = max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        for batch in batches:
            ids = batch.column("doc_id")
            for row, found, bounds in encoder.encode(batch.column("text")):
                keys = hilbert_key(project(found, bounds))
                found, bounds = tokens.with_end(found, bounds, end_id)
                raw = found.astype("<u2" if narrow else "<u4")
                held = pa.Array.from_buffers(
                    pa.large_binary(), len(keys), [None, pa.py_buffer(bounds * raw.itemsize), pa.py_buffer(raw)]
                ).cast(pa.binary())
                width = pa.array(np.full(len(keys), raw.itemsize, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(keys)), pa.array(keys), width, held], ["doc_id", "key", "width", "ids"]
                )

    def pour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        waiting: list[tuple] = []  # pieces of the sequence that is being filled

        def rows(pieces):
            columns = list(zip(*pieces))
            kinds = [pa.int64()] * 7 + [pa.binary()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def piece(doc, start, ids, total, sequence, offset):
            raw = ids.tobytes()
            return doc, start, len(ids), zlib.crc32(raw), total, sequence, offset, raw

        for batch in batches:
            done: list[tuple] = []
            for doc, width, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "width", "ids"))):
                ids, at = np.frombuffer(raw, f"<u{width}").astype("<u4"), 0
                while at < len(ids):
                    take = min(size - filled, len(ids) - at)
                    waiting.append((doc, at, ids[at : at + take], len(ids), sequence, filled))
                    at, filled = at + take, filled + take
                    if filled == size:
                        done += [piece(*x) for x in waiting]
                        waiting, sequence, filled = [], sequence + 1, 0
                if len(done) >= 4096:
                    yield rows(done)
                    done = []
            if done:
                yield rows(done)
        done, offset, ends = [], 0, cut_lengths(filled, size)
        for doc, start, ids, total, _, _ in waiting:
            while len(ids):
                take = min(ends[0] - offset, len(ids))
                done.append(piece(doc, start, ids[:take], total, sequence, offset))
                start, ids, offset = start + take, ids[take:], offset + take
                if offset == ends[0]:
                    ends, sequence, offset = ends[1:], sequence + 1, 0
        if done:
            yield rows(done)

    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, key long, width int, ids binary")
    # Written first: range partitioning reads its input twice, and encoding is the costly part.
    keyed = written(encoded, "packing_tokens")
    return keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(pour, PIECES)
