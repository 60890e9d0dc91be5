"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow string column.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z count as a-z. Both rules
act on single ASCII bytes, so they hold for UTF-8 text without decoding it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, so that work arrays stay small.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input affects every bit of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64))
#: Byte codes under which A-Z and a-z are equal.
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2^64, kept for the next call."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, RUN_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def is_space(raw: np.ndarray) -> np.ndarray:
    """Which bytes are white space between words."""
    return ~_IS_WORD[raw]


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, bytes of the run, offsets of its texts).

    A null counts as an empty text. A run holds at least one text, however long it is.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + RUN_BYTES, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of a run; words never cross from one text to the next."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = _IS_WORD[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hash of every span of a run, from one running sum over its bytes."""
    power, inverse = _power_tables(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes[raw] * power[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def text_of_span(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index, within the run, of the text that holds each span."""
    return np.searchsorted(offsets, starts, side="right") - 1


def take_ranges(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``pool[start : start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class Memo:
    """Values of distinct 64-bit keys, computed once per Python worker and kept for later batches.

    Each key owns a stretch of ``pool``. When keys and pool together pass ``limit`` bytes all of it is
    let go, so a worker's memory stays bounded whatever the corpus holds; results do not depend on it.
    """

    def __init__(self, dtype: type, limit: int = 48 << 20):
        self.dtype, self.limit = dtype, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, self.dtype)

    def find(self, keys: np.ndarray, make: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """(starts, lengths) in ``pool`` of sorted distinct keys.

        ``make`` gets the positions of the keys not seen before and returns their values, one
        after the other, and how many each has.
        """
        if sum(x.nbytes for x in (self.keys, self.starts, self.lengths, self.pool)) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            new = np.flatnonzero(~known)
            values, lengths = make(new)
            starts = len(self.pool) + np.cumsum(lengths) - lengths
            self.pool = np.concatenate((self.pool, values.astype(self.dtype, copy=False)))
            self.keys, self.starts, self.lengths = (
                np.insert(old, at[new], more)
                for old, more in ((self.keys, keys[new]), (self.starts, starts), (self.lengths, lengths))
            )
            at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.lengths[at]


_kept: dict[str, object] = {}


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """The value of that name in this Python worker, made once so that its memo serves later tasks.

    Only the latest name is kept: a worker that goes on to another step lets the last one's model go.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]
