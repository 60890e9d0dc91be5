"""Stretches of text that repeat themselves at once, such as a sentence said five times in a row.

A run is a stretch of words in which words one period apart are equal, at least two periods long, and
not extendable. Runs are found with a dictionary of basic factors: a name for every stretch of 1, 2,
4, 8, ... words, equal for equal stretches. For periods of L to 2L words, with L a power of two:

1. A run of such a period holds a stretch of L words that occurs again one period later. Occurrences that
   follow each other within L / 2 form one arithmetic progression, so within 2L of a place a stretch has
   at most four progressions, and only their first and last members can propose a period that is new.
2. Each proposal is extended to both sides, by comparing names from the longest to the shortest.
3. Equal stretches are one run, with the smallest period proposed.

No run is shorter than ``SHORTEST`` words, so periods below 4 follow from stretches of 4 words too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words

SHORTEST = 12
_FIRST = 2  # stretches of 2 ** 2 words come first
_PROGRESSIONS = 4


def _unique_names(n: int, level: int) -> np.ndarray:
    """Names that nothing else has."""
    return words.mix(np.arange(n, dtype=np.uint64) + np.uint64((level + 1) << 48))


class Factors:
    """Names of all stretches of 2^k symbols; one that runs over the end has a name of its own."""

    def __init__(self, symbols: np.ndarray):
        self.names = [symbols]

    def level(self, k: int) -> np.ndarray:
        while len(self.names) <= k:
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            names = _unique_names(len(last), len(self.names))
            if len(last) > half:
                names[:-half] = words.mix(last[:-half] * np.uint64(3) + last[half:])
            self.names.append(names)
        return self.names[k]

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols before and from the places a and b are equal."""
        before, after = np.zeros_like(a), np.zeros_like(a)
        for k in range(len(self.names) - 1, -1, -1):
            names = self.names[k]
            after += (names[a + after] == names[b + after]).astype(np.int64) << k
            left = a - before - (1 << k)
            same = (names[np.maximum(left, 0)] == names[np.maximum(left + b - a, 0)]) & (left >= 0)
            before += same.astype(np.int64) << k
        return before, after


def _near_pairs(places: np.ndarray, group: np.ndarray, of: np.ndarray, to: np.ndarray, size: int) -> list[np.ndarray]:
    """(place, distance) from the members ``of`` to the next four members ``to``, at distances of size to 2 * size."""
    found, after = [], np.searchsorted(to, of, side="right")
    for step in range(_PROGRESSIONS):
        known = after + step < len(to)
        a, b = of[known], to[after[known] + step]
        away = places[b] - places[a]
        fits = (group[a] == group[b]) & (away >= size) & (away < 2 * size)
        found.append(np.stack((places[a[fits]], away[fits])))
    return found


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run, by start and period, in symbols that are equal for equal words.

    Runs have at least ``SHORTEST`` symbols; ``longest`` bounds how many symbols one can have.
    """
    factors, found, alive, k = Factors(symbols), [], np.arange(len(symbols)), _FIRST
    names = factors.level(k)
    for period in range(1, 1 << k):
        equal = np.flatnonzero(names[:-period] == names[period:])
        found.append(np.stack((equal, np.full(len(equal), period))))
    while len(alive) and 2 << k <= longest:
        names, size = factors.level(k), 1 << k
        places = alive[np.argsort(names[alive], kind="stable")]
        same = names[places[1:]] == names[places[:-1]]
        places = places[np.concatenate(([False], same)) | np.concatenate((same, [False]))]  # the others do not recur, nor does what holds them
        alive, same = np.sort(places), names[places[1:]] == names[places[:-1]]
        group = np.concatenate(([0], np.cumsum(~same)))
        close = same & (np.diff(places) <= size // 2)
        heads = np.flatnonzero(np.concatenate(([True], ~close)))
        tails = np.flatnonzero(np.concatenate((~close, [True])))
        if len(places):
            found += _near_pairs(places, group, np.arange(len(places)), heads, size) + _near_pairs(places, group, tails, tails, size)
        k += 1
    if len(alive):  # equal stretches can be longer than those compared so far
        factors.level(longest.bit_length() - 1)
    start, period = np.concatenate(found, axis=1)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    # Neighbouring places that propose one period lie in the same run.
    key = np.unique(period * len(symbols) + start)
    key = key[np.diff(key, prepend=-2) != 1]
    period, start = np.divmod(key, len(symbols))
    before, after = factors.extend(start, start + period)
    runs = np.stack((start - before, start + period + after, period), axis=1)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= SHORTEST) & (length >= 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]  # a multiple of the period gives the same stretch
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _symbols(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One symbol a word, equal for equal words of one text, and after each text one that occurs once."""
    n = len(starts)
    symbols = _unique_names(n + texts, -1)
    symbols[np.arange(n) + text] = words.mix(words.span_hashes(raw, starts, ends, words.EXACT) + text.astype(np.uint64))
    return symbols


def _joined(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """The words of each text with one space between them."""
    lengths = ends - starts + 1
    out = words.take_ranges(np.append(raw, np.uint8(0x20)), starts, lengths)
    until = np.cumsum(lengths)
    out[until - 1] = 0x20
    last = np.flatnonzero(np.diff(text, append=-1))
    out = np.delete(out, until[last] - 1)
    sizes = np.bincount(text, lengths, texts).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(np.maximum(sizes - 1, 0))))
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.string())


def mark_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) for every row: the runs of its whole text, and the text with each run said once.

    ``runs`` are (start, length, period) in words, counted from 0, by start and period. Words are
    stretches without white space, compared exactly. ``text`` joins, by single spaces, the words that no
    run holds after its first period. Null and empty texts have no runs and an empty text. Only doc_id
    and text are read; repeated rows stay separate.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, raw, offsets in words.text_runs(batch.column("text")):
                texts = len(offsets) - 1
                starts, ends = words.word_spans(raw, offsets)
                text = words.text_of_span(starts, offsets)
                count = np.bincount(text, minlength=texts)
                first = np.concatenate(([0], np.cumsum(count)))  # word numbers within the run of texts
                runs = find_runs(_symbols(raw, starts, ends, text, texts), int(count.max(initial=0)))
                owner = np.searchsorted(first[1:] + np.arange(1, texts + 1), runs[:, 0], side="right")
                begin, end = runs[:, 0] - owner, runs[:, 1] - owner
                inside = np.bincount(begin + runs[:, 2], minlength=len(starts) + 1) - np.bincount(end, minlength=len(starts) + 1)
                kept = np.cumsum(inside)[: len(starts)] == 0
                fields = [begin - first[owner], end - begin, runs[:, 2]]
                bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=texts))))
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
                )
                once = _joined(raw, starts[kept], ends[kept], text[kept], texts)
                yield pa.RecordBatch.from_arrays([ids.slice(row, texts), lists, once], ["doc_id", "runs", "text"])

    shape = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, shape)


def describe_runs(marked: DataFrame) -> DataFrame:
    """One row per row of ``mark_runs``: how many runs, the longest one, and hashes of all runs and of the text.

    Of equally long runs the first counts, then the one with the smaller period; without a run its four
    columns are null. ``exponent_milli`` is its length over its period, in thousandths, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = marked.select("doc_id", "runs", "text", longest.alias("top"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
