"""Word phrases that occur together more often than their parts suggest, counted exactly over a corpus.

Each task turns its texts into shards of a few MB, one language each, and indexes a shard by its words:
the places of the text sorted by the words that follow, with the word before each place (the
Burrows-Wheeler transform), and the same for the text read backwards. A phrase is an interval in both
orders. From a phrase's interval one look at the words before it gives all phrases that are longer by one
word on the left, with their counts and both new intervals, and likewise on the right.

Counts are summed over shards length by length: a phrase is asked about only if both phrases that it
extends are frequent in the whole corpus. Requests and answers travel packed, by hash of the phrase, and
one of the shards that hold a frequent phrase spells it. Nothing rare locally is lost.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.storage import written

#: Characters of text in a shard; a longer text is one of its own.
SHARD_CHARS = 4 << 20
#: Phrases of one length that one task sums at once.
BUCKET_PHRASES = 4_000_000

#: No phrase crosses these; they do not belong to words either.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~_IS_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])


class Side:
    """The places of a text sorted by their next symbols, with the symbol before each place."""

    def __init__(self, symbols: np.ndarray, depth: int):
        rank, width = symbols.astype(np.uint64), 1
        while width < depth:
            following = np.zeros_like(rank)
            following[: max(0, len(rank) - width)] = rank[width:]
            rank = rank * (rank.max() + np.uint64(1)) + following
            width *= 2
            if width < depth and int(rank.max()) >= 1 << 31:  # the next step must fit 64 bits
                rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        self.places = np.argsort(rank, kind="stable")
        self.before = symbols[self.places - 1]
        self.row_before = np.empty(len(symbols), np.int64)  # the row of the place before each row's place
        self.row_before[np.argsort(self.before, kind="stable")] = np.arange(len(symbols))

    def extend(self, row: np.ndarray, count: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases one symbol longer before the given ones, as intervals (first row, count, first row on the other side).

        The other side sorts the occurrences of a phrase by the symbol before it, so the new interval lies
        there behind all occurrences with a smaller one. Symbol 0 is a break and extends nothing.
        """
        starts = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(row)), count)
        rows = np.arange(len(owner)) + np.repeat(row - starts, count)
        symbol = self.before[rows]
        order = np.argsort(owner * (int(self.before.max()) + 1) + symbol, kind="stable")
        owner, symbol, rows = owner[order], symbol[order], rows[order]
        fresh = np.ones(len(rows), dtype=bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])
        first = np.flatnonzero(fresh)
        size, kept = np.diff(np.append(first, len(rows))), symbol[first] > 0
        first, size = first[kept], size[kept]
        return self.row_before[rows[first]], size, other[owner[first]] + first - starts[owner[first]]


@dataclass
class Shard:
    """Part of the corpus: symbols from 1 for its words in the order of their keys, 0 for a break."""

    lang: str
    words: list[bytes]
    symbols: np.ndarray

    def __post_init__(self):
        flat, sizes = b"".join(self.words), np.array([len(w) for w in self.words], np.int64)
        ends = np.cumsum(sizes)
        own = np.uint64(int.from_bytes(hashlib.blake2b(self.lang.encode(), digest_size=8).digest()))
        self.keys = words.mix(words.span_hashes(np.frombuffer(flat, np.uint8), ends - sizes, ends, words.EXACT) ^ own)

    @classmethod
    def of_texts(cls, lang: str, texts: list[str]) -> Shard:
        text = "\n".join(texts).encode().lower()  # of bytes, this lowers A-Z alone
        raw = np.frombuffer(text, np.uint8)
        inside = np.concatenate(([False], _IS_WORD[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        _, first, number = np.unique(words.span_hashes(raw, starts, ends, words.EXACT), return_index=True, return_inverse=True)
        shard = cls(lang, [text[starts[i] : ends[i]] for i in first], np.zeros(0, np.int32))
        order = np.argsort(shard.keys)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(1, len(order) + 1)
        breaks = np.concatenate(([0], np.cumsum(_IS_BREAK[raw])))
        broken = np.concatenate(([True], breaks[starts[1:]] != breaks[ends[:-1]])) if len(starts) else np.zeros(0, bool)
        symbols = np.zeros(len(starts) + int(broken.sum()) + 1, np.int32)
        symbols[np.arange(len(starts)) + np.cumsum(broken)] = place[number]
        return cls(lang, [shard.words[i] for i in order], symbols)

    def without(self, rare: np.ndarray) -> Shard:
        """The shard with a break for every rare word."""
        place = np.concatenate(([0], np.where(rare, 0, np.cumsum(~rare)))).astype(np.int32)
        return Shard(self.lang, [w for w, gone in zip(self.words, rare) if not gone], place[self.symbols])

    def phrases(self, known: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(keys, counts, a place of each) of the phrases of 2, 3, ... words, by key.

        Of each length that ``known`` covers, only phrases with a true entry are extended. The length
        after the last known one is the last.
        """
        ahead, back = Side(self.symbols, longest), Side(self.symbols[::-1], longest)
        count = np.bincount(self.symbols, minlength=len(self.words) + 1)
        row = np.cumsum(count)[:-1]
        count, other = count[1:], row
        for length in range(2, len(known) + 3):
            row_left, n, other_left = ahead.extend(row, count, other)
            _, _, row_right = back.extend(other, count, row)
            both = np.isin(row_left, row_right)  # reached from the left and from the right: both parts are frequent
            row, count, other = row_left[both], n[both], other_left[both]
            place = ahead.places[row]
            key = self.keys[self.symbols[place] - 1]
            for i in range(1, length):
                key = words.mix(key * np.uint64(3) + self.keys[self.symbols[place + i] - 1])
            order = np.argsort(key)
            yield key[order], count[order], place[order]
            if length - 2 < len(known):
                order = order[known[length - 2]]
                row, count, other = row[order], count[order], other[order]

    def row(self) -> tuple[str, bytes, bytes]:
        return self.lang, b"\n".join(self.words), self.symbols.astype("<i4").tobytes()


_SHARD = "shard long, lang string, words binary, symbols binary"
_REQUEST = "length int, bucket long, shard long, keys binary, counts binary"


def _rows(shape: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in shape.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Shard, list[np.ndarray]]]:
    """(number, shard, answers by length) of every row."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            spelled = row["words"].split(b"\n") if row["words"] else []
            answers = defaultdict(list)
            for part in sorted(row.get("answers") or [], key=lambda x: (x["length"], x["bucket"])):
                answers[part["length"]].append(np.frombuffer(part["answer"], "<i8"))
            yield row["shard"], Shard(row["lang"], spelled, np.frombuffer(row["symbols"], "<i4")), answers


def _answers(answers: dict, length: int) -> np.ndarray:
    return np.concatenate(answers.get(length) or [np.zeros(0, np.int64)])


def _requests(length: int, number: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted keys and their counts, cut by bucket."""
    bucket = (keys >> np.uint64(40)).astype(np.int64) * buckets >> 24
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    return _rows(_REQUEST, [
        (length, int(bucket[a]), number, keys[a:b].tobytes(), counts[a:b].astype("<i4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:])
    ])


def _totals(requests: DataFrame, least: int) -> DataFrame:
    """An answer to each request: per phrase 0 if it is rare in the corpus, else its total count.

    The total is negative for all shards but one, which is to spell the phrase.
    """

    def total(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("shard")
        each = [np.frombuffer(k, np.uint64) for k in bucket["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, "<i4") for c in bucket["counts"].to_pylist()])
        _, first, back = np.unique(np.concatenate(each), return_index=True, return_inverse=True)
        sums = np.zeros(len(first), np.int64)
        np.add.at(sums, back, counts)
        answer = np.where(sums >= least, -sums, 0)[back]
        answer[first] *= -1
        parts = np.split(answer.astype("<i8"), np.cumsum([len(k) for k in each])[:-1])
        return pa.table([bucket["shard"], bucket["length"], bucket["bucket"], pa.array([p.tobytes() for p in parts], pa.binary())], ["shard", "length", "bucket", "answer"])

    return written(requests.groupBy("bucket").applyInArrow(total, "shard long, length int, bucket long, answer binary"), "phrase_totals")


def _with_answers(shards: DataFrame, answers: DataFrame) -> DataFrame:
    """Each shard with the answers to its own requests."""
    heard = answers.groupBy("shard").agg(F.collect_list(F.struct("length", "bucket", "answer")).alias("answers"))
    return shards.join(heard, "shard", "left")


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns (lang, phrase, size, n), with the words of a phrase joined by spaces, and (lang, n): all word
    occurrences. A-Z count as a-z. Words end at spaces, tabs and ``BREAKS``, and no phrase crosses one of
    the latter or the end of a text. Overlapping occurrences all count. A null lang is ``und``; null and
    empty texts hold nothing. Only lang and text are read; repeated rows count each time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, defaultdict(list), defaultdict(int)

        def close(lang: str) -> pa.RecordBatch:
            nonlocal number
            number += 1
            size.pop(lang)
            shard = Shard.of_texts(lang, held.pop(lang))
            return _rows(f"{_SHARD}, n long", [(number, *shard.row(), int(np.count_nonzero(shard.symbols)))])

        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                lang = lang.as_py()
                held[lang].append(text.as_py())
                size[lang] += len(held[lang][-1])
                if size[lang] >= SHARD_CHARS:
                    yield close(lang)
            while sum(size.values()) >= 4 * SHARD_CHARS:  # many languages at once
                yield close(max(size, key=size.get))
        for lang in list(held):
            yield close(lang)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, shard, _ in _shards(batches):
            yield _requests(1, number, shard.keys, np.bincount(shard.symbols, minlength=len(shard.words) + 1)[1:], buckets)

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, shard, answers in _shards(batches):
            total = _answers(answers, 1)
            spell = np.flatnonzero(total > 0)
            names = b"\n".join(shard.words[i] for i in spell)
            yield _rows(f"{_SHARD}, names binary, totals binary", [(number, *shard.without(total == 0).row(), names, total[spell].tobytes())])

    def ask_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, shard, answers in _shards(batches):
            known = [_answers(answers, n) != 0 for n in range(2, length)]
            *_, (keys, counts, _) = shard.phrases(known, longest)
            yield _requests(length, number, keys, counts, buckets)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard, answers in _shards(batches):
            totals = [_answers(answers, n) for n in range(2, longest + 1)]
            for size, (total, (_, _, place)) in enumerate(zip(totals, shard.phrases([t != 0 for t in totals[:-1]], longest)), 2):
                chosen = np.flatnonzero(total > 0)
                text = [b" ".join(shard.words[s - 1] for s in shard.symbols[p : p + size]).decode() for p in place[chosen]]
                yield _rows("lang string, phrase string, size int, n long", [(shard.lang, t, size, int(n)) for t, n in zip(text, total[chosen])])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = written(texts.mapInArrow(cut, f"{_SHARD}, n long"), "phrase_shards")
    sizes = shards.groupBy("lang").agg(F.sum("n").alias("n"))
    spread = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(spread, -(-(shards.agg(F.sum("n")).first()[0] or 0) // BUCKET_PHRASES))

    shards = shards.drop("n")
    answers = _totals(shards.mapInArrow(ask_words, _REQUEST), least)
    trimmed = written(_with_answers(shards, answers).mapInArrow(trim, f"{_SHARD}, names binary, totals binary"), "frequent_words")

    def name_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, names, totals in zip(*(batch.column(c).to_pylist() for c in ("lang", "names", "totals"))):
                rows = zip(names.decode().split("\n"), np.frombuffer(totals, "<i8").tolist())
                yield _rows("lang string, phrase string, size int, n long", [(lang, w, 1, n) for w, n in rows])

    shape = "lang string, phrase string, size int, n long"
    single = trimmed.select("lang", "names", "totals").mapInArrow(name_words, shape)
    shards, heard = trimmed.select("shard", "lang", "words", "symbols"), []
    for length in range(2, longest + 1):
        source = _with_answers(shards, reduce(DataFrame.union, heard)) if heard else shards
        heard.append(_totals(source.mapInArrow(ask_phrases, _REQUEST), least))
    several = _with_answers(shards, reduce(DataFrame.union, heard)).mapInArrow(spell, shape) if heard else single.limit(0)
    return written(single.union(several), "phrases"), sizes


def collocations(docs: DataFrame, most: int = 2000, longest: int = 4, least: int = 30) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` strongest phrases of each language.

    Phrases are those of ``count_phrases`` with two words or more: a is a phrase's count and n that of all
    words. Cut in two, with counts l and r of its parts, it scores floor(2,000,000 a / (l + r)); the
    weakest cut counts, the first of equal ones. A phrase goes if a longer one holds it and occurs at least
    80% as often. Ranked by score, then a, then the phrase in byte order.
    """
    phrases, sizes = count_phrases(docs, longest, least)
    several = phrases.where("size > 1").withColumn("word", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("word", start, size), " ")
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "size", "word", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cuts = cuts.join(counts, ["lang", "left"]).join(counts.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    score = F.expr("cast(a as decimal(38, 0)) * 2000000 div (cast(l as decimal(38, 0)) + r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = several.where("size > 2").select("lang", "n", "size", "word", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
    inner = inner.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1), lambda i: F.array_join(F.slice("word", i, F.col("m")), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(38, 0)) * 100 < cast(a as decimal(38, 0)) * 80")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
