"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the mean of the embeddings of its character n-grams, a text the mean of its words, and a
softmax over two classes scores it. Embeddings and softmax are trained together. An unseen spelling of
a word shares most n-grams with the known one, so it gets nearly the same vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.folds import about, held_out

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
THRESHOLD = 0.3
#: Pieces of a long text that are read for training.
PIECES = 10


def word_grams(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of every word with a space at both ends, and how many each word has."""
    lengths = ends - starts + 2
    first = np.cumsum(lengths) - lengths
    text = np.full(int(lengths.sum()), 0x20, np.uint8)
    inner = np.ones(len(text), dtype=bool)
    inner[first] = inner[first + lengths - 1] = False
    text[inner] = words.take_ranges(raw, starts, ends - starts)
    word, left = np.repeat(np.arange(len(starts)), lengths), np.repeat(first + lengths, lengths) - np.arange(len(text))
    at, owner, grams = np.arange(len(text)), [], []
    for n in SIZES:
        some = at[left >= n]
        grams.append(words.span_hashes(text, some, some + n) % np.uint64(BUCKETS))
        owner.append(word[some])
    owner, grams = np.concatenate(owner), np.concatenate(grams).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return grams[order], np.bincount(owner, minlength=len(starts))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # one row per n-gram bucket
    weights: np.ndarray  # of the two classes
    bias: np.ndarray
    memo: words.Memo = field(default_factory=lambda: words.Memo(np.float64))

    def score(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Runs of a string column: (first row, probability that each text is toxic)."""
        # The softmax of two classes depends on one difference, and averaging is linear: one number a gram.
        gram = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

        def make(new):
            grams, n = word_grams(raw, starts[first[new]], ends[first[new]])
            return np.add.reduceat(gram[grams], np.cumsum(n) - n) / n, np.ones(len(n), np.int64)

        for row, raw, offsets in words.text_runs(column):
            starts, ends = words.word_spans(raw, offsets)
            keys, first, again = np.unique(words.span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
            at, _ = self.memo.find(keys, make)
            text = words.text_of_span(starts, offsets)
            one = self.memo.pool[at][again] if len(keys) else np.zeros(0)
            n = len(offsets) - 1
            mean = np.bincount(text, one, n) / np.maximum(np.bincount(text, minlength=n), 1)
            yield row, 1 / (1 + np.exp(np.clip(-mean - (self.bias[1] - self.bias[0]), -700, 700)))


def train(texts: list[str], toxic: np.ndarray, share: float, size: int = 2, steps: int = 100, rate: float = 0.1, decay: float = 1e-5, least_texts: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax by Adam on all texts at once; ``share`` is the part of toxic texts to expect."""
    grams, weights, owners = [], [], []
    for row, raw, offsets in words.text_runs(pa.array(texts, pa.string())):
        starts, ends = words.word_spans(raw, offsets)
        if not len(starts):
            continue
        found, n = word_grams(raw, starts, ends)
        text = words.text_of_span(starts, offsets)
        per_text = np.bincount(text, minlength=len(offsets) - 1)
        key = np.repeat(text, n) * BUCKETS + found
        keys, back = np.unique(key, return_inverse=True)
        weights.append(np.bincount(back, np.repeat(1 / (n * per_text[text]), n)).astype(np.float32))
        grams.append((keys % BUCKETS).astype(np.int32))
        owners.append((keys // BUCKETS + row).astype(np.int32))
    draw = np.random.default_rng(seed)
    # An n-gram of one or two texts would only learn to recognise those texts.
    spread = np.zeros(BUCKETS, np.int64)
    for some in grams:
        spread += np.bincount(some, minlength=BUCKETS)
    used = np.flatnonzero(spread >= least_texts)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    for i, some in enumerate(grams):
        kept = place[some] >= 0
        grams[i], weights[i], owners[i] = place[some[kept]], weights[i][kept], owners[i][kept]

    def summed(by: list[np.ndarray], size: int, values: Callable[[int], np.ndarray]) -> np.ndarray:
        """Sums by group, run by run, so that the driver needs little memory beyond the rows themselves."""
        return sum((np.bincount(group, values(i), size) for i, group in enumerate(by)), np.zeros(size))

    scale = 20.0  # texts are means of hundreds of words, so single words need large vectors
    values = [draw.normal(0, 0.1, (len(used), size)), draw.normal(0, 0.3, (size, 2)), np.zeros(2)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    truth = np.eye(2)[toxic.astype(int)]
    for step in range(1, steps + 1):
        e, w, b = values
        mean = scale * np.stack([summed(owners, len(texts), lambda r: weights[r] * e[grams[r], i]) for i in range(size)], axis=1)
        logits = mean @ w + b
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = (chance / chance.sum(axis=1, keepdims=True) - truth) / len(texts)
        pull = scale * slope @ w.T
        slopes = [
            np.stack([summed(grams, len(used), lambda r: weights[r] * pull[owners[r], i]) for i in range(size)], axis=1) + decay * e,
            mean.T @ slope,
            slope.sum(axis=0),
        ]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    e, w, b = values
    embeddings = np.zeros((BUCKETS, size))
    embeddings[used] = scale * e
    seen = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    share = min(max(share, 1e-3), 1 - 1e-3)
    b = b + np.array([0, np.log(share / (1 - share)) - np.log(seen / (1 - seen))])
    return ToxicityModel(embeddings, w, b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = 3000, most_chars: int = 3000) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fold.

    The fit is bounded: about ``most_docs`` labels of each class, chosen by a hash of doc_id. A text over
    ``most_chars`` characters is read in pieces of that length together, spread evenly from its start to
    its end. Null and other label values teach nothing. For an empty table of documents the model
    scores every text 0.5; otherwise both classes are needed.
    """
    if docs.isEmpty():
        return ToxicityModel(np.zeros((BUCKETS, 2)), np.zeros((2, 2)), np.zeros(2))
    known = labels.where(~held_out()).where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), "toxic").distinct()
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(n) < 2:
        raise ValueError("training needs labels of both classes outside the held-out fold")
    chosen = about(known.where("toxic = 1"), most_docs).union(about(known.where("toxic = 0"), most_docs))
    size = most_chars // PIECES
    start = lambda i: F.floor(i * (F.length("text") - size) / (PIECES - 1)).cast("int") + 1
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring("text", start(i), F.lit(size))), " ")
    text = F.when(F.length("text") <= most_chars, F.col("text")).otherwise(spread).alias("text")
    found = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = found.select(text, "toxic").toPandas().sort_values(["text", "toxic"])
    if rows["toxic"].nunique() < 2:
        raise ValueError("training needs texts of both classes outside the held-out fold")
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(), n[1] / (n[0] + n[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and toxicity (0 to 1), from each whole text; a null text scores as an empty one."""
    name = f"{id(model)}-{hash(model.embeddings.tobytes())}"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = words.kept_in_worker(name, lambda: model)
        for batch in batches:
            found = [chance for _, chance in own.score(batch.column("text"))]
            column = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "toxicity"])

    rest = docs.drop("toxicity")
    return rest.mapInArrow(score, rest.select("*").schema.add("toxicity", "double"))
