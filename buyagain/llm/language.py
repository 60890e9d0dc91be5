"""Language identification by unigram piece models that sum over all segmentations.

Each language has its own probability for every piece of one fixed public vocabulary. The probability
of a word is the sum over all ways to cut it into pieces, by the forward algorithm; a text multiplies
its words. Piece probabilities are fitted by expectation-maximisation on word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.pieces import PieceTrie, by_size, read_pieces
from buyagain.llm.folds import held_out
from buyagain.llm.storage import written

#: Probability of a byte that is read without a piece.
BYTE = 1e-5
#: Longer words count as several, so that no probability runs out of range.
LONGEST = 40


def _cut_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of all words, long ones cut into stretches of at most ``LONGEST`` bytes."""
    starts, ends = words.word_spans(raw, offsets)
    text, parts = words.text_of_span(starts, offsets), -(-(ends - starts) // LONGEST)
    if len(parts) and parts.max() > 1:
        step = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends, text = np.repeat(starts, parts) + step * LONGEST, np.repeat(ends, parts), np.repeat(text, parts)
        ends = np.minimum(ends, starts + LONGEST)
    return starts, ends, text


@dataclass
class LanguageModel:
    languages: list[str]
    trie: PieceTrie
    chances: np.ndarray  # of each piece in each language
    memo: words.Memo = field(default_factory=lambda: words.Memo(np.float64))

    def word_scores(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of every word in every language, over all segmentations."""
        out = np.zeros((len(starts), len(self.languages)))
        for size, some in by_size(lengths):
            forward = np.zeros((size + 1, len(some), len(self.languages)))
            forward[0] = 1
            for at in range(size):
                forward[at + 1] += forward[at] * BYTE
                for end, rows, number in self.trie.pieces_from(raw, starts[some], at, size):
                    forward[end, rows] += forward[at, rows] * self.chances[number]
            out[some] = np.log(forward[size])
        return out

    def score(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Runs of a column of lower-case texts: (first row, summed log probability of each text in each language)."""
        k = len(self.languages)
        for row, raw, offsets in words.text_runs(column):
            starts, ends, text = _cut_words(raw, offsets)
            keys, first, again = np.unique(words.span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
            make = lambda new: (self.word_scores(raw, starts[first[new]], (ends - starts)[first[new]]).ravel(), np.full(len(new), k))
            at, _ = self.memo.find(keys, make)
            one = self.memo.pool[at[:, None] + np.arange(k)][again] if len(keys) else np.zeros((0, k))
            total = np.zeros((len(offsets) - 1, k))
            for i in range(k):
                total[:, i] = np.bincount(text, one[:, i], len(total))
            yield row, total


def fit_piece_chances(counted: dict[bytes, np.ndarray], trie: PieceTrie, pieces: int, rounds: int = 4) -> np.ndarray:
    """Piece probabilities per language from {word: its count in each language}, by expectation-maximisation."""
    texts, weight = zip(*((w[i : i + LONGEST], n) for w, n in counted.items() for i in range(0, len(w), LONGEST)))
    weight = np.array(weight, float)
    lengths = np.array([len(t) for t in texts])
    raw, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths
    groups = []
    for size, some in by_size(lengths):
        edges = [[(end, rows, number) for end, rows, number in trie.pieces_from(raw, starts[some], at, size)] for at in range(size)]
        groups.append((size, some, edges))
    k = weight.shape[1]
    chances = np.full((pieces, k), 1.0 / pieces)
    for _ in range(rounds):
        expected = np.full((pieces, k), 0.05)
        for size, some, edges in groups:
            forward, backward = np.zeros((2, size + 1, len(some), k))
            forward[0] = backward[size] = 1
            for at in range(size):
                forward[at + 1] += forward[at] * BYTE
                for end, rows, number in edges[at]:
                    forward[end, rows] += forward[at, rows] * chances[number]
            for at in range(size - 1, -1, -1):
                backward[at] += backward[at + 1] * BYTE
                for end, rows, number in edges[at]:
                    backward[at, rows] += backward[end, rows] * chances[number]
            share = weight[some] / forward[size]
            for at in range(size):
                for end, rows, number in edges[at]:
                    np.add.at(expected, number, forward[at, rows] * chances[number] * backward[end, rows] * share[rows])
        chances = expected / expected.sum(axis=0)
    return chances


def fit_language_model(docs: DataFrame, vocabulary: str, most_docs: int = 4000, most_words: int = 40_000) -> LanguageModel:
    """Learn one piece model per value of ``lang`` from documents outside the held-out fold.

    The fit is bounded for each language by itself, so that a rare one, or one whose words hardly
    repeat, is learned too: about ``most_docs`` of its documents, chosen by a hash of doc_id, and their
    ``most_words`` most frequent words. Rows with a null lang or without a word teach nothing; without
    any other row the model knows no language.
    """
    labelled = docs.where(~held_out()).where("lang is not null").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    sizes = labelled.groupBy("lang").count()
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(most_docs) / F.col("count") * (1 << 30)
    some = labelled.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(chosen)
    split = F.explode(F.split(F.lower("text"), "[ \\t-\\r]+")).alias("word")
    counts = written(some.select("lang", split).where("word <> ''").groupBy("lang", "word").count(), "word_counts")
    pieces, scores, _ = read_pieces(vocabulary)
    trie = PieceTrie({p.strip(): i for p, i in pieces.items() if p.strip()})
    chances = []
    for lang in languages:  # one at a time, so that the driver holds the words of one language
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("count"), "word").limit(most_words).collect()
        chances.append(fit_piece_chances({r["word"].encode(): np.array([r["count"]]) for r in top}, trie, len(scores)))
    return LanguageModel(languages, trie, np.hstack(chances) if chances else np.zeros((len(scores), 0)))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text alone.

    The score is the probability of the chosen language among the learned ones. A null text or one
    without a letter is ``und`` with score 0, as is every text if no language was learned. Ties go to the language first in alphabetical order.
    """
    name = f"{id(model)}-{hash(model.chances.tobytes())}"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = words.kept_in_worker(name, lambda: model)
        for batch in batches:
            ids, letters = batch.column("doc_id"), batch.column("letters")
            for row, total in own.score(batch.column("text")):
                if not own.languages:
                    total = np.zeros((len(total), 1))
                best = total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                known = letters.slice(row, len(best)).to_numpy(zero_copy_only=False) & bool(own.languages)
                names = np.where(known, np.array(own.languages or ["und"], object)[best], "und")
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(best)), pa.array(names, pa.string()), pa.array(np.where(known, chance, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"), letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")
