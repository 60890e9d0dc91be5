"""Byte-level BPE from a file of ranks: token ids with character offsets, and exact decoding.

The ranks become a model of the tokenizers library. It writes each byte as one printable character, so
a token is a string of such characters; the table between the two turns ids back into bytes. A token may
end inside a character of several bytes. Offsets then name the character that holds the token's bytes,
and decoding joins the bytes before it reads them as text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.tokens import Encoder

#: How a text is split before tokens are merged: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_tokenizer(ranks: dict[bytes, int], split: str = SPLIT):
    """A tokenizer that always merges the two neighbours whose joined token has the lowest rank."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = bytes(range(256)).decode("latin-1")
    shown = str.maketrans(dict(zip(letters, byte_characters())))
    name = {token: token.decode("latin-1").translate(shown) for token in ranks}
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(len(token) - 1, 0, -1)
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: i for t, i in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(split), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


class ByteTokens:
    """Encoder and decoder of one file of ranks."""

    def __init__(self, path: str):
        tokenizer = rank_tokenizer(read_ranks(path))
        self.encoder = Encoder(tokenizer)
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        named = sorted((i, bytes(map(byte_of.__getitem__, token))) for token, i in tokenizer.get_vocab().items())
        self.lengths = np.zeros(named[-1][0] + 1, np.int64)
        self.lengths[[i for i, _ in named]] = [len(token) for _, token in named]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(token for _, token in named), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts of a run, one after the other, and where each begins."""
        until = np.concatenate(([0], np.cumsum(self.lengths[ids])))
        return words.take_ranges(self.pool, self.starts[ids], self.lengths[ids]), until[bounds]

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token within its text, and the one after its last."""
        raw, begins = self.decode(ids, bounds)
        upto = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))  # characters begun before each byte
        ends = np.cumsum(self.lengths[ids])
        before = np.repeat(upto[begins[:-1]], np.diff(bounds))
        return upto[ends - self.lengths[ids] + 1] - 1 - before, upto[ends] - before


def byte_tokens(path: str) -> ByteTokens:
    """One encoder and decoder per file of ranks and Python worker."""
    return words.kept_in_worker(f"byte tokens {path}", lambda: ByteTokens(path))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, tokens, starts, ends) for every row: token ids of the whole text and the characters they cover.

    ``ends`` are exclusive. A token that holds part of a character covers it whole, so neighbours can
    overlap there. A null or empty text has no tokens; strings that look like special tokens are plain
    text. Only doc_id and text are read; repeated rows stay separate.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_tokens(ranks)
        for batch in batches:
            ids = batch.column("doc_id")
            for row, found, bounds in own.encoder.encode(batch.column("text")):
                at = pa.array(bounds, pa.int32())
                lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (found, *own.offsets(found, bounds))]
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(lists[0])), *lists], ["doc_id", "tokens", "starts", "ends"])

    shape = "doc_id long, tokens array<int>, starts array<int>, ends array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, shape)


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, raw, text) from (doc_id, tokens): the exact bytes, and the text that they spell.

    Where the ids were cut inside a character, ``raw`` keeps its bytes and ``text`` shows U+FFFD. Null
    tokens count as none.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_tokens(ranks)
        for batch in batches:
            lists = batch.column("tokens")
            bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
            raw, begins = own.decode(lists.flatten().to_numpy(), bounds)
            texts = [raw[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
            columns = [pa.array(texts, pa.binary()), pa.array([t.decode(errors="replace") for t in texts], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "raw", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, raw binary, text string")


def token_digest(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row, the last of the bytes decoded from its ids.

    Ids are hashed as little-endian unsigned 32-bit integers. Null and empty texts have no ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_tokens(ranks)
        sums = lambda flat, cuts: pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])], pa.string())
        for batch in batches:
            ids = batch.column("doc_id")
            for row, found, bounds in own.encoder.encode(batch.column("text")):
                columns = [pa.array(np.diff(bounds), pa.int64()), sums(found.astype("<u4"), bounds), sums(*own.decode(found, bounds))]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(bounds) - 1), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    shape = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, shape)
