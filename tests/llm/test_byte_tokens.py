import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from samples import documents

from buyagain.llm import byte_tokens
from buyagain.llm.tokens import tokenizer_path

RANKS = tokenizer_path("byte_bpe_multi_50k.tiktoken")
ODD = ["", None, " ", "\n\n b", "a  b\n\n\nc ", "x   y 　z", "it's <|endoftext|> ok", "é\tñ ", "naïve 中国語 🙂🙂", "same", "same", "w " * 5000, "=-" * 999]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def plain():
    """Another library's encoder of the same ranks."""
    return tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT, mergeable_ranks=byte_tokens.read_ranks(RANKS), special_tokens={})


def made_up_texts():
    draw = random.Random(5)
    parts = ["ab", "=-", ". ", "aà", "中国 ", "\n ", "ha", "01", " \t", "'ll", "🙂"]
    return ODD + ["".join(draw.choice(draw.choice(parts)) for _ in range(draw.randint(1, 60))) for _ in range(3000)]


def test_ids_and_bytes_match_another_library(spark, plain, texts):
    docs = documents(spark, texts).withColumn("tokens", F.lit("clash")).repartition(3)
    got = {r["doc_id"]: r for r in byte_tokens.token_digest(docs, RANKS).collect()}
    for i, text in enumerate(texts, 1):
        ids = plain.encode_ordinary(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_offsets_name_the_characters_of_each_token(spark, plain, texts):
    encoded = byte_tokens.encode_texts(documents(spark, texts), RANKS)
    for r in encoded.collect():
        text = texts[r["doc_id"] - 1] or ""
        at, char_of = 0, [i for i, c in enumerate(text) for _ in c.encode()]
        for token, start, end in zip(r["tokens"], r["starts"], r["ends"], strict=True):
            size = len(plain.decode_single_token_bytes(token))
            assert (start, end) == (char_of[at], char_of[at + size - 1] + 1)
            at += size
        assert at == len(text.encode())


def test_decoding_keeps_split_characters(spark, plain):
    ids = plain.encode_ordinary("a 🙂𐍈")
    cuts = [ids[:i] for i in range(len(ids) + 1)] + [None]
    rows = spark.createDataFrame(list(enumerate(cuts)), "doc_id long, tokens array<int>")
    got = {r["doc_id"]: r for r in byte_tokens.decode_texts(rows, RANKS).collect()}
    for i, some in enumerate(cuts):
        raw = plain.decode_bytes(some or [])
        assert bytes(got[i]["raw"]) == raw and got[i]["text"] == raw.decode(errors="replace")
    assert any("�" in r["text"] for r in got.values())


def test_no_documents(spark):
    assert byte_tokens.token_digest(documents(spark, []), RANKS).count() == 0
