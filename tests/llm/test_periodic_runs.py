import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from samples import documents

from buyagain.llm.periodic_runs import describe_runs, find_runs, mark_runs
from buyagain.llm.words import mix


def brute_force(w, shortest=12):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            if end + q - i >= max(shortest, 2 * q):
                found.setdefault((i, end + q), q)
            i = end
    return sorted((s, e, q) for (s, e), q in found.items())


def made_up_words(draw):
    """Made-up words with repeats inside repeats."""
    w = [draw.choice("ab"[: draw.randint(1, 2)] + "c" * draw.randint(0, 1)) for _ in range(draw.randint(1, 12))]
    for _ in range(draw.randint(0, 5)):
        a = draw.randrange(len(w))
        part = w[a : a + draw.randint(1, 40)]
        w = w[: a + len(part)] + part * draw.randint(1, 4) + w[a + len(part) - draw.randint(0, 1) :]
        if len(w) > 300:
            break
        if draw.random() < 0.5:
            w.insert(draw.randrange(len(w)), draw.choice("abx"))
    return w


def test_runs_match_brute_force():
    draw = random.Random(3)
    for _ in range(1500):
        w = made_up_words(draw)
        symbols = mix(np.array([ord(x) for x in w] + [10**6], np.uint64))
        assert [tuple(r) for r in find_runs(symbols, len(w)).tolist()] == brute_force(w), w


def test_marked_texts_match_brute_force(spark):
    draw = random.Random(4)
    texts = [draw.choice([" ", "\n ", "  "]).join(made_up_words(draw)) for _ in range(150)]
    texts += ["", None, " \n", "one", "Go go " * 20, "a b c d e f " * 2, "é ü " * 9 + "\x0b", "x " * 70_000, texts[0]]
    docs = documents(spark, texts).withColumn("runs", F.lit("clash")).repartition(3)
    marked = {r["doc_id"]: r for r in mark_runs(docs).collect()}
    described = {r["doc_id"]: r for r in describe_runs(mark_runs(docs)).collect()}
    assert len(marked) == len(texts)
    for i, text in enumerate(texts, 1):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, len(w), 1)] if len(w) == 70_000 else brute_force(w)
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in marked[i]["runs"]] == want
        dropped = {j for s, e, q in want for j in range(s + q, e)}
        assert marked[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in dropped)
        row, top = described[i], min(want, key=lambda r: (r[0] - r[1], r[0], r[2]), default=None)
        assert row["n_runs"] == len(want)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{e - s},{q}\n" for s, e, q in want).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(marked[i]["text"].encode()).hexdigest()
        got = (row["start"], row["length"], row["period"], row["exponent_milli"])
        assert got == ((top[0], top[1] - top[0], top[2], 1000 * (top[1] - top[0]) // top[2]) if top else (None,) * 4)


def test_runs_of_no_documents(spark):
    assert describe_runs(mark_runs(documents(spark, []))).count() == 0
