import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import documents

from buyagain.llm import phrases


def counted(rows, longest=4):
    """Counts of all phrases and words by language, in plain loops."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            found.update((lang or "und", *w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    return found, total


def best(rows, most, least):
    """The strongest phrases of each language, in plain loops."""
    f, total = counted(rows)
    known, out = {p: a for p, a in f.items() if len(p) > 2 and a >= least}, []
    for p, a in known.items():
        inside = lambda q: any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q)))
        if any(len(q) > len(p) and q[0] == p[0] and 100 * b >= 80 * a and inside(q) for q, b in known.items()):
            continue
        cuts = [(2_000_000 * a // (f[p[: k + 1]] + f[(p[0], *p[k + 1 :])]), k, f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, left, right = min(cuts)
        out.append((p[0], " ".join(p[1:]), a, left, right, total[p[0]], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    rank, ranked = Counter(), []
    for r in out:
        rank[r[0]] += 1
        if rank[r[0]] <= most:
            ranked.append((r[0], rank[r[0]], *r[1:]))
    return ranked


@pytest.fixture(params=[200, 1 << 22])
def made_up(spark, request, monkeypatch):
    """Made-up texts in three languages and none, many shards or few."""
    monkeypatch.setattr(phrases, "SHARD_CHARS", request.param)
    draw = random.Random(6)
    common = ["New York city", "in the", "ha ha ha ha ha", "é ü", "the end, of the", "a\tb c\nd e", "x.y z?"]
    rows = []
    for _ in range(400):
        text = " ".join(draw.choice(common) if draw.random() < 0.5 else draw.choice("abcdefghXYZ") for _ in range(draw.randint(0, 40)))
        rows.append((draw.choice(["en", "en", "en", "de", "zz", None]), text))
    rows += [("en", None), (None, None), ("en", ""), ("fr", " .,\n"), rows[0], rows[0]]
    texts = documents(spark, [t for _, t in rows]).drop("lang")
    langs = spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows, 1)], "doc_id long, lang string")
    return rows, texts.join(langs, "doc_id").withColumn("words", F.lit("clash")).repartition(5)


def test_phrases_match_plain_counts(made_up):
    rows, docs = made_up
    got, sizes = phrases.count_phrases(docs, least=30)
    found, total = counted(rows)
    assert {(r["lang"], *r["phrase"].split(" ")): r["n"] for r in got.collect()} == {p: n for p, n in found.items() if n >= 30}
    assert got.count() == got.select("lang", "phrase").distinct().count()
    assert {r["lang"]: r["n"] for r in sizes.collect()} == dict(total)


def test_strongest_phrases_match_plain_loops(made_up):
    rows, docs = made_up
    got = phrases.collocations(docs, most=25, least=5)
    assert sorted(tuple(r) for r in got.collect()) == best(rows, most=25, least=5)


def test_extending_an_interval_counts_the_words_before_it():
    symbols = np.array([0, 1, 2, 1, 2, 0, 2, 1, 0], np.int32)
    ahead, back = phrases.Side(symbols, 4), phrases.Side(symbols[::-1], 4)
    count = np.bincount(symbols)
    row = np.cumsum(count)[:-1]
    first, n, other = ahead.extend(row, count[1:], row)
    places = ahead.places[first]
    assert {(int(symbols[p]), int(symbols[p + 1])): int(k) for p, k in zip(places, n)} == {(1, 2): 2, (2, 1): 2}
    ends = len(symbols) - 1 - back.places[other]
    assert [(int(symbols[e - 1]), int(symbols[e])) for e in ends] == [(int(symbols[p]), int(symbols[p + 1])) for p in places]


def test_phrases_of_no_documents(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0
