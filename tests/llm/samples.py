"""Small documents for the tests; all texts, names and numbers are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, start=1):
    """A documents table with the given texts, ids counted from ``start``."""
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA)


def near_copies(seed=1, groups=12):
    """Texts of made-up words: originals, exact copies, lightly edited copies, and texts that share one passage."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6)))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(draw.randint(6, 120))]
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(4):
            edited = list(base)
            for _ in range(draw.randint(0, 3)):
                edited[draw.randrange(len(edited))] = word()
            texts.append("\n ".join(edited))
        texts.append(" ".join(base[: len(base) // 3] + passage))
    return texts + ["", None, "one", "ONE", "two words", " \n\t "]
