import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import documents, near_copies
from tokenizers import Tokenizer

from buyagain.llm import line_dedup, ngram_join, packing, token_files
from buyagain.llm.components import connected_components
from buyagain.llm.tokens import tokenizer_path

ODD = ["", None, " ", "\n\n b", "a  b\n\n\nc ", "x   y 　z", "it's \n <|endoftext|>  ok<|endoftext|>", "é\tñ ", "plain words here", "plain words here", "w " * 5000]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text, end: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, tmp_path, token_ids):
    docs = documents(spark, ODD).withColumn("tokens", F.lit("clash")).repartition(3)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, tokenizer_path(), end_id=2)
    got = [tuple(r) for r in token_files.token_index(spark, folder).orderBy("doc_id").collect()]
    want, start = [], 0
    for i, text in enumerate(ODD, 1):
        ids = token_ids(text, 2)
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want
    assert token_files.read_document(spark, folder, 9).first()["tokens"] == token_ids(ODD[8], 2)


def test_token_files_keep_the_place_of_repeated_ids(spark, tmp_path, token_ids):
    texts = ["one two three four five six", "one", "one two three", None]
    docs = documents(spark, texts).withColumn("doc_id", F.lit(7).cast("long"))
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, tokenizer_path(), end_id=2)
    stream = sum((r["tokens"] for r in spark.read.orc(folder).collect()), [])
    index = token_files.token_index(spark, folder).collect()
    assert sorted(r["n_tokens"] for r in index) == sorted(len(token_ids(t, 2)) for t in texts)
    assert all(crc(stream[r["start"] : r["start"] + r["n_tokens"]]) == r["ids_crc32"] for r in index)


def test_a_row_without_a_doc_id_links_two_others(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[a : a + 100]) for a in (0, 9, 18)]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") != 2, F.col("doc_id")))
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_groups(docs).collect()}
    assert got == {1: 1, 3: 1, None: 1}


def test_token_files_of_no_documents(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, []), folder, tokenizer_path(), end_id=2)
    assert token_files.token_index(spark, folder).count() == 0


def test_packing_holds_every_id_once_without_padding(spark, token_ids):
    texts = ODD + near_copies()
    got = packing.pack_documents(documents(spark, texts), tokenizer_path(), end_id=1, size=256).toPandas()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got.itertuples():
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert r.length == len(ids) > 0 and r.ids_crc32 == crc(ids)
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts, 1):
        assert sum((ids for _, ids, _ in sorted(pieces[i])), []) == token_ids(text, 1)
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 256 and filled & (filled - 1) == 0


def test_hilbert_key_steps_to_a_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = packing.hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(1) == 1).all()


def brute_force_lines(texts):
    holders = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\x0c\r"))
    for i, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 10 and len(holders[key(x)]) >= 2 and min(holders[key(x)]) < i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def test_line_dedup_equals_brute_force(spark):
    texts = [
        "A repeated line\nown line of one\n", "x\n  a REPEATED line\t\nshort\nshort", "short\nA repeated line\nA repeated line", None, "",
        "\n\n", "ÉÉÉÉÉ nine", "ÉÉÉÉÉ nines", "ÉÉÉÉÉ nines", "a line\nof two and more", "of two and more", "long " * 40000 + "\nof two and more",
    ]
    docs = documents(spark, texts).withColumn("position", F.lit(7)).withColumn("n_lines", F.lit(-1)).repartition(4)
    kept = line_dedup.dedup_lines(docs)
    got = kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256), "position").orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == brute_force_lines(texts)
    assert {r["position"] for r in got} == {7}
    assert line_dedup.dedup_lines(documents(spark, [])).count() == 0


def brute_force_groups(texts):
    def grams(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [grams(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i + 1, len(s), group[i] + 1) for i, s in enumerate(sets)]


@pytest.mark.parametrize("tree_ngrams", [ngram_join.TREE_NGRAMS, 300])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, tree_ngrams):
    monkeypatch.setattr(ngram_join, "TREE_NGRAMS", tree_ngrams)
    texts = near_copies()
    docs = documents(spark, texts).withColumn("set_key", F.lit("clash")).repartition(5)
    got = [tuple(r) for r in ngram_join.similar_groups(docs).orderBy("doc_id").collect()]
    assert got == brute_force_groups(texts)


def test_near_duplicates_of_odd_tables(spark):
    assert ngram_join.similar_groups(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b c d e f", None]).union(documents(spark, ["a b c d e f"], 9).withColumn("doc_id", F.lit(None).cast("long")))
    got = {tuple(r) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {(1, 2, 1), (2, 0, 2), (None, 2, 1)}
    assert ngram_join.keep_one_of_each(docs).count() == 3


def test_prefix_tree_links_equal_pairwise_overlaps():
    draw = np.random.default_rng(3)
    base = draw.choice(500, 40, replace=False)
    sets = [np.unique(np.concatenate((base[draw.random(40) < 0.86], draw.choice(500, draw.integers(0, 4))))) for _ in range(120)]
    got = ngram_join.block_links(sets)
    want = list(range(120))
    for i in range(120):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 5 * both >= 4 * (len(sets[i]) + len(sets[j]) - both) and want[i] != want[j]:
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if g == old else g for g in want]
    assert got == want and len(set(want)) > 1


def test_connected_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 25)] + [(100, 101), (101, 100), (200, 200), (None, 3)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 26)}, 100: 100, 101: 100, 200: 200}


def test_connected_components_of_stars_and_random_graphs(spark):
    draw = np.random.default_rng(4)
    for edges in ([(9, 1), (8, 1), (7, 2)], [(9, 1), (9, 2)], [tuple(map(int, e)) for e in draw.integers(0, 60, (45, 2))]):
        group = {n: n for e in edges for n in e}
        for _ in group:
            for a, b in edges:
                group[a] = group[b] = min(group[a], group[b])
        got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
        assert got == group
