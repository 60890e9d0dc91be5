"""Held-out accuracy and exactness of the text models; every insult and sentence here is made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import documents
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from buyagain.llm.folds import held_out
from buyagain.llm.language import BYTE, LanguageModel, fit_language_model, predict_language
from buyagain.llm.piece_encoding import decode_documents, encode_documents
from buyagain.llm.pieces import PieceTrie, UnigramEncoder
from buyagain.llm.tokens import tokenizer_path
from buyagain.llm.toxicity import fit_toxicity, score_toxicity

VOCABULARY = tokenizer_path("piece_bpe_32k.model")
TEXTS = ["", None, "hello  world", " lead\nand\ttab ", "ünï ▁ 漢字 🙂", "plain words", "plain words", "a" * 3000, "   "]


def test_pieces_round_trip(spark):
    docs = documents(spark, TEXTS).withColumn("pieces", F.lit("clash"))
    got = decode_documents(encode_documents(docs, VOCABULARY), VOCABULARY).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [t or "" for t in TEXTS]
    assert got[0]["pieces"] == [] and encode_documents(documents(spark, []), VOCABULARY).count() == 0


def test_segmentation_scores_equal_the_sentencepiece_library(tmp_path):
    """The same pieces and scores as a unigram model, segmented by the library's own Viterbi search."""
    import pyarrow as pa

    own = UnigramEncoder(VOCABULARY)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(open(VOCABULARY, "rb").read())
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, own.scores):
        piece.score = score if piece.type != 6 else own.fallback
        if piece.type == 4:
            piece.type = 1
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["the quick brown foxes jumped over unbelievable hedges", "straßenbahnhaltestelle und weiter", "où est la bibliothèque municipale"]
    for _, ids, bounds in own.encode(pa.array(texts)):
        for i, text in enumerate(texts):
            score = lambda found: own.scores[np.array(found)].sum()
            assert score(ids[bounds[i] : bounds[i + 1]]) == pytest.approx(score(library.encode(text)), abs=1e-3)


def test_text_without_spaces_is_cut_without_changing_its_pieces():
    import pyarrow as pa

    own, draw = UnigramEncoder(VOCABULARY), random.Random(4)
    # Made-up text: Chinese characters in and out of the vocabulary, an address, one letter over and over.
    texts = ["".join(chr(draw.randrange(0x4E00, 0x5200)) for _ in range(300)) + "的一个数据" * 9, "http://a.b/" + "x=1&shown=the" * 40, "a" * 500, "的", None]
    for _, ids, bounds in own.encode(pa.array(texts)):
        for i, text in enumerate(texts):
            whole = np.frombuffer(b" " * bool(text) + (text or "").encode(), np.uint8)
            want, _ = own.segment(whole, np.array([0]), np.array([len(whole)]))
            found = ids[bounds[i] : bounds[i + 1]]
            assert own.scores[found].sum() == pytest.approx(own.scores[want].sum())
            assert own.decode(found).decode() == (text or "")


def invented(seed=2, n=400):
    """Texts of two invented languages, a tenth of them with an insult that is often misspelt."""
    draw, rows, labels = random.Random(seed), [], []
    parts = {"aa": ["ka", "lo", "mi", "ter", "un"], "bb": ["sch", "ung", "ei", "gro", "ft"]}
    for i in range(n):
        lang = draw.choice(["aa", "bb"])
        text = ["".join(draw.choice(parts[lang]) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(15, 60))]
        toxic = int(draw.random() < 0.3)
        for _ in range(2 * toxic):
            text.insert(draw.randrange(len(text)), "dolthead" + draw.choice(["", "s", "ish", "ed", "x", "zz", "er"]))
        rows.append((i, " ".join(text), lang, "made-up", 0))
        labels.append((i, 1, toxic))
    rows += [(n, None, None, None, None), (n + 1, "", "aa", None, 0), (n + 2, "12 34 !", "bb", None, 7)]
    return rows, labels + [(n, None, None), (n + 9, 1, 1)]


def test_languages_of_held_out_documents(spark):
    rows, _ = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = predict_language(docs.drop("lang"), fit_language_model(docs, VOCABULARY))
    got = found.join(docs, "doc_id").withColumn("held", held_out()).collect()
    assert len(got) == len(rows)
    assert {r["lang_pred"] for r in got if r["doc_id"] >= 400} == {"und"}
    tested = [r["lang"] == r["lang_pred"] for r in got if r["held"] and r["doc_id"] < 400]
    assert np.mean(tested) > 0.97 and all(0 <= r["score"] <= 1 for r in got)


def test_capitals_do_not_change_the_language(spark):
    """Made-up words of two languages in one other script, told apart by their letters alone."""
    draw = random.Random(9)
    letters = {"xx": "абвгд", "yy": "клмно"}
    rows = [(i, " ".join("".join(draw.choice(letters[g]) for _ in range(5)) for _ in range(20)), g) for i in range(200) for g in [draw.choice(["xx", "yy"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, VOCABULARY)
    for case in (F.upper, F.lower):
        found = predict_language(docs.withColumn("text", case("text")), model).join(docs, "doc_id")
        assert found.where("lang <> lang_pred").count() == 0


def test_word_scores_sum_over_all_segmentations():
    trie = PieceTrie({b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4})
    chances = np.array([[0.2, 0.1], [0.3, 0.1], [0.1, 0.4], [0.25, 0.2], [0.15, 0.2]])
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]

    def total(word, lang):
        if not word:
            return 1.0
        known = sum(chances[i][lang] * total(word[len(p) :], lang) for i, p in enumerate(pieces) if word.startswith(p))
        return known + BYTE * total(word[1:], lang)

    model = LanguageModel(["x", "y"], trie, chances)
    for word in (b"a", b"abab", b"babaab", b"acb"):
        got = model.word_scores(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0]
        assert got == pytest.approx(np.log([total(word, 0), total(word, 1)]))


def test_an_empty_table_has_no_languages_and_no_toxicity(spark):
    rows, labels = invented()
    docs = documents(spark, [])
    assert predict_language(docs, fit_language_model(docs, VOCABULARY)).count() == 0
    assert {r["lang_pred"] for r in predict_language(documents(spark, ["words"]), fit_language_model(docs, VOCABULARY)).collect()} == {"und"}
    assert score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).count() == 0


def test_a_rare_language_without_repeated_words_is_learned(spark):
    """Made-up lines: most in a language whose words repeat, a few in one that never repeats a word."""
    draw = random.Random(5)
    common = [(i, "ka lo mi ka lo mi terun " * 5, "aa") for i in range(400)]
    rare = [(i, " ".join("".join(draw.choice("漢字文書語") for _ in range(9)) for _ in range(6)), "cc") for i in range(400, 420)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    model = fit_language_model(docs, VOCABULARY, most_docs=100, most_words=4)
    assert model.languages == ["aa", "cc"]
    assert {(r["doc_id"] >= 400, r["lang_pred"]) for r in predict_language(docs, model).collect()} == {(False, "aa"), (True, "cc")}


def test_toxicity_of_held_out_documents(spark):
    rows, labels = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, known))
    assert scored.count() == len(rows) and scored.where("toxicity between 0 and 1").count() == len(rows)
    tested = scored.where(held_out()).join(known, "doc_id").where("toxic is not null").collect()
    assert np.mean([(r["toxicity"] >= 0.3) == (r["toxic"] == 1) for r in tested]) > 0.9


def test_toxicity_is_learned_from_long_texts(spark):
    rows, labels = invented()
    docs = spark.createDataFrame([(r[0], " ".join([r[1] or ""] * 40)) for r in rows], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert docs.where("doc_id < 400 and length(text) <= 3000").count() == 0
    tested = score_toxicity(docs, fit_toxicity(docs, known)).where(held_out()).join(known, "doc_id").where("toxic is not null").collect()
    assert np.mean([(r["toxicity"] >= 0.3) == (r["toxic"] == 1) for r in tested]) > 0.9
    with pytest.raises(ValueError, match="texts of both classes"):
        fit_toxicity(docs.where("doc_id >= 400"), known)
