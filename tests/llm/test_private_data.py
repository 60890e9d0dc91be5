"""All addresses and numbers in these texts are made up."""

import re
import time

from pyspark.sql import functions as F
from samples import documents

from buyagain.llm import private_data

TEXTS = [
    "write to jo.x@mail.example.com, or a@b.c-x%y@d.e.f now", "a@b a@b. @x.y é@é.é x@y.z..w", "host 10.0.0.255 and 1.2.3.4.5.6.7.8 not 300.1.1.1 or 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111", "call +1 (555) 555-0100 or +12 3 4", "", None, "ünï 🙂 +44 20 5550 0101. end", "9" * 20000, "a" * 20000 + "@",
]


def by_hand(text):
    text, out = text or "", []

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    for k, (rule, right) in enumerate(rules):
        if k == 1 and len(text) > 10000 or k == 0 and len(text) > 10000:
            continue  # the plain rules take very long on one endless word, which holds nothing
        out += [(k, m.start(), m.end()) for m in re.finditer(rule, text) if right(m[0])]
    return out


def test_rules_equal_plain_regular_expressions(spark):
    got = private_data.find_private_data(documents(spark, TEXTS).withColumn("rules", F.lit("clash"))).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r["rules"]] for r in got] == [by_hand(t) for t in TEXTS]


def test_learned_pattern_finds_an_unknown_identifier(spark):
    cards = ["4111111111111111", "5500000000000004", "4012888888881881", "5105105105105100", "4222222222222220", "4000056655665556"]
    cards += ["5555555555554444", "2223003122003222", "5200828282828210", "4242424242424242", "4000002500003155"]
    texts = [f"please charge {c} today" for c in cards] + ["please charge 4111111111111119 today", "we sold 4111111111111119x things", "in 2013 nothing"]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in private_data.find_private_data(docs).collect()}
    assert found[12]["rules"] == [] and [tuple(x) for x in found[12]["spans"]] == [(2, 14, 30)]
    assert found[13]["spans"] == [] and found[14]["spans"] == []
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(docs).collect()}
    assert clean[1] == clean[12] == "please charge <CARD> today" and clean[14] == texts[13]


def test_learned_patterns_cover_identifiers_with_spaces(spark):
    cards = ["4111111111111111", "5500000000000004", "4012888888881881", "5105105105105100", "4000056655665556", "5555555555554444"]
    cards += ["2223003122003222", "5200828282828210", "4242424242424242", "4000002500003155"]
    spaced = lambda c: " ".join(c[i : i + 4] for i in range(0, 16, 4))
    texts = [f"please charge {spaced(c)} today" for c in [*cards, "4111111111111119"]]
    texts += [f"please ring +1 (974) 555-34{i} today" for i in range(10, 20)] + ["please ring +1 (9) 5-3436 today"]
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(documents(spark, texts)).collect()}
    assert clean[11] == "please charge <CARD> today" and clean[22] == "please ring <PHONE> today"


def test_discovered_identifiers_lead_to_further_patterns(spark):
    """Made-up member codes: some follow a phrase that the rules trust, and only these connect the second phrase."""
    cards = [str(c) for c in range(4111111111110000, 4111111111114000) if by_hand(str(c))]
    wrong = [str(int(c) + 1) for c in cards[:30]]
    texts = [f"please charge {c} today" for c in cards + wrong] + [f"refund to {c} today" for c in [*wrong, "4999999999999991"]]
    found = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in private_data.find_private_data(documents(spark, texts)).collect()}
    assert found[len(texts)] == [(2, 10, 26)]


def test_a_long_text_full_of_numbers_takes_seconds(spark):
    """Made-up log lines; the time of a text must not grow with the square of its finds."""
    line = "user{0}@mail.example.com from 10.0.{1}.7 called +1 (555) 555-{2:04d}\n"
    text = "".join(line.format(i, i % 256, i % 10000) for i in range(15000))
    docs = documents(spark, ["warm up jo@example.com", text])
    private_data.redact(docs.where("doc_id = 1")).collect()
    began = time.monotonic()
    clean = private_data.redact(docs).where("doc_id = 2").first()["text"]
    assert clean == "<EMAIL> from <IP> called <PHONE>\n" * 15000
    assert time.monotonic() - began < 60


def test_rows_without_a_doc_id_are_redacted(spark):
    docs = documents(spark, ["mail jo@example.com", "nothing", None]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["text"] or "" for r in private_data.redact(docs).collect()) == ["", "mail <EMAIL>", "nothing"]


def test_no_documents(spark):
    assert private_data.redact(documents(spark, [])).count() == 0
