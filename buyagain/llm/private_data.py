"""Personal data in text: fixed rules, widened by patterns learned from their own finds.

The rules find emails, IP addresses, payment cards and phone numbers. Their finds are seeds: the word
before a seed and the seed's form (digits and letters blurred) make a pattern. Patterns and the
identifiers they surround are a graph. A pattern is trusted by the share of its identifiers that are
trusted, an identifier by its best pattern, in turns. Trusted patterns mark identifiers that no rule
knows, such as a card number with a wrong digit, and these are seeds of further patterns in the next
turn. All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyagain.llm.arrays import before_each, let
from buyagain.llm.storage import written

KINDS = ("email", "ip", "card", "phone")

# Possessive, and entered only where a run of characters begins or the last find ended, so that no
# text makes the matcher try one run again and again; what they find is the same.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Tokens that may identify somebody: five characters or more with a digit or an at sign.
_TOKEN = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]{0,80}[0-9@])[^\x20\x09-\x0D]{5,}+"

#: Groups of digits joined by single spaces, dots, hyphens or brackets, such as a phone or card number.
_RUN = r"(?<![^\x20\x09-\x0D(])\+?[0-9]++(?:\)?[\x20.-]?\(?[0-9]++)++"

#: Characters of the pieces that a text is cut into for redaction.
_CHUNK = 4096

_FOUND = "array<struct<start:int,end:int,found:string,before:string>>"

#: A pattern is believed from this share of trusted identifiers, among at least so many different ones.
CONFIDENCE, SUPPORT, ROUNDS = 0.9, 5, 3


def _finds(text: Column, pattern: str) -> Column:
    """Start, end, text of every match and the text since the one before, in code points from 0."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )

    def place(parts: Column, at: Column) -> Column:
        start = lambda x, i: F.get(at, i) + F.char_length(x["gap"])
        return F.transform(parts, lambda x, i: F.struct(
            start(x, i).alias("start"), (start(x, i) + F.char_length(x["found"])).alias("end"), x["found"].alias("found"), x["gap"].alias("before")
        ))

    sizes = lambda parts: F.transform(parts, lambda x: F.char_length(x["gap"]) + F.char_length(x["found"]))
    add = lambda a, b: a + b
    return let(F.filter(parts, lambda x: x["found"].isNotNull()), lambda p: let(before_each(sizes(p), add, F.lit(0)), lambda at: place(p, at)))


def _where(condition: Column, found: Column) -> Column:
    """The finds if a cheap test says there can be any."""
    return F.when(condition, found).otherwise(F.array().cast(_FOUND))


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _is_card(x: Column) -> Column:
    return F.char_length(_digits(x)).between(13, 19) & F.call_function("luhn_check", _digits(x))


def _is_ip(x: Column) -> Column:
    return ~x.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3}|2(?:5[6-9]|[6-9][0-9])|[3-9][0-9]{2})")


def rule_spans(text: Column) -> Column:
    """(kind, start, end) of every email, ip, card and phone number, by kind in this order, then by start.

    Matches of one kind are leftmost and do not overlap. Those with an IP part over 255, with a card
    number of a wrong length or checksum, or with too few or many phone digits are dropped.
    """
    digit = text.rlike("[0-9]")
    kinds = [
        _where(F.contains(text, F.lit("@")), _finds(text, _EMAIL)),
        F.filter(_where(digit & F.contains(text, F.lit(".")), _finds(text, _IP)), lambda x: _is_ip(x["found"])),
        F.filter(_where(digit, _finds(text, _CARD)), lambda x: _is_card(x["found"])),
        F.filter(_where(F.contains(text, F.lit("+")), _finds(text, _PHONE)), lambda x: F.char_length(_digits(x["found"])).between(9, 15)),
    ]
    spans = lambda k, found: F.transform(found, lambda x: F.struct(F.lit(k).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return F.concat(*(spans(k, found) for k, found in enumerate(kinds)))


def _trusted_patterns(tokens: DataFrame) -> DataFrame:
    """(before, form, kind) of the patterns that nearly always surround personal data."""
    edges = written(
        tokens.groupBy("before", "form", "token").agg(F.max("kind").alias("kind")).where("before <> ''"), "pattern_edges"
    )
    known = edges.groupBy("token").agg(F.max("kind").alias("by_rule"))
    known = known.select("token", "by_rule", F.col("by_rule").alias("kind"), (F.col("by_rule") >= 0).cast("double").alias("trust"))
    for _ in range(ROUNDS):
        scored = written(edges.drop("kind").join(written(known, "token_trust"), "token"), "pattern_graph")
        patterns = scored.groupBy("before", "form").agg(
            F.avg("trust").alias("confidence"), F.sum((F.col("kind") >= 0).cast("int")).alias("support"), F.max("kind").alias("pattern_kind")
        ).where((F.col("support") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE))
        patterns = written(patterns, "patterns")
        # What a trusted pattern surrounds has its kind from now on, and supports other patterns.
        best = scored.join(patterns, ["before", "form"], "left").groupBy("token").agg(
            F.max("by_rule").alias("by_rule"), F.max(F.struct("confidence", "pattern_kind")).alias("best")
        )
        rule = F.col("by_rule") >= 0
        known = best.select(
            "token", "by_rule", F.when(rule, F.col("by_rule")).otherwise(F.coalesce("best.pattern_kind", F.lit(-1))).alias("kind"),
            F.when(rule, 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("trust"),
        )
    return patterns.select("before", "form", F.col("pattern_kind").alias("kind"))


def _with_rule_kind(found: DataFrame) -> DataFrame:
    """One row per identifier, with the kind of a rule's find that it overlaps, or -1."""
    row = ["doc_id", "text_key"]
    tokens = found.select(*row, F.explode("tokens").alias("x")).select(*row, "x.*")
    tokens = tokens.where(F.char_length("token") >= 5).withColumn("end", F.col("start") + F.char_length("token"))
    ruled = found.where("size(tokens) > 0").select(*row, F.explode("rules").alias("x")).select(
        *row, F.col("x.start"), F.lit(None).cast("string").alias("token"), F.lit(None).cast("string").alias("before"), "x.end", "x.kind"
    )
    events = tokens.withColumn("kind", F.lit(None).cast("int")).unionByName(ruled)
    # The furthest end among the rules' finds that begin before an identifier, and the next find to begin.
    upto = Window.partitionBy(*row).orderBy("start", F.col("kind").isNull())
    after = Window.partitionBy(*row).orderBy(F.desc("start"), F.col("kind").isNotNull())
    rule = lambda edge: F.when(F.col("kind").isNotNull(), F.struct(edge, "kind"))
    events = events.withColumn("last", F.max(rule("end")).over(upto)).withColumn("next", F.min(rule("start")).over(after))
    kind = F.when(F.col("last.end") > F.col("start"), F.col("last.kind")).when(F.col("next.start") < F.col("end"), F.col("next.kind")).otherwise(-1)
    return events.where("kind is null").select(*row, "start", "end", "token", "before", kind.alias("kind")).distinct()


def find_private_data(docs: DataFrame) -> DataFrame:
    """(doc_id, rules, spans) for every row: what the rules find, and that with what learned patterns add.

    Both are arrays of (kind: index in ``KINDS``, start, end) in code points, by kind and start. An added
    span never overlaps one of the rules. Null and empty texts have none. Rows that share a doc_id, also
    a null one, and a text get equal results. Only doc_id and text are read.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_key"),
        rule_spans(text).alias("rules"),
        F.transform(
            F.concat(
                _where(text.rlike("[0-9@]"), _finds(text, _TOKEN)),
                F.filter(_where(text.rlike("[0-9]"), _finds(text, _RUN)), lambda x: F.contains(x["found"], F.lit(" "))),
            ),
            lambda x: F.struct(
                (x["start"] + F.char_length(F.regexp_extract(x["found"], "^[^A-Za-z0-9+]*", 0))).alias("start"),
                F.regexp_replace(x["found"], "^[^A-Za-z0-9+]+|[^A-Za-z0-9]+$", "").alias("token"),
                F.lower(F.regexp_extract(F.right(x["before"], F.lit(60)), r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)).alias("before"),
            ),
        ).alias("tokens"),
    )
    found = written(found, "private_data")
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace("token", "[A-Za-z]+", "a"), "[0-9]", "9"), "9{1,3}", "9")
    tokens = written(_with_rule_kind(found).withColumn("form", form), "identifier_tokens")
    added = tokens.where("kind < 0").drop("kind").join(_trusted_patterns(tokens), ["before", "form"])
    added = written(added.select("doc_id", "text_key", "kind", "start", "end"), "pattern_finds")
    added = added.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    added = added.withColumnsRenamed({"doc_id": "in_doc", "text_key": "in_text"})
    same_row = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    joined = found.drop("tokens").join(added, same_row, "left")
    every = F.when(F.col("more").isNull(), F.col("rules")).otherwise(F.sort_array(F.concat("rules", "more")))
    return joined.select("doc_id", "text_key", "rules", every.alias("spans"))


def describe_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<EMAIL>``; nothing else changes."""
    found = find_private_data(docs).where("size(spans) > 0").dropDuplicates(["doc_id", "text_key"])
    found = written(found.select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"), "spans"), "redactions").withColumnRenamed("spans", "__spans")
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    text = F.col("text")
    by_start = F.array_sort(F.transform("__spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def replaced(chunks: Column, spans: Column, at: Column) -> Column:
        """The text with its spans replaced; ``at`` is where the text before each span ended."""

        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / _CHUNK).cast("int")
            some = F.slice(chunks, first + 1, F.floor(end / _CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(some, ""), start % _CHUNK + 1, end - start)

        out = F.transform(spans, lambda x, i: F.when(x["start"] >= F.get(at, i), F.concat(piece(F.get(at, i), x["start"]), names[x["kind"]])).otherwise(""))
        return F.concat(F.array_join(out, ""), piece(F.array_max(F.transform(spans, lambda x: x["end"])), F.char_length(text)))

    # A long text is cut once, so that no span walks through it from its start.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))
    ends = lambda s: before_each(F.transform(s, lambda x: x["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
    clean = let(by_start, lambda s: let(chunks, lambda c: let(ends(s), lambda at: replaced(c, s, at))))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("__key"))
    return docs.join(found, same, "left").withColumn("text", F.when(F.col("__spans").isNull(), text).otherwise(clean)).select(*docs.columns)
