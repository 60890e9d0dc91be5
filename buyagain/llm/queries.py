"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyagain.llm.byte_tokens import token_digest
from buyagain.llm.folds import held_out
from buyagain.llm.language import fit_language_model, predict_language
from buyagain.llm.line_dedup import dedup_lines
from buyagain.llm.ngram_join import similar_groups
from buyagain.llm.packing import pack_documents
from buyagain.llm.phrases import collocations
from buyagain.llm.piece_encoding import piece_digest
from buyagain.llm.pivot_search import exact_top_k
from buyagain.llm.posting_lists import approximate_top_k
from buyagain.llm.private_data import KINDS, describe_spans, find_private_data
from buyagain.llm.storage import table, written
from buyagain.llm.token_files import token_index, write_token_files
from buyagain.llm.tokens import tokenizer_path
from buyagain.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from buyagain.llm.vectors import usable
from buyagain.session import new_location


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents into ORC files and return each one's place and checksum as read back."""
    files = new_location(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), files, tokenizer_path(), end_id=2)
    return token_index(spark, files)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a hash of each document's text after lines repeated across documents are dropped."""
    kept = dedup_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return similar_groups(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens, one row per piece."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path(), end_id=1).drop("tokens")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model fitted outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs, tokenizer_path("piece_bpe_32k.model"))
    found = predict_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and class of every document, by a model fitted outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document by best unigram segmentation, as counts and checksums of ids and of the decoded text."""
    return piece_digest(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, as counts and checksums of the ids and of the bytes decoded from them."""
    return token_digest(table(spark, folder, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(table(spark, folder, "documents"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a hash of what the rules find, and all spans."""
    found = find_private_data(table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("rules", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(describe_spans(F.col("rules")), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, by inner product of components in whole 256ths."""
    rows = written(usable(table(spark, folder, "embeddings"), lambda x: F.floor(x * 256)), "embeddings")
    found = exact_top_k(rows, rows.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest embeddings of every 20th one among all others, by inner product."""
    rows = usable(table(spark, folder, "embeddings"))
    rows = written(rows.where(F.exists("v", lambda x: x != 0)), "embeddings")
    return approximate_top_k(rows, rows.where("vec_id % 20 = 0"), k=20)
