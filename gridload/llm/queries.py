"""The operators applied to whole tables with production settings.

Every function takes the session and the folder that holds the tables, reads
the whole table it is meant for and returns one row per document, page or
message, with long texts reduced to digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.llm import (
    archive,
    chatrepair,
    divergence,
    exactdedup,
    filteraudit,
    minhash,
    mixing,
    outliers,
    personaldata,
    sentencepieces,
    tokencounts,
    toxicity,
    vectorsearch,
)
from gridload.llm.staging import materialise
from gridload.sources.tables import read_table


def piece_model() -> bytes:
    """The 32k BPE piece model of the tokenizer folder named by ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def sentencepiece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    encoded = sentencepieces.tokenized_documents(read_table(spark, tables_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exactdedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each page's record."""
    headers, payloads = archive.archive_tables(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    records = archive.archived_records(
        materialise(headers, "archive-headers"), materialise(payloads, "archive-payloads")
    )
    return records.select(
        F.col("key").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(archive.header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        archive.header_field("WARC-Type").alias("record_type"),
        archive.referred_key().alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    return outliers.quality_verdicts(read_table(spark, tables_dir, "documents"))


def mixing_levels() -> dict[str, Column]:
    """The tree that document mixes are planned on, from the top; the domain is the length of the form."""
    length = F.length(F.coalesce("text", F.lit("")))
    return {
        "domain": F.when(length < 1_000, "short").when(length < 10_000, "article").otherwise("long"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in the epochs that smoothed weights of domain, language and source give them."""
    mixed = mixing.mixed_documents(read_table(spark, tables_dir, "documents"), mixing_levels())
    return mixed.select("document.doc_id", "document.lang", "document.source", "epoch")


#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.7


def held_out() -> Column:
    """Whether a document's label is kept from the model, to measure it."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.learn_toxicity(documents, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    return documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near duplicates it belongs to."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under unigram scores for the 32k piece vocabulary."""
    return tokencounts.counted_documents(read_table(spark, tables_dir, "documents"), tokencounts.zipf_scores(piece_model()))


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every conversation in its repaired role, rendered for training."""
    return chatrepair.repaired_chats(read_table(spark, tables_dir, "conversations"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain forms, and all spans as text."""
    found = personaldata.documents_with_personal_data(read_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda span: span["plain"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )
    count = lambda kind: F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personaldata.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source of a language is from every other, and the terms that set it apart."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


#: Embeddings are searched in steps of one part in this many.
EMBEDDING_STEPS = 256
NEIGHBOURS = 5


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    whole = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * EMBEDDING_STEPS))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return vectorsearch.top_inner_products(vectors, F.col("vec_id") % 50 == 0, NEIGHBOURS)


def short_text_filters() -> dict[str, Column]:
    """Filters of web text by letter: too short, too repetitive, too many capitals, markup signs."""
    text = F.col("text")
    words = F.array_remove(F.split(text, outliers.SPACE), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What four text filters and the filter of repeated texts (E) remove in every order, per language."""
    return filteraudit.filter_interactions(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), short_text_filters(), "E"
    )
