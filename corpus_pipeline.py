"""From raw documents to training tokens, in stages.

``run`` writes the result of every stage as Parquet under the session's
checkpoint folder and starts the next stage from it, so a failure repeats one
stage at most and no plan grows across stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.llm import exactdedup, minhash, mixing, queries, sentencepieces
from gridload.llm.staging import materialise
from gridload.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score from the limit on."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < queries.TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.

    Rows equal in id and text are copies too.  Other texts under a repeated id
    are documents of their own.
    """
    decisions = materialise(exactdedup.exact_duplicates(docs), "copy-decisions")
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.col("doc_id").alias("id"), F.sha2(text, 256).alias("digest"))
    decided = decisions.select(F.struct(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).alias("key"), "kept")
    one_each = without(docs, key, decided.where("not kept"))
    again = decided.where("kept").groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    if again.isEmpty():
        return one_each
    repeated = one_each.join(again, key == F.col("key"), "left_semi").withColumn("key", key).dropDuplicates(["key"])
    return without(one_each, key, again).union(repeated.select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents that share an id cannot be told apart by it, so all of them stay.
    """
    found = minhash.near_duplicates(docs).groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows"), F.min("kept").alias("kept"))
    return without(docs, F.col("doc_id"), found.where("rows = 1 and not kept"))


def without(docs: DataFrame, key: Column, left_out: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in the column ``key`` of ``left_out``."""
    return docs.join(left_out.select(F.col("key").alias("left_out_key")), key == F.col("left_out_key"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights.

    The total is the least that uses every document once, so small sources are
    repeated in further epochs and no document is lost.
    """
    return mixing.mixed_documents(docs, queries.mixing_levels()).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return sentencepieces.tokenized_documents(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
