"""Every stage of the corpus pipeline on small made-up documents."""

import os

import pytest
import sentencepiece

import corpus_pipeline
from gridload.llm.queries import piece_model

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"
STORY = " ".join(f"word{i}" for i in range(60))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", 0, None) for i, text, lang in rows], DOCUMENTS)


def pairs(found):
    return sorted(((row.doc_id, row.text) for row in found.collect()), key=repr)


def test_one_copy_of_each_text_stays_and_no_other_text_goes(spark):
    rows = [(5, "same text", "en"), (9, "same text", "en"), (5, "another text", "en"), (7, "twice", "en"), (7, "twice", "en"), (None, None, "en"), (None, "", None), (1, "x" * 90_000, "en")]
    docs = documents(spark, rows)
    found = corpus_pipeline.drop_copies(spark, docs, "")
    assert found.columns == docs.columns
    kept = pairs(found)
    assert [text for _, text in kept if text] == ["x" * 90_000, "another text", "twice", "same text"]
    assert (9, "same text") in kept and sum(not text for _, text in kept) == 1


def test_one_near_copy_stays_and_no_other_text_goes(spark):
    rows = [(3, STORY, "en"), (5, STORY + " end", "en"), (6, STORY + " end", "en"), (6, "quite another text of some words", "en"), (8, None, "en"), (None, "no id", None)]
    kept = pairs(corpus_pipeline.drop_near_copies(spark, documents(spark, rows), ""))
    assert kept == sorted(((i, text) for i, text, _ in rows if i != 5), key=repr)


def test_mixing_keeps_every_document_and_all_columns(spark):
    rows = [(i, f"text number {i} " * (i % 5), ["en", "de", None][i % 3]) for i in range(60)] + [(3, "again", "en"), (None, None, None)]
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(pairs(mixed)) == set(pairs(docs))


def test_tokens_are_those_of_the_library(spark):
    rows = [(1, "A short text.", "en"), (2, None, "en"), (2, "two  spaces ", None), (None, "long " * 300_000, "en")]
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    found = corpus_pipeline.tokenize(spark, documents(spark, rows), "").collect()
    assert [(row.doc_id, row.ids) for row in found] == [(i, processor.encode(text or "")) for i, text, _ in rows]


def test_toxic_documents_go_and_clean_ones_stay(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    found = corpus_pipeline.drop_toxic(spark, docs, sf001)
    assert found.columns == docs.columns
    before, after = (dict(table.join(labels, "doc_id").groupBy("toxic").count().collect()) for table in (docs, found))
    # The model learns from few labels here, so it misses some toxic documents.
    assert after.get(1, 0) <= 0.3 * before[1]
    assert after[0] >= 0.98 * before[0]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_stages_on_an_empty_table(spark, name, stage):
    assert stage(spark, documents(spark, []), "").isEmpty()
