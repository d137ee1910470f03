import os
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import Row

from gridload.llm.sentencepieces import WordEncoder, tokenized_documents

MODEL = Path(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not MODEL.is_file(), reason="needs TOKENIZER_DIR")

TEXTS = [
    "", " ", "  ", "a ", " a", "a  b", "▁", "▁▁ x ▁", "<s>hi</s>", "\n a\t b", "\x00a b", "a b　c",
    "日本語 テスト 😀 x", "the cat and the cat " * 300, "x" * 5000, " " * 300,
]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL))


@pytest.mark.parametrize("texts", [TEXTS, TEXTS[::-1], [""], ["  "], []])
def test_word_table_gives_the_ids_of_whole_texts(processor, texts):
    assert [ids.tolist() for ids in WordEncoder(processor).encode(texts)] == processor.encode(texts)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, processor):
    rows = [Row(doc_id=i, text=text, ids="x", decoded=1) for i, text in enumerate(TEXTS)]
    rows += [Row(doc_id=None, text=None, ids="x", decoded=1), rows[3]]
    found = tokenized_documents(spark.createDataFrame(rows), MODEL.read_bytes()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = TEXTS[row.doc_id] if row.doc_id is not None else ""
        assert row.ids == processor.encode(text)
        assert row.decoded == processor.decode(row.ids)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert tokenized_documents(empty, MODEL.read_bytes()).count() == 0
