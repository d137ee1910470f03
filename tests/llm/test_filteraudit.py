"""The filter audit against counts made by hand over every order."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from gridload.llm.filteraudit import filter_interactions
from gridload.llm.queries import short_text_filters

DOCUMENTS = "doc_id long, text string, lang string, part string, good long"
LABELS = "doc_id long, quality int, toxic int"
FLUENT = " ".join(f"word{i}" for i in range(120))


def failed(doc_id, text, rows):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((other[1] or "") == text and None not in (other[0], doc_id) and other[0] < doc_id for other in rows),
    }
    return {letter for letter, fails in tests.items() if fails}


def audited_by_hand(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    failures = [(row[0], row[2] or "", failed(row[0], row[1], rows)) for row in rows]
    out, removed_by = {}, {}
    for part in {part for _, part, _ in failures}:
        own = [(i, f) for i, p, f in failures if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                failing = sum(letter in f for _, f in own)
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_equals_counts_by_hand_on_odd_rows(spark):
    # Made-up documents: copies over languages, null and empty texts, repeated rows, missing ids, a very long text.
    texts = [FLUENT, FLUENT, "SHOUT " * 150, "short", None, "", FLUENT + " #", "a b " * 40_000, "short", FLUENT.upper()]
    rows = [(i, text, ["en", "de", None][i % 3], "clash", 7) for i, text in enumerate(texts)]
    rows += [(3, "short", "en", "clash", 7)] * 2 + [(None, FLUENT, "en", None, None), (40, FLUENT, "en", "clash", None)]
    labels = [(0, 1, 0), (2, 0, 1), (3, 1, 1), (3, 1, 1), (99, 1, 1), (None, 1, 1), (40, None, None)]
    audit = filter_interactions(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS), short_text_filters(), "E")
    assert {tuple(row[:3]): tuple(row[3:]) for row in audit.collect()} == audited_by_hand(rows, labels)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    audit = filter_interactions(nothing, spark.createDataFrame([], LABELS), short_text_filters(), "E")
    assert audit.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert audit.isEmpty()


def test_documents_without_labels_and_failures_are_kept(spark):
    rows = spark.createDataFrame([(1, FLUENT, "en", None, None)], DOCUMENTS)
    audit = filter_interactions(rows, spark.createDataFrame([], LABELS), short_text_filters(), "E")
    assert audit.count() == 600 and audit.where(F.col("kept") != 1).isEmpty()
