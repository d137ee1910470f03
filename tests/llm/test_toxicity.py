"""The rude words and sentences in these tests are made up for them."""

import random
from itertools import product

import pytest

from gridload.llm.toxicity import Lexicon, hit_features, learn_toxicity, toxic_terms

TERMS = {"blorf": 4.0, "snargle": 3.0, "wretchedblob": 5.0, "zorp*": 2.0, "zo": 1.0}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute_weight(word):
    best = 2.0 if word.startswith("zorp") and len(word) > 4 else 0.0
    for term, weight in TERMS.items():
        if not term.endswith("*"):
            allowed = 2 if len(term) >= 9 else int(len(term) >= 5)
            edits = distance(word, term)
            if edits <= allowed:
                best = max(best, weight * 0.8**edits)
    return best


def test_automaton_finds_what_edit_distance_finds():
    lexicon, pick = Lexicon(TERMS), random.Random(3)
    for _ in range(5000):
        word = list(pick.choice(["blorf", "snargle", "wretchedblob", "zorp", "zo"]))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(word) + 1)
            word[at : at + pick.randrange(2)] = pick.choice(["", "a", "o", "r"])
        word = "".join(word)
        lexicon.found({word})
        assert lexicon.matches.get(word, 0.0) == pytest.approx(brute_weight(word)), word


def test_quotation_counts_less_than_abuse():
    lexicon = Lexicon(TERMS)
    abuse, quote = "you are such a blorf today", 'they called him a "blorf" once today'
    assert hit_features(abuse, lexicon)[0] > hit_features(quote, lexicon)[0] > 0
    assert hit_features("", lexicon) == hit_features("all is well", lexicon) == [0.0, 0.0, 0.0]


def test_learning_and_odd_inputs(spark):
    pick = random.Random(1)
    words = ["tree", "river", "stone", "cloud", "bread", "music", "paper"]
    rows = []
    for i in range(300):
        text = [pick.choice(words) for _ in range(30)]
        if i % 5 == 0:
            text[pick.randrange(30)] = text[pick.randrange(30)] = "blorf"
        rows.append((i, " ".join(text), "clash"))
    rows += [(None, "x", None), (900, None, None), (901, "", None), (902, "tree " * 100_000 + "blrof", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = learn_toxicity(documents, labels)
    assert "blorf" in model.terms
    scores = {r.doc_id: r.s for r in documents.select("doc_id", model.score(documents.text).alias("s")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(200, 300))


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    model = learn_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= documents.select(model.score(documents.text)).first()[0] <= 1
    assert documents.limit(0).select(model.score(documents.text)).count() == 0


def test_every_telling_term_is_kept(spark):
    # Made-up words that all begin differently, each in five toxic documents.
    words = ["".join(letters) + "quol" for letters in product("abdefgiklmno", repeat=3)][:1_500]
    toxic = [(" ".join(words[i : i + 50]), True) for i in range(0, len(words), 50)] * 5
    kept = toxic_terms(spark.createDataFrame(toxic + [("plain text of some words", False)] * 400, "text string, toxic boolean"))
    assert len({term[:3] for term in kept}) == len(words)
