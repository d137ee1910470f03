"""Source divergences against the same figures worked out in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from gridload.llm import divergence

DOCUMENTS = "doc_id long, lang string, source string, text string, term string, part int"


def by_brute_force(rows, most_terms):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= 3)

        def frequencies(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        of = {name: frequencies(counts[lang, name]) for name in names}
        whole = frequencies(sum((counts[lang, name] for name in names), Counter()))
        gain = lambda p, q: (p - q) ** 2 // q
        for name in names:
            pairs = [(-sum(gain(of[name][t], of[other][t]) for t in kept), other) for other in names - {name}]
            terms = [(-gain(of[name][t], whole[t]), t) for t in kept if counts[lang, name][t] and of[name][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:most]
                out += [(lang, name, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("source_block, term_block, at_once", [(64, 8_192, 10**6), (2, 3, 5)])
def test_equals_brute_force_however_it_is_cut(spark, monkeypatch, source_block, term_block, at_once):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", at_once)
    monkeypatch.setattr(divergence, "REPORTED_TERMS", 4)
    # Made-up documents: mixed case, accents, digits and signs between words, nulls, a source without words, one very long text.
    words = ["Haus", "haus", "Öl", "öl", "tree", "été", "x", "ÀB", "zebra", "Zebra", "don't", "a1b", "日本"]
    rows = [(i, ["en", "de", None][i % 3], f"s{i % 7}", " ".join(words[j % len(words)] for j in range(i % 11, i % 23)), "clash", 1) for i in range(150)]
    rows += [(200, "en", "blank", None, None, None), (201, "en", None, "tree tree", None, None), (202, "fr", "a", "once", None, None), (203, "fr", "b", "", None, None)]
    rows += [(204, "en", "s1", "tree zebra " * 30_000, None, None)] + rows[:3]
    found = divergence.source_divergence(spark.createDataFrame(rows, DOCUMENTS))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(row) for row in found.collect()) == by_brute_force(rows, 4)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).isEmpty()
