"""Quality rules on small made-up documents: word statistics against plain Python, and an outlier among ordinary texts."""

import random
import re

from gridload.llm.outliers import quality_verdicts


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_outlier(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(3, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(80, 200))) for _ in range(260)]
    junk = " ".join("#$%&" * 10 + word() for _ in range(100))
    texts += [junk, None, "", " \n\t", "a b c a b c\na b c a b c\n\nx", "é " * 60]
    # Two different windows whose xxhash64 agrees in the upper 40 bits.
    texts.append("w5792005 a b x y w5458421 a b z")
    rows = [(i, t, "en", None, "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, part string")
    found = {r.doc_id: r for r in quality_verdicts(frame).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert not found[260].kept and not found[260].base_failed
    assert sum(found[i].kept for i in range(260)) >= 257


def test_small_groups_are_measured_too(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(3, 8)))
    text = lambda: " ".join(word() for _ in range(rng.randint(80, 200)))
    junk = " ".join("#$%&" * 10 + word() for _ in range(100))
    groups = [("en", "large", 230), ("en", "small", 40), ("de", "small", 30)]
    rows = [(f"{lang} {source} {i}", text(), lang, source) for lang, source, n in groups for i in range(n)]
    rows += [(f"junk {lang} {source}", junk, lang, source) for lang, source, _ in groups]
    rows += [("too short", "a b c", "fr", "only")]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")).collect()
    assert len(found) == len(rows) and all(r.distance is not None for r in found)
    assert {r.doc_id for r in found if not r.kept} == {"too short", *(r[0] for r in rows if r[0].startswith("junk"))}
