"""Token counts and personal data against brute force; all texts and numbers are made up."""

import random
import re
import time

import pytest

from gridload.llm.personaldata import KINDS, found_spans, passes_luhn, plain_spans, trained_weights
from gridload.llm.tokencounts import BYTE_SCORE, trie_counts

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def brute_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and passes_luhn(digits), 9 <= len(digits) <= 15]
            if good[kind]:
                yield m.start(), kind, m.end()


def test_plain_spans_equal_the_patterns():
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choice("ab1 9.-@@+()5,") for _ in range(pick.randint(0, 40)))
        assert plain_spans(text) == sorted(brute_spans(text))
    assert plain_spans("1" * 200_000 + "a" * 200_000 + "@") == []


@pytest.mark.parametrize("text, kind", [
    ("mail <ann at mail dot example dot com> now", "email"), ("call <(980) 555-2833> today", "phone"),
    ("card <4111.1111.1111.1111> x", "card"), ("server <10[.]0[.]0[.]1> up", "ip"),
    ("look at home. The end", None), ("on 2013-01-04 12:00:00 we", None), ("ref 4111 1111 1111 1112 x", None),
])
def test_other_forms_are_found_by_the_field(text, kind):
    start, end = text.find("<"), text.find(">") - 1
    plain, more = found_spans(re.sub("[<>]", "", text), trained_weights())
    assert plain == [] and more == ([(start, KINDS.index(kind), end)] if kind else [])


@pytest.mark.parametrize("form", ["(980) 555 {}", "980 555 {}", "980-555-{}"])
@pytest.mark.parametrize("separator", [" ", " / ", " - "])
def test_every_number_of_a_long_line_is_found(form, separator):
    numbers = [form.format(2000 + i) for i in range(150)]
    text = separator.join(numbers) + " 3rd"
    assert [text[start:end] for start, kind, end in found_spans(text, trained_weights())[1] if kind == 3] == numbers


@pytest.mark.parametrize("text, beside", [
    ("4111 1111 1111 1111 (980) 555 2833", "(980) 555 2833"),
    ("(980) 555 2833 / 4111 1111 1111 1111 / 980 555 2834", "(980) 555 2833"),
    ("(980) 555 2833 / 4111 1111 1111 1111 / 980 555 2834", "980 555 2834"),
    ("10.0.0.1 (980) 555 2833", "(980) 555 2833"),
])
def test_plain_spans_do_not_hide_what_stands_beside_them(text, beside):
    plain, more = found_spans(text, trained_weights())
    assert len(plain) == 1
    assert [text[start:end] for start, _, end in more if text[start:end] == beside] == [beside]


@pytest.mark.parametrize("address", [
    "ann@mail dot example dot com", "ann@mail[.]com", "ann@mail (dot) com", "ann[@]mail.com", "ann at mail dot com", "ann-at-mail dot com",
])
def test_spelled_addresses_need_no_other_at_in_the_text(address):
    text = f"bitte an {address} senden. Danke"
    assert [text[start:end] for start, _, end in found_spans(text, trained_weights())[1]] == [address]


@pytest.mark.parametrize("text, found", [
    ("Tel.980 555 2833", "980 555 2833"), ("fax980-555-2833", "980-555-2833"), ("tel 030 1234567", "030 1234567"),
    ("appelez 01 23 45 67 89 demain", "01 23 45 67 89"), ("ruf 980\u00a0555\u00a02833 an", "980\u00a0555\u00a02833"),
    ("Ann At Mail Dot Example Dot Com", "Ann At Mail Dot Example Dot Com"),
    ("a@b dot c dot d dot e dot f dot g dot h dot i dot com", "a@b dot c dot d dot e dot f dot g dot h dot i dot com"),
    ("an " + "x" * 90 + " at mail dot com", "x" * 90 + " at mail dot com"),
])
def test_numbers_and_addresses_in_further_forms(text, found):
    assert [text[start:end] for start, _, end in found_spans(text, trained_weights())[1]] == [found]


@pytest.mark.parametrize("text", [
    "v1.5 2013 06", "am 01.02.2013 10:30 Uhr", "01 02 03 04 05 06 07 08 09 10 11 12", "x980-555-2833", "0.5 1234567", "Seite 12 34 56",
])
def test_other_numbers_are_left_alone(text):
    assert found_spans(text, trained_weights()) == ([], [])


@pytest.mark.parametrize("unit", ["-at-a", "a at ", "dot", "a@b ", "0 1", "a.b-"])
def test_long_runs_take_time_in_proportion(unit):
    start = time.process_time()
    found_spans("x at " + unit * 20_000, trained_weights())
    assert time.process_time() - start < 20


@pytest.mark.parametrize("text", ["sieh bob@host. Der Hund", "Das Wasser. Dann der Rat. Dort", "look at home. The end", "5 @ 3. Juli"])
def test_sentences_are_no_addresses(text):
    assert found_spans(text, trained_weights()) == ([], [])


def test_trie_counts_equal_a_search_over_all_cuts():
    pick = random.Random(2)
    scores = {"".join(pick.choice("abc") for _ in range(pick.randint(1, 4))): -pick.random() * 9 for _ in range(30)}

    def best(word):
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        options = [(best(word[:-1])[0] + size * BYTE_SCORE, best(word[:-1])[1] + size)]
        options += [(best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] + 1) for n in range(1, len(word) + 1) if word[-n:] in scores]
        return max(options)

    words = sorted({"".join(pick.choice("abcé") for _ in range(pick.randint(0, 7))) for _ in range(150)}, key=hash)
    assert trie_counts(words, scores).tolist() == [best(word)[1] for word in words]
