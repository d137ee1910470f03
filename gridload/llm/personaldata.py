"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Plain forms are found by fixed patterns.  People also write them in ways that
no fixed pattern covers well ("ann at mail dot example dot com", "(980) 555
2833").  For these a semi-Markov conditional random field scores whole spans:
features see a span at once, such as its number of digits, its check digit or
its groups.  Dynamic programming over spans of bounded length then chooses
boundaries and kinds together, so the best reading of a passage wins rather
than the first one.

The field learns from passages written by rule, each with its spans marked, so
results depend on the text alone and not on the rest of the corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")


def digits_of(text: str) -> str:
    return "".join(DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def are_octets(parts: list[str]) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: around each ``@``, what may stand before it and a dotted domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """All spans in plain form; those of different kinds may overlap."""
    spans = [(start, 0, end) for start, end in emails(text)]
    if DIGITS.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if are_octets(m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


#: Spaces in numbers: plain, no-break and narrow no-break.
SPACES = " \u00a0\u202f"

#: Passages that may hold a span in another form: numbers with separators, or words with "at" and "dot".
#: A number with a letter after it ("3rd") ends the passage before it; one may follow a word such as "fax" directly.
NUMBERS = re.compile(
    r"(?<![0-9])(?<![0-9]\.)(?:(?<![A-Za-z])|(?i:(?<=tel)|(?<=fax)|(?<=phone)|(?<=mobile)|(?<=call)))"
    rf"[(\[+]?[0-9]++(?![A-Za-z])(?:[{SPACES}().\[\]/-]{{1,3}}[0-9]++(?![A-Za-z]))*+"
)
#: An address starts where its run of characters starts, and a part of its domain ends before another "-at-", so that
#: the search takes time in proportion to the text.
PART = r"(?:(?!-(?:at|AT|At)-)[A-Za-z0-9-])+"
SPELLED = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ {0,2}[\[({]? {0,1}(?:(?<![A-Za-z])(?:at|AT|At)(?![A-Za-z])|@) {0,1}[\])}]? {0,2}"
    rf"{PART}(?: {{0,2}}[\[({{]? {{0,1}}(?:dot|DOT|Dot|\.) {{0,1}}[\])}}]? {{0,2}}{PART})+"
)
#: What every spelled-out address holds, so that other texts need no search for them.
AT = re.compile(r"@|(?<![A-Za-z])(?:at|AT|At)(?![A-Za-z])")
BRACKETED = re.compile(r"[\[({] ?[@.] ?[\])}]")
ANOTHER_PART = re.compile(r" ?[\[({]? ?(?:dot|DOT|Dot|\.) ?[\])}]? ?[A-Za-z0-9]")
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9\s]")

#: Longest span of the field, in tokens.
MAX_TOKENS = 24

#: Digits of the longest card number; no kind of span without letters has more.
MAX_DIGITS = 19

#: Tokens whose spans are scored at once, so that a passage of any length takes little memory.
BLOCK = 256

CUES = {
    "mail": 0, "email": 0, "write": 0, "contact": 0, "ip": 1, "host": 1, "server": 1, "address": 1,
    "card": 2, "visa": 2, "pay": 2, "phone": 3, "call": 3, "tel": 3, "fax": 3, "mobile": 3,
}


def features(text: str, start: int, end: int) -> list[float]:
    """What the field sees of one span."""
    own, before = text[start:end], text[max(0, start - 24) : start]
    groups = DIGITS.findall(own)
    digits, widths = "".join(groups), [len(g) for g in groups]
    words = re.findall("[A-Za-z]+", own)
    ats = sum(w.lower() == "at" for w in words) + own.count("@")
    dots = sum(w.lower() == "dot" for w in words) + own.count(".")
    spelled = any(w.lower() in ("at", "dot") for w in words) and (any(c in own for c in "[({") or any(w.lower() == "dot" for w in words))
    spelled = spelled or BRACKETED.search(own) is not None
    phone = not words and widths[-3:] == [3, 3, 4] and widths[:-3] in ([], [1], [2], [3])
    beside = text[end : end + 2].strip(SPACES + ".-)]")[:1].isdigit() or before[-2:].strip(SPACES + ".-([")[-1:].isdigit()
    # Numbers with a leading zero that stand alone: five pairs, or an area code and a subscriber's number.
    trunk = not words and not beside and digits[:1] == "0" and (widths == [2] * 5 or len(widths) == 2 and 3 <= widths[0] <= 5 <= widths[1] <= 8)
    cues = [CUES.get(w.lower()) for w in re.findall("[A-Za-z]+", before)[-3:]]
    separators = {c for c in own if not c.isalnum()} - set(SPACES)
    return [
        1.0,
        float(ats == 1 and dots >= 1 and spelled),
        float(ats != 1),
        float(bool(words)),
        float(not words and len(groups) == 4 and are_octets(groups) and "." in separators),
        float(12 <= len(digits) <= 19 and not words and passes_luhn(digits)),
        float(12 <= len(digits) <= 19 and not words and not passes_luhn(digits)),
        float(len(groups) >= 3 and set(widths[:-1]) == {4}),
        float(phone or trunk),
        float(9 <= len(digits) <= 15),
        float(len(digits) < 7),
        float(len(groups) == 1),
        float(own[0] in "(+" and len(groups) > 1),
        float(bool(separators - set(".()[]-+@{}"))),
        float(not phone and beside),
        float(bool(words) and ANOTHER_PART.match(text, end) is not None),
        float(bool(words) and words[-1].lower() in ("at", "dot") and own.endswith(words[-1])),
        *(float(kind in cues) for kind in range(len(KINDS))),
    ]


class Passage:
    """A passage's tokens and its candidate spans, by the token after their last, with their features.

    With ``first`` and ``last``, only the spans that end with one of those tokens.
    """

    def __init__(self, text: str, tokens: list[tuple[int, int]], first: int = 0, last: int | None = None):
        self.length = len(tokens)
        last = self.length if last is None else last
        begin = max(0, first - MAX_TOKENS)
        digits, letters = [0] * (begin + 1), [0] * (begin + 1)  # in the tokens before each
        for start, end in tokens[begin:last]:
            digits.append(digits[-1] + (end - start) * text[start].isdigit())
            letters.append(letters[-1] + text[start].isalpha())
        self.spans = [
            (i, j, tokens[i][0], tokens[j - 1][1])
            for j in range(first + 1, last + 1)
            for i in range(max(0, j - MAX_TOKENS), j)
            if tokens[j - 1][1] - tokens[i][0] >= 7 and text[tokens[j - 1][0]].isalnum() and text[tokens[i][0]] not in "-./)]"
            and (digits[j] - digits[i] <= MAX_DIGITS or letters[j] > letters[i])
        ]
        self.features = np.array([features(text, s, e) for _, _, s, e in self.spans])
        ends = [j for _, j, _, _ in self.spans]
        self.cuts = np.searchsorted(ends, np.arange(first, last + 2))
        self.begins = np.array([i for i, _, _, _ in self.spans], int)

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """The probability of each span and kind over all readings, by the forward-backward sums."""
        scores = self.features @ weights
        forward = np.zeros(self.length + 1)
        for j in range(1, self.length + 1):
            own = slice(self.cuts[j], self.cuts[j + 1])
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(scores[own] + forward[self.begins[own], None]).ravel()])
        backward = np.full(self.length + 1, -np.inf)
        backward[-1] = 0.0
        for j in range(self.length, 0, -1):
            own = slice(self.cuts[j], self.cuts[j + 1])
            backward[j - 1] = np.logaddexp(backward[j - 1], backward[j])
            np.logaddexp.at(backward, np.repeat(self.begins[own], len(KINDS)), (scores[own] + backward[j]).ravel())
        ends = np.array([j for _, j, _, _ in self.spans])
        return np.exp(scores + (forward[self.begins] + backward[ends])[:, None] - forward[-1])


def tokens_of(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in TOKEN.finditer(text, start, end)]


def best_reading(text: str, start: int, end: int, weights: np.ndarray) -> list[Span]:
    """The spans of the highest-scoring reading of a passage; tokens outside spans score nothing."""
    tokens = tokens_of(text, start, end)
    total, back = np.zeros(len(tokens) + 1), [None] * (len(tokens) + 1)
    for first in range(0, len(tokens), BLOCK):
        last = min(first + BLOCK, len(tokens))
        block = Passage(text, tokens, first, last)
        scores = block.features @ weights if block.spans else None
        for j in range(first + 1, last + 1):
            low, high = block.cuts[j - first], block.cuts[j - first + 1]
            total[j] = total[j - 1]
            if low < high:
                reached = scores[low:high] + total[block.begins[low:high], None]
                at, kind = divmod(int(reached.argmax()), len(KINDS))
                if reached[at, kind] > total[j]:
                    total[j], back[j] = reached[at, kind], (*block.spans[low + at], kind)
    found, j = [], len(tokens)
    while j:
        if back[j] is None:
            j -= 1
        else:
            j, _, begin, until, kind = back[j]
            found.append((begin, kind, until))
    return found[::-1]


def written_passages(count: int, seed: int = 7) -> Iterator[tuple[str, int | None, str]]:
    """Made-up passages to learn from: text before, a kind (or None) and the written span."""
    pick = random.Random(seed)
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    word = lambda: "".join(pick.choice("abcdefghilmnoprstuvw") for _ in range(pick.randint(2, 8)))
    plain = lambda: " ".join(word() for _ in range(pick.randint(0, 3))) + " "

    def card(valid: bool) -> str:
        digits = number(15)
        check = next(d for d in "0123456789" if passes_luhn(digits + d) == valid)
        return digits + check

    for i in range(count):
        dot, at = pick.choice([(" dot ", " at "), ("[.]", "[at]"), (" (dot) ", " (at) "), (".", " (at) "), (".", "[at]"), (" DOT ", " AT ")])
        cue = pick.choice([plain(), plain(), "", None])
        kinds = [
            (0, "mail", word() + at + dot.join([word(), word(), pick.choice(["com", "org", "net", "de"])])),
            (1, "server", pick.choice(["[.]", " . ", ". "]).join(str(pick.randint(0, 255)) for _ in range(4))),
            (2, "card", pick.choice([".", "  ", " - ", "/"]).join(re.findall("....", card(True)))),
            (3, "call", pick.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "({}) {} {}", "001 {} {} {}"]).format(number(3), number(3), number(4))),
            (3, "call", pick.choice([f"0{number(2)} {number(7)}", f"0{number(3)}/{number(6)}", " ".join(["0" + number(1), *(number(2) for _ in range(4))])])),
            (None, "", pick.choice([card(False), " ".join(re.findall("....", card(False))), number(pick.randint(7, 14))])),
            (None, "", pick.choice([f"20{number(2)}-0{number(1)}-1{number(1)} 1{number(1)}:{number(2)}", f"{number(2)}.{number(1)}.{number(4)} {number(3)}", f"{number(4)}/{number(4)}"])),
            (None, "", f"{word()} at {word()}. {word().title()} {word()}"),
        ]
        kind, known, span = kinds[i % len(kinds)]
        yield (known + " " if cue is None and known else cue or ""), kind, span


@lru_cache(maxsize=1)
def trained_weights(count: int = 420, rounds: int = 60) -> np.ndarray:
    """Feature weights per kind that make the marked readings likeliest (with a small penalty on size)."""
    examples = []
    for before, kind, span in written_passages(count):
        text = f"{before}{span} "
        passage = Passage(text, tokens_of(text, len(before), len(before) + len(span)))
        if passage.spans:
            wanted = np.zeros((len(passage.spans), len(KINDS)))
            if kind is not None:
                wanted[[i for i, s in enumerate(passage.spans) if s[2:] == (len(before), len(before) + len(span))], kind] = 1
            examples.append((passage, wanted))
    weights = np.zeros((examples[0][0].features.shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-3)
    for _ in range(rounds):
        slope = -0.02 * weights
        for passage, wanted in examples:
            slope += passage.features.T @ (wanted - passage.expected(weights))
        squares += slope**2
        weights += 1.5 * slope / np.sqrt(squares)
    return weights


def outside(passages: Iterable[tuple[int, int]], spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of the passages that no span covers; the passages come in order and do not overlap."""
    spans, at = sorted(spans), 0
    for start, end in passages:
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        inner = at
        while inner < len(spans) and spans[inner][0] < end:
            if start < spans[inner][0]:
                yield start, spans[inner][0]
            start = max(start, spans[inner][2])
            inner += 1
        if start < end:
            yield start, end


def found_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The plain spans, and the further ones that the field finds outside them."""
    plain = plain_spans(text)
    more: list[Span] = []
    if DIGITS.search(text):
        for start, end in outside((m.span() for m in NUMBERS.finditer(text)), plain):
            more += best_reading(text, start, end, weights)
    if AT.search(text):
        for part in list(outside((m.span() for m in SPELLED.finditer(text)), plain + more)):
            for m in SPELLED.finditer(text, *part):
                more += best_reading(text, *m.span(), weights)
    return plain, more


def personal_data(text: Column) -> Column:
    """Structs of kind, start, end (code points, end exclusive) and ``plain``, by start and then kind."""
    weights = trained_weights()

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, plain: boolean>>")
    def found(batch: pa.Array) -> pa.Array:
        rows = []
        for value in batch:
            plain, more = found_spans(value.as_py() or "", weights)
            spans = sorted([(*s, True) for s in plain] + [(*s, False) for s in more])
            rows.append([{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in spans])
        return pa.array(rows, SPANS)

    return found(text)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))


def documents_with_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``; none for a null, empty or clean text.

    Repeated rows stay repeated, and other columns are left out.
    """
    return documents.select(F.col(id_column), personal_data(F.col(text_column)).alias("spans"))
