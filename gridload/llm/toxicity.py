"""Scoring documents for toxicity from a learned lexicon, misspellings included.

The lexicon holds words and word stems that are far more frequent in documents
labelled toxic.  Its trie is intersected with Levenshtein automata: a word is
read letter by letter while the set of trie nodes within the allowed edits
moves along, so one reading finds every term that the word may misspell.  Each
set of nodes is worked out once and then remembered as a state.

A hit counts for less where the words around it quote it.  A logistic curve
turns the hits of a document into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

#: Labelled documents that a model learns from at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000

#: A term must occur in so many toxic documents and in this share of them, and be so many times more frequent there.
#: Rarer terms are chance finds that fit the documents learned from and no others.
MIN_TOXIC_DOCUMENTS = 4
MIN_TOXIC_SHARE = 0.02
MIN_RATIO = 12.0

STEM_LENGTHS = range(3, 11)

#: Allowed edits by length of the term; stems and shorter words must match exactly.
EDITS = {5: 1, 9: 2}
EDIT_FACTOR = 0.8

CONTEXT_WORDS = 6
QUOTED_FACTOR = 0.3
QUOTE_MARKS = re.compile('["“”„«»]')
REPORTING = {"said", "says", "called", "calls", "wrote", "word", "words", "term", "quote", "quoted", "slur", "insult"}

EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„«»…"
MAX_REMEMBERED = 400_000


def letters(word: str) -> str:
    return word.strip(EDGES)


def document_terms(text: str) -> set[str]:
    """Distinct words, and as ``stem*`` the beginnings of longer words."""
    words = set(map(letters, set(text.lower().split())))
    return words.union(w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n)


class Lexicon:
    """Finds the weight of the best term that a word matches, by a lazily built automaton.

    A state maps trie nodes to the fewest edits that lead there, with the
    weight of the best stem passed so far.
    """

    def __init__(self, terms: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.word_weight, self.stem_weight, self.edits, self.reach = [0.0], [0.0], [0], [0]
        for term, weight in terms.items():
            stem = term.endswith("*")
            allowed = 0 if stem else max((e for n, e in EDITS.items() if len(term) >= n), default=0)
            node = 0
            self.reach[0] = max(self.reach[0], allowed)
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    for values in (self.word_weight, self.stem_weight, self.edits, self.reach):
                        values.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], allowed)
            (self.stem_weight if stem else self.word_weight)[node] = weight
            self.edits[node] = max(self.edits[node], allowed)
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[tuple, float]] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({0: 0}, 0.0)
        self.seen: set[str] = set()
        self.matches: dict[str, float] = {}

    def _state(self, nodes: dict[int, int], stem: float) -> int:
        """The number of a state, whose set is closed under leaving out letters of terms."""
        queue = list(nodes)
        for node in queue:
            for child in self.children[node].values():
                edits = nodes[node] + 1
                if edits <= self.reach[child] and edits < nodes.get(child, 9):
                    nodes[child] = edits
                    queue.append(child)
        state = tuple(sorted(nodes.items())), stem
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        nodes, stem = self.states[state]
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.reach[node] and edits < after.get(node, 9):
                after[node] = edits

        for node, edits in nodes:
            if edits == 0:
                stem = max(stem, self.stem_weight[node])
            reach(node, edits + 1)
            for other, child in self.children[node].items():
                reach(child, edits + (other != letter))
        return self._state(after, stem)

    def found(self, words: set[str]) -> set[str]:
        """Those of the words that match a term; ``matches`` has their weights."""
        unseen = words - self.seen
        if unseen:
            if len(self.seen) > MAX_REMEMBERED:
                self.seen.clear()
                unseen = words
            for word in unseen:
                if weight := self._read(letters(word)):
                    self.matches[word] = weight
            self.seen |= unseen
        return words & self.matches.keys()

    def _read(self, word: str) -> float:
        state, moves = self.start, self.moves
        for letter in word:
            after = moves[state].get(letter)
            if after is None:
                after = moves[state][letter] = self._step(state, letter)
            state = after
            if not self.states[state][0]:
                break
        nodes, stem = self.states[state]
        return max([stem, *(self.word_weight[n] * EDIT_FACTOR**e for n, e in nodes if e <= self.edits[n])])


def quoted(words: list[str], at: int) -> bool:
    """Whether the words around a hit quote it: inside quotation marks, or after a word of reporting."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at], words[at + 1 : at + 1 + CONTEXT_WORDS]
    marks = lambda some: sum(len(QUOTE_MARKS.findall(word)) for word in some)
    own = QUOTE_MARKS.findall(words[at])
    inside = len(own) > 1 or (marks(before) + words[at].startswith(tuple('"“„«'))) % 2 == 1 and bool(own or marks(after))
    return inside or any(letters(word) in REPORTING for word in before[-2:])


def hit_features(text: str, lexicon: Lexicon) -> list[float]:
    """Total weight of the hits, their weight per hundred words, and the share of different ones."""
    words = text.lower().split()
    found = lexicon.found(set(words))
    hits: dict[str, float] = {}
    total = 0.0
    for at in (i for i, word in enumerate(words) if word in found) if found else ():
        weight = lexicon.matches[words[at]] * (QUOTED_FACTOR if quoted(words, at) else 1.0)
        total += weight
        hits[words[at]] = max(hits.get(words[at], 0.0), weight)
    return [np.log1p(total), np.log1p(100 * total / (len(words) + 20)), np.log1p(sum(hits.values()))]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms with their weights, and the coefficients of the logistic curve."""

    terms: dict[str, float]
    coefficients: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """A score from 0 to 1 for each text, as a column; null counts as empty."""
        terms, (intercept, *slopes) = self.terms, self.coefficients

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(terms)
            for batch in batches:
                features = np.array([hit_features(x.as_py() or "", lexicon) for x in batch]).reshape(-1, len(slopes))
                yield pa.array(1 / (1 + np.exp(-np.clip(features @ slopes + intercept, -30, 30))))

        return scored(text)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Intercept and slopes by Newton's method, with a small ridge so that separable data converge."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (len(w) - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def toxic_terms(training: DataFrame) -> dict[str, float]:
    """The lexicon of a table of ``text`` and ``toxic``: terms with the logarithm of their ratio.

    Every term that is telling enough is in it; the table is a sample of
    bounded size, and so is the lexicon.
    """
    counts = {row.toxic: row["count"] for row in training.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return {}

    @F.arrow_udf("array<string>")
    def terms_of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(document_terms(x.as_py() or "")) for x in texts], pa.list_(pa.string()))

    occurring = (
        training.where("toxic").select(F.explode(terms_of("text")).alias("term")).groupBy("term").count()
        .where(F.col("count") >= max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE * counts[True]))
    )
    toxic = {row.term: row["count"] for row in occurring.orderBy(F.desc("count"), "term").collect()}

    @F.arrow_udf("array<string>")
    def known_terms_of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(document_terms(x.as_py() or "") & toxic.keys()) for x in texts], pa.list_(pa.string()))

    clean = training.where("not toxic").select(F.explode(known_terms_of("text")).alias("term")).groupBy("term").count()
    clean = {row.term: row["count"] for row in clean.collect()}
    weights = {
        term: float(np.log((n + 0.5) / (counts[True] + 1) * (counts[False] + 1) / (clean.get(term, 0) + 0.5)))
        for term, n in toxic.items()
    }
    return most_telling({t: w for t, w in weights.items() if w >= np.log(MIN_RATIO) and t.strip("*")}, toxic)


def most_telling(weights: dict[str, float], documents: dict[str, int]) -> dict[str, float]:
    """Of terms that begin alike, leave out those that another one stands for.

    A stem gives way to a longer term found in nearly as many documents, and a
    longer term to a stem that is about as telling.
    """
    kept: dict[str, float] = {}
    general = set()
    for term in weights:
        letters_only = term.removesuffix("*")
        for n in STEM_LENGTHS:
            stem = letters_only[:n] + "*"
            if stem != term and stem in weights and n <= len(letters_only) and documents[term] >= 0.85 * documents[stem]:
                general.add(stem)
    for term in sorted(weights, key=lambda t: (len(t), t)):
        stems = [term.removesuffix("*")[:n] + "*" for n in STEM_LENGTHS if n < len(term.removesuffix("*"))]
        if term not in general and not any(kept.get(stem, -9) >= weights[term] - 1 for stem in stems):
            kept[term] = weights[term]
    return dict(sorted(kept.items(), key=lambda item: (-item[1] * documents[item[0]], item[0])))


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from at most ``max_documents`` labelled rows; rows with a null id, text or label are left out.

    Without examples of both kinds every text scores the share of toxic labels.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    chosen = (
        known.groupBy(F.col(id_column).alias("id"))
        .agg((F.max(label_column) > 0).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    training = materialise(texts.join(F.broadcast(chosen), "id").select("id", "text", "toxic"), "toxicity-training")
    terms = toxic_terms(training)

    @F.arrow_udf("array<double>")
    def features_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for batch in batches:
            yield pa.array([hit_features(x.as_py(), lexicon) for x in batch], pa.list_(pa.float64()))

    rows = training.select("id", "toxic", features_of("text").alias("features")).orderBy("id").collect()
    labelled = np.array([row.toxic for row in rows], float)
    if not terms:
        share = (labelled.sum() + 0.5) / (len(labelled) + 1) if len(labelled) else 0.1
        return ToxicityModel({}, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    return ToxicityModel(terms, tuple(map(float, fit_logistic(np.array([row.features for row in rows]), labelled))))
