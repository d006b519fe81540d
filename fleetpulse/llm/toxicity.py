"""Toxicity scores from a lexicon matched with spelling errors, and from the context of each match.

The lexicon is learnt from labelled documents: words, and stems with many endings, that occur in
toxic contexts only. A trie holds it. Levenshtein automata for all its terms run along the trie
together: a state is the set of (trie node, errors so far) that a word's letters can have
reached. States are made when first needed and kept, so most words cost a few dictionary lookups.

A window around each match tells abuse from quotation: quotation marks and verbs of speech lower
its weight, direct address and further matches raise it. A logistic model turns a document's
match weights into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import kept_by_worker, row_runs

WORD = re.compile(r"\w+")
#: Words on each side of a match that count as its context.
CONTEXT = 8
OPENING, CLOSING = "\"“„«‘‹", "\"”“»’›"
#: Words that report speech or name a word, and words that address someone, in the corpus's languages.
REPORTING = frozenset("said says wrote called calls word term quote quoted sagte schrieb nannte wort begriff dijo escribió llamó palabra dit écrit appelé mot".split())
ADDRESSING = frozenset("you your youre du dich dir ihr tú tu te usted eres vous toi es".split())
#: Distinct words a worker remembers before it starts afresh.
HELD = 300_000


@dataclass
class _State:
    """A set of trie positions; `found` is the fewest errors of a term that ends here, if any does."""

    positions: frozenset[tuple[int, int]]
    found: int | None
    after: dict[str, _State | None] = field(default_factory=dict)


class FuzzyLexicon:
    """Terms, matched whole or as stems (written with a final *), with few spelling errors.

    Whole terms of five letters or more may have one error, of nine or more two. Stems match
    exactly. Words in `exceptions` are ordinary words that only look like a misspelt term.
    """

    def __init__(self, terms: list[str], exceptions: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]  # errors allowed to a term that ends at a node
        self.below = [-1]  # the most errors allowed to any term through a node
        self.stems: set[int] = set()
        for term in terms:
            word = term.rstrip("*")
            errors = 0 if term.endswith("*") or len(word) < 5 else 1 if len(word) < 9 else 2
            node = 0
            self.below[0] = max(self.below[0], errors)
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.below.append(-1)
                node = self.children[node][letter]
                self.below[node] = max(self.below[node], errors)
            self.allowed[node] = max(self.allowed[node], errors)
            if term.endswith("*"):
                self.stems.add(node)
        self.exceptions = exceptions
        self.states: dict[frozenset, _State] = {}
        self.start = self._state({(0, 0)})

    def _state(self, positions: set[tuple[int, int]]) -> _State | None:
        queue = list(positions)
        while queue:  # a letter of the term may be missing in the word
            node, errors = queue.pop()
            if errors < self.below[node]:
                for child in self.children[node].values():
                    if errors + 1 <= self.below[child] and (child, errors + 1) not in positions:
                        positions.add((child, errors + 1))
                        queue.append((child, errors + 1))
        if not positions:
            return None
        key = frozenset(positions)
        if key not in self.states:
            self.states[key] = _State(key, min((e for n, e in key if e <= self.allowed[n]), default=None))
        return self.states[key]

    def _step(self, state: _State, letter: str) -> _State | None:
        reached = set()
        for node, errors in state.positions:
            if node in self.stems:
                reached.add((node, errors))
            if errors < self.below[node]:
                reached.add((node, errors + 1))  # one letter too many
            for expected, child in self.children[node].items():
                cost = errors + (expected != letter)
                if cost <= self.below[child]:
                    reached.add((child, cost))
        state.after[letter] = found = self._state(reached)
        return found

    def errors(self, word: str) -> int | None:
        """The fewest spelling errors that make the lower-case word a term, or None if it is none."""
        state = self.start
        for letter in word:
            following = state.after.get(letter, False)
            state = self._step(state, letter) if following is False else following
            if state is None:
                return None
        return None if state.found and word in self.exceptions else state.found


class _Known(dict):
    """Errors of the words met so far."""

    def __init__(self, lexicon: FuzzyLexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int | None:
        if len(self) > HELD:
            self.clear()
        self[word] = found = self.lexicon.errors(word)
        return found


def match_weights(text: str, known: _Known) -> list[float]:
    """The weight of each match in a text: 1 as plainly abusive, less for quotation and misspelling."""
    lower = text.lower()
    if not any(known[w] is not None for w in WORD.findall(lower)):
        return []
    words = list(WORD.finditer(lower))
    places = [i for i, w in enumerate(words) if known[w[0]] is not None]
    near, weights = set(places), []
    for i in places:
        first, last = max(0, i - CONTEXT), min(len(words), i + CONTEXT + 1)
        around = {words[k][0] for k in range(first, last) if k != i}
        before, after = lower[words[first].start():words[i].start()], lower[words[i].end():words[last - 1].end() + 1]
        opened = any(before.count(o) > (before.count(c) if c != o else before.count(o) // 2 * 2) for o, c in zip(OPENING, CLOSING))
        weight = 0.7 ** known[words[i][0]]
        if opened and any(c in after for c in CLOSING):
            weight *= 0.2
        if around & REPORTING:
            weight *= 0.5
        if around & ADDRESSING or any(k in near for k in range(first, last) if k != i):
            weight *= 1.5
        weights.append(weight)
    return weights


@dataclass
class ToxicityModel:
    """The learnt lexicon and the logistic model over a document's match weights."""

    terms: list[str]
    exceptions: frozenset[str]
    coefficients: np.ndarray


def _features(weights: list[float], n_bytes: int) -> list[float]:
    total = sum(weights)
    return [1.0, float(total > 0), max(weights, default=0.0), math.log1p(total), 100 * total / (n_bytes + 100)]


def _pairs(labelled: DataFrame) -> DataFrame:
    """(word, before, toxic): each word with the word before it, once however often the pair occurs."""
    words = labelled.select("toxic", F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+', 0)").alias("w"))
    return words.select("toxic", F.inline(F.expr("transform(w, (x, i) -> struct(x as word, if(i = 0, '', w[i - 1]) as before))"))).distinct()


def learn_lexicon(labelled: DataFrame, support: int = 8, purity: float = 0.95, most: int = 5000) -> tuple[list[str], frozenset[str]]:
    """Terms, and exceptions to their misspellings, from rows of (text, toxic 0 or 1).

    Words count once for each different word before them, so that copies of a document don't make
    its rare words look toxic. A term needs `support` toxic contexts and `purity` as its share of
    all contexts; at most the `most` best supported are kept. A beginning of four letters or more
    whose contexts spread over many endings becomes a stem.
    """
    counts = _pairs(labelled).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(F.lit(1) - F.col("toxic")).alias("clean")).cache()
    starts = counts.where("length(word) between 4 and 40").select("*", F.explode(F.expr("sequence(4, least(12, length(word)))")).alias("n"))
    stems = starts.groupBy(F.expr("substring(word, 1, n)").alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.max("toxic").alias("top"))
    pure = f"toxic >= {support} and toxic >= {purity} * (toxic + clean)"
    whole = {r.word: r.toxic for r in counts.where(pure).where("length(word) > 3").orderBy(F.desc("toxic"), "word").limit(most).collect()}
    several = {r.word for r in stems.where(pure).where("top < 0.5 * toxic").orderBy(F.desc("toxic"), "word").limit(most).collect()}
    shortest = {s for s in several if not any(s[:n] in several for n in range(4, len(s)))}
    terms = [s + "*" for s in sorted(shortest)] + sorted(w for w in whole if not any(w[:n] in shortest for n in range(4, len(w) + 1)))
    lexicon = FuzzyLexicon(terms)

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch.column("word").to_pylist() if lexicon.errors(w)], pa.string())], names=["word"])

    exceptions = frozenset(r.word for r in counts.where("clean > 0").select("word").mapInArrow(lookalikes, "word string").collect())
    counts.unpersist()
    return terms, exceptions


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(b)), x.T @ (p - y) + ridge * b)
    return b


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learns from at most `most_rows` labelled documents, picked by a hash of their id.

    Labels without an id or value are left out, and so are null texts. Without any toxic document
    the model gives every text a low score.
    """
    picked = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("toxic")).where("key is not null and toxic is not null")
    picked = F.broadcast(picked.orderBy(F.xxhash64("key"), "key").limit(most_rows))  # at most most_rows pairs of numbers
    rows = documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(picked, "key").where("text is not null").select("text", "toxic")
    terms, exceptions = learn_lexicon(rows)
    sample = _weighed(rows.select(F.col("toxic").alias("id"), "text"), ToxicityModel(terms, exceptions, np.zeros(5))).toPandas()
    if sample.empty:
        return ToxicityModel([], frozenset(), np.array([-5.0, 0, 0, 0, 0]))
    return ToxicityModel(terms, exceptions, _logistic(np.stack(sample["features"]), sample["id"].to_numpy(float)))


def _known(model: ToxicityModel) -> _Known:
    return kept_by_worker((*model.terms, *sorted(model.exceptions)), lambda: _Known(FuzzyLexicon(model.terms, model.exceptions)))


def _weighed(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """(id, features, score) of each row of (id, text)."""
    held = rows.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        known = _known(model)
        for run in row_runs(batches, "text"):
            each = [_features(match_weights(t, known), len(t)) if t else _features([], 0) for t in run.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(each) @ model.coefficients, -30, 30)))
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(each, pa.list_(pa.float64())), pa.array(scores)], names=["id", "features", "score"])

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, features array<double>, score double")


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and score, the probability from 0 to 1 that it is toxic. Null counts as empty; repeated rows score alike."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _weighed(rows, model).select(F.col("id").alias(id_col), "score")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score less than `threshold`, all columns kept. Null texts stay."""
    held, schema = documents.sparkSession.sparkContext.broadcast(model), documents.schema

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(held.value)
        for run in row_runs(batches, text_col):
            each = np.array([_features(match_weights(t, known), len(t)) if t else _features([], 0) for t in run.column(text_col).to_pylist()])
            mild = 1 / (1 + np.exp(-np.clip(each @ held.value.coefficients, -30, 30))) < threshold
            yield run.filter(pa.array(mild | run.column(text_col).is_null().to_numpy(zero_copy_only=False)))

    return documents.mapInArrow(kept, schema)
