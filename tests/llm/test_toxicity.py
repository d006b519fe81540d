"""The insults in these tests are mild or invented; they stand for what a labelled corpus holds."""

import random

import numpy as np
import pytest

from fleetpulse.llm.toxicity import FuzzyLexicon, ToxicityModel, _Known, drop_toxic, fit, match_weights, score
from tests.llm.conftest import by_id


def distance(a, b):
    """Levenshtein distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_levenshtein_distance():
    terms = ["idiot", "moron", "scum", "disgusting", "worthless", "idea"]
    allowed = {t: 0 if len(t) < 5 else 1 if len(t) < 9 else 2 for t in terms}
    lexicon, rng = FuzzyLexicon(terms), random.Random(1)
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randrange(2)] = rng.choice(["", "x", "i", "s"])
        word = "".join(word)
        expected = min((d for t in terms if (d := distance(word, t)) <= allowed[t]), default=None)
        assert lexicon.errors(word) == expected, word


def test_stems_and_exceptions():
    lexicon = FuzzyLexicon(["blorg*", "clown"], frozenset({"crown"}))
    assert [lexicon.errors(w) for w in ("blorg", "blorgheit", "blor", "xblorg", "clown", "clowns", "crown", "")] == [0, 0, None, None, 0, 1, None, None]


def test_quotation_weighs_less_than_abuse():
    known = _Known(FuzzyLexicon(["moron"]))
    weight = lambda text: sum(match_weights(text, known))
    assert weight("you moron") > weight("a moron") > weight("he wrote the word moron") > weight('he wrote the word "moron" there') > weight("a person") == 0


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(40)]
        if i % 6 == 0:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["dimwit", "nitwit", "blorg" + rng.choice("abcdefgh")])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows += [(1000, None, 1), (1001, "word1", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def test_learns_terms_and_stems(model):
    assert {"dimwit", "nitwit"} <= set(model.terms) and any(t.endswith("*") and "blorgx".startswith(t[:-1]) for t in model.terms)
    assert not any(t.startswith("word") for t in model.terms)


def test_scores_held_out_texts(docs, model):
    texts = ["word3 you dimwit word9", "word3 you dimmwit word9", "word1 word2 " * 20, None, "", "blorgz word4 nitwit", "word " * 50_000]
    found = by_id(score(docs(texts), model), "score")
    assert all(0 <= s <= 1 for s in found.values())
    assert min(found[i] for i in (0, 1, 5)) > 0.3 > max(found[i] for i in (2, 3, 4, 6))
    table = docs(texts)
    left = drop_toxic(table, model)
    assert left.schema == table.schema and sorted(by_id(left)) == [2, 3, 4, 6]


def test_without_labels_or_rows(docs, spark, model):
    empty = fit(docs(["a"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert isinstance(empty, ToxicityModel) and by_id(score(docs(["a dimwit"]), empty), "score")[0] < 0.1
    assert score(docs([]), model).collect() == []


def test_null_texts_stay_whatever_the_base_score(docs):
    harsh = ToxicityModel(["blorg"], frozenset(), np.array([1.0, 0, 0, 0, 0]))
    assert [r.doc_id for r in drop_toxic(docs([None, "plain", ""]), harsh).collect()] == [0]
