import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm.phrases import collocations, tally


def expected(rows, fewest, listed):
    """The ranking by counting all phrases as tuples of words."""
    found, out = {}, []
    for text, lang in rows:
        count = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            count[()] += len(words)
            count.update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    for lang, count in found.items():
        chosen = {p: a for p, a in count.items() if len(p) > 1 and a >= fewest}
        ranked = []
        for p, a in chosen.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in chosen.items()):
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:listed], 1):
            out.append((lang, rank, p.decode(), -a, left, right, count[()], -score))
    return sorted(out)


@pytest.fixture
def texts(spark):
    return lambda rows: spark.createDataFrame([(t, l, 7, "x") for t, l in rows], "text string, lang string, n int, phrase string")


def corpus():
    rng = random.Random(9)
    words = ["New", "york", "the", "of", "ñu", "city", "a-b", "Über", "x"]
    fixed = ["new york city hall", "in spite of", "de  facto\tstandard"]
    text = lambda: "".join(rng.choice(fixed if rng.random() < .3 else words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "!"]) for _ in range(rng.randrange(60)))
    return [(text(), rng.choice(["en", "de", "und", None])) for _ in range(120)] + [(None, "en"), ("", None), ("... \n", "fr"), ("alone", "it"), ("new york" * 2000, "en")]


@pytest.mark.parametrize("fewest, listed", [(5, 2000), (12, 7), (1, 50)])
def test_equals_brute_force(texts, fewest, listed):
    rows = corpus()
    assert sorted(map(tuple, collocations(texts(rows), fewest=fewest, listed=listed).collect())) == expected(rows, fewest, listed)


def test_colliding_fingerprints_are_told_apart_by_their_text():
    places, counts = tally(np.array([7, 7, 3, 7, 7]), np.array([1, 2, 5, 1, 2]))
    assert sorted(zip(places.tolist(), counts.tolist())) == [(0, 2), (1, 1), (2, 1), (4, 1)]


def test_empty_tables(texts):
    assert collocations(texts([])).collect() == [] and collocations(texts([(None, None), ("", "en")])).collect() == []
