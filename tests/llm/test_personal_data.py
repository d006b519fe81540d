"""All addresses and numbers in these tests are made up."""

import random
import re

import pytest

from fleetpulse.llm.personal_data import KINDS, all_spans, candidates, examples, find, luhn, strict_spans, train
from tests.llm.conftest import by_id

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "@", ".", "-", "+", "1", "4", "0", " ", "(", "b.c", "12", "255", "4111111111111111", "_", "ñ", "+1 (924) 555-4113"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        expected = [(m.start(), m.end(), k) for k in KINDS for m in re.finditer(PATTERNS[k], text) if valid(k, m[0])]
        assert strict_spans(text) == sorted(expected, key=lambda s: (s[0], KINDS.index(s[2]))), text


@pytest.fixture(scope="module")
def model():
    return train()


def test_held_out_candidates(model):
    x, y = examples(2000, 77)
    chosen = model.probabilities(x) >= model.thresholds[x[:, 0].astype(int)]
    assert y[chosen].mean() > 0.97 and chosen[y == 1].mean() > 0.85


#: Made-up texts in forms that people use, each with the personal data that it holds.
WRITTEN = [
    ("You can reach me at anna.berg [at] posthaus [dot] se after six.", "anna.berg [at] posthaus [dot] se"),
    ("Mail: tom(at)kolibri(dot)net", "tom(at)kolibri(dot)net"),
    ("my address is l_moreau at courriel dot fr, thanks", "l_moreau at courriel dot fr"),
    ("send it to info @ oakfield.org please", "info @ oakfield.org"),
    ("the server answers on 2001:0db8:85a3:0000:0000:8a2e:0370:7334 only", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"),
    ("Call the shop: (555) 014-2298.", "(555) 014-2298"),
    ("tel. 555.014.7731, evenings", "555.014.7731"),
    ("fax 555-014-9920", "555-014-9920"),
    ("From abroad dial 0044 555 014 2000 first", "0044 555 014 2000"),
    ("pay with card 4111.1111.1111.1111 today", "4111.1111.1111.1111"),
    ("her visa is 5500/0000/0000/0004", "5500/0000/0000/0004"),
    ("The match ended 21:14:08 after extra time.", None), ("Meet me at noon. Dot your i's.", None),
    ("In 1998 1999 2000 sales grew.", None), ("order 1234.5678.9012.3456 was sent", None), ("see pages 12-14 and 120 130 140", None),
]


def test_texts_that_people_wrote(model):
    found = {t: [t[s:e] for s, e, _ in all_spans(t, strict_spans(t), model)] for t, _ in WRITTEN}
    held = [d in found[t] for t, d in WRITTEN if d]
    assert sum(held) >= 9, [(t, found[t]) for t, d in WRITTEN if d and d not in found[t]]
    assert not any(found[t] for t, d in WRITTEN if d is None)


def test_very_long_numbers():
    assert strict_spans("0" * 5000 + ".1.2.3") == [(0, 5006, "ip")] and strict_spans("9" * 5000 + ".1.2.3") == []


def test_adds_looser_forms_and_keeps_strict_ones(docs, model):
    texts = ["write to jo.doe@example.org or call (924) 555-4113 now", "mail jo (at) example (dot) com", None, "", "in 2019 2020 2021 we met at noon. Then", "1" * 100_000 + "@" * 50_000 + "a " * 50_000]
    found = by_id(find(docs(texts), model))
    spans = {i: [(texts[i][s.start:s.end], s.kind) for s in r.spans] for i, r in found.items()}
    assert spans[0] == [("jo.doe@example.org", "email"), ("(924) 555-4113", "phone")] and len(found[0].strict) == 1
    assert [k for _, k in spans[1]] == ["email"] and [spans[i] for i in (2, 3, 4, 5)] == [[]] * 4
    assert find(docs([]), model).collect() == [] and candidates("") == []
