import random
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm.repeated_bytes import repeated_starts, without_repeats


def expected(texts, length):
    """(bytes, removed, spans, what is left) of each text, by counting every string."""
    held = [(t or "").encode() for t in texts]
    times, out = Counter(b[i:i + length] for b in held for i in range(len(b) - length + 1)), []
    for b in held:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if times[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return out


def test_sorting_finds_every_repeated_string():
    rng = random.Random(1)
    for _ in range(200):
        length = rng.choice([2, 3, 5])
        fragments = [bytes(rng.choice(b"ab\x00\xff"[:rng.choice([1, 2, 4])]) for _ in range(rng.randrange(length, 3 * length + 3))) for _ in range(rng.randrange(1, 12))]
        times = Counter(f[i:i + length] for f in fragments for i in range(len(f) - length + 1))
        found = repeated_starts(fragments, np.zeros(len(fragments), int), length)
        assert [f.tolist() for f in found] == [[i for i in range(len(f) - length + 1) if times[f[i:i + length]] > 1] for f in fragments]


@pytest.mark.parametrize("length, crowd", [(200, 20_000), (200, 1), (70, 20_000)])
def test_equals_brute_force(docs, length, crowd):
    rng = random.Random(length)
    prose = lambda n: "".join(rng.choice("etaoin shrdluñß.") for _ in range(n))
    shared = [prose(n) for n in (150, 199, 205, 400, 1500)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 700, shared[3], shared[3]]
    for _ in range(40):
        part = rng.choice(shared)
        start = rng.randrange(len(part) // 2)
        texts.append(prose(rng.randrange(300)) + part[start:] + prose(rng.randrange(300)) + rng.choice(shared)[:rng.randrange(1500)])
    found = without_repeats(docs(texts), length, crowd).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected(texts, length)


def test_empty_table_and_missing_ids(docs):
    assert without_repeats(docs([])).collect() == []
    assert [r.n_removed for r in without_repeats(docs(["q" * 300, "q" * 300], [None, 1])).orderBy("doc_id").collect()] == [0, 300]
