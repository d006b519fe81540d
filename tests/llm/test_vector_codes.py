import random

import numpy as np
import pytest

from fleetpulse.llm.vector_codes import assigned, compress, digest


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    kept = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    nearest = lambda: [[min((apart(cut(v, p), e), k) for k, e in enumerate(books[p])) for p in range(parts)] for _, v, _ in kept]
    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut(v, p) for (_, v, _), f in zip(kept, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = nearest()
    errors = [sum(d for d, _ in f) for f in found]
    totals = {}
    for (_, _, label), e in zip(kept, errors):
        totals[label] = totals.get(label, 0) + e
    return [(i, bytes(k for _, k in f), e, totals[label]) for (i, _, label), f, e in zip(kept, found, errors)], books


@pytest.fixture
def vectors(spark):
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")


@pytest.mark.parametrize("spread", [1, 0.02])
def test_equals_brute_force(vectors, spread):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.1 * spread))) for c in rng.choice(centres)], rng.choice([1, 2, None])) for i in rng.sample(range(1000), 300)]
    rows += [(2000, None, 1), (2001, [None] + [0.5] * 7, 1), (2002, [float("nan")] * 8, 2), (2003, [float("inf")] * 8, 2), (-1, rows[0][1], None)]
    found, books = compress(vectors(rows), parts=4, entries=12, rounds=3)
    expected, expected_books = brute_force(rows, 4, 12, 3)
    assert sorted((r.vec_id, bytes(r.code), r.error, r.label_error) for r in found.collect()) == expected
    assert [b.tolist() for b in books] == expected_books


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(5)
    book = rng.integers(-200, 200, (64, 4))
    x = book[rng.integers(0, 64, 3000)] + rng.integers(-9, 9, (3000, 4))
    held, _, _ = assigned(x, [book], None, None, 8)
    moved = book + rng.integers(-2, 3, book.shape)
    way = np.sqrt(((book - moved)**2).sum(axis=1))
    again, errors, depth = assigned(x, [moved], [way], held, 8)
    whole, expected, _ = assigned(x, [moved], None, None, 8)
    assert (errors == expected).all() and (again.near[:, 0, 0] == whole.near[:, 0, 0]).all()
    assert np.mean(depth <= 2) > 0.9


def test_odd_tables(vectors):
    codes, books = compress(vectors([]))
    assert codes.columns == ["vec_id", "code", "error", "label_error"] and codes.collect() == [] and books == []
    codes, books = compress(vectors([(1, [1e30, -1e30], 1), (1, [1e30, -1e30], 1), (2, [0.5], None), (None, [0.0, 0.0], None)]), parts=2)
    assert sorted((r.vec_id is None, r.error) for r in codes.collect()) == [(False, 0), (False, 0), (True, 0)]
    assert len(digest(books)) == 64
