import random

import numpy as np
import pytest

from fleetpulse.llm import line_index
from fleetpulse.llm.line_index import CuckooFilter, LineIndex, ShardedFilters
from tests.llm.conftest import by_id

SPACE = " \t\n\x0b\x0c\r"


def expected(texts, held=None):
    """{id: (lines, dropped, text left)} by comparing all lines of the documents in `held`."""
    key = lambda line: line.strip(SPACE).translate({c: c + 32 for c in range(65, 91)})
    owners = {}
    for i, text in (texts if held is None else held).items():
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(owners.get(key(line), ())) >= 3 and max(owners[key(line)]) != i
    out = {}
    for i, text in texts.items():
        split = (text or "").split("\n")
        left = [line for line in split if not gone(i, line)]
        out[i] = (len(split), len(split) - len(left), "\n".join(left))
    return out


@pytest.fixture
def corpus():
    rng = random.Random(2)
    common = [f"ñ Common line number {i} " + "x" * rng.randrange(8) for i in range(12)] + ["short", "", "\x0b \t"]
    vary = lambda line: rng.choice(["", " ", "\t\r"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", " \r", "\x0b"])
    texts = {i: "\n".join(vary(rng.choice(common)) if rng.random() < .5 else f"a line of its own {rng.random()}" for _ in range(rng.randrange(1, 9))) for i in rng.sample(range(1000), 80)}
    return texts | {2000: None, 2001: "", 2002: "\n", 2003: "\n".join([common[0]] * 3)}


@pytest.mark.parametrize("budget", [64 << 20, 0])
def test_equals_brute_force_with_and_without_filters(spark, docs, corpus, tmp_path, monkeypatch, budget):
    monkeypatch.setattr(line_index, "BROADCAST_BYTES", budget)
    index, table = LineIndex(spark, str(tmp_path)), docs(corpus.values(), corpus)
    index.add(table)
    found = by_id(index.without_repeats(table), "n_lines", "n_dropped", "text")
    assert found == expected(corpus) and sum(n for _, n, _ in found.values()) > 50


def test_documents_join_and_leave(spark, docs, corpus, tmp_path):
    table, ids = docs(corpus.values(), corpus), sorted(corpus)
    parts = [table.where(table.doc_id.isin(ids[i::3])) for i in range(3)]
    held = lambda *which: {i: corpus[i] for k in which for i in ids[k::3]}
    index = LineIndex(spark, str(tmp_path), shards=4)
    assert by_id(index.without_repeats(table), "n_dropped") == dict.fromkeys(ids, 0)
    for change, part, left in ((index.add, 0, (0,)), (index.add, 1, (0, 1)), (index.remove, 0, (1,)), (index.add, 2, (1, 2)), (index.add, 0, (0, 1, 2))):
        change(parts[part])
        assert by_id(index.without_repeats(table), "n_lines", "n_dropped", "text") == expected(corpus, held(*left))
    again = LineIndex(spark, str(tmp_path), shards=4)  # opened by a later session
    assert again.step == 5 and by_id(again.without_repeats(table), "text") == {i: t for i, (_, _, t) in expected(corpus).items()}


def test_rows_without_an_id_and_empty_tables(spark, docs, tmp_path):
    line, index = "the same line of over twenty letters", LineIndex(spark, str(tmp_path))
    table = docs([line] * 5, [None, None, 1, 1, 2])
    index.add(table)
    assert [r.text for r in index.without_repeats(table).collect()] == [line] * 5  # two documents only
    assert index.without_repeats(docs([])).collect() == []
    index.add(docs([]))
    index.add(docs([line], [3]))
    assert sorted((r.doc_id or 0, r.text) for r in index.without_repeats(table).collect()) == [(0, line), (0, line), (1, ""), (1, ""), (2, "")]


def test_filters_take_keys_out_again():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 6000)
    filters = CuckooFilter.of(keys[:2000])
    known = lambda f, k: ShardedFilters(1, {0: f.table.tobytes()})(k)
    assert known(filters, keys[:2000]).all() and known(filters, keys[2000:]).mean() < 0.01
    filters.remove(keys[:1000])
    assert known(filters, keys[1000:2000]).all() and known(filters, keys[:1000]).mean() < 0.01
