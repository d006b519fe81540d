import random

import pyarrow as pa
import pytest

from fleetpulse.llm.decontamination import block_matches, contaminated, drop_contaminated, fingerprints, weighted
from fleetpulse.llm.textbytes import Words

RNG = random.Random(6)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def similarity(a, b):
    """The weighted Jaccard index over shingles of five words."""
    count = lambda words: {s: sum(tuple(words[i:i + 5]) == s for i in range(len(words) - 4)) for s in {tuple(words[i:i + 5]) for i in range(len(words) - 4)}}
    x, y = count(a), count(b)
    shared = sum(min(n, y.get(s, 0)) for s, n in x.items())
    return shared / (sum(x.values()) + sum(y.values()) - shared)


@pytest.fixture(scope="module")
def items(spark):
    texts = [prose(40), prose(60), ["same"] * 12, prose(5), prose(4), []]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None), (0, " ".join(texts[0]))]
    return texts, spark.createDataFrame(rows, "item_id long, text string")


def test_finds_what_brute_force_finds(docs, items):
    texts, table = items
    documents = [prose(100), [], texts[3], texts[0]]
    for item in texts[:4]:
        for edits in (0, 1, 1, 5):
            copy = item[:]
            for _ in range(edits):
                copy[RNG.choice([0, -1, RNG.randrange(len(copy))])] = "edited"
            documents.append(prose(30) + copy + prose(30))
    shortened = [texts[0][:-1], texts[0][3:], texts[0][:-10], texts[1][1:-2], texts[1][:45], texts[2][:-1]]
    documents += shortened
    expected = {}
    for d, words in enumerate(documents):
        for i, item in enumerate(texts[:4]):
            best = max((similarity(words[s:s + len(item)], item) for s in range(max(1, len(words) - len(item) + 1)) if len(words) > 4), default=0)
            if best >= 0.8:
                expected[d, i] = pytest.approx(best)
    found = contaminated(docs([", ".join(w).upper() for w in documents]), table)
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == expected
    assert len(expected) > 8
    assert [i for i in range(len(shortened)) if any(d == len(documents) - len(shortened) + i for d, _ in expected)] == [0, 1, 3, 5]


def test_drops_only_documents_with_items(docs, items):
    texts, table = items
    held = docs(["x " + " ".join(texts[1]) + " y", " ".join(prose(80)), None, "", " ".join(texts[4])], [5, 6, 7, None, 8])
    left = drop_contaminated(held, table)
    assert left.schema == held.schema and {r.doc_id for r in left.collect()} == {6, 7, None, 8}


def test_empty_tables(docs, items):
    assert contaminated(docs([]), items[1]).collect() == []
    assert contaminated(docs(["a b c d e f"]), items[1].limit(0)).collect() == []


def test_finds_edited_copies_whose_fingerprints_differ_most(docs, spark):
    mark = lambda words: int(fingerprints(weighted(Words(pa.array([" ".join(words)])).runs(5)[None, :])).view("u8")[0])
    pairs = []
    while len(pairs) < 5:
        item = prose(49)
        copy = [*item[:24], "edited", *item[25:]]
        if (mark(item) ^ mark(copy)).bit_count() > 15:
            pairs.append((item, copy))
    table = spark.createDataFrame([(i, " ".join(item)) for i, (item, _) in enumerate(pairs)], "item_id long, text string")
    found = contaminated(docs([" ".join(prose(9) + copy + prose(9)) for _, copy in pairs]), table)
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == {(i, i): pytest.approx(0.8) for i in range(5)}


def test_blocks_rule_out_most_pairs(spark):
    marks = lambda n, name: spark.createDataFrame([(i, 30, RNG.getrandbits(64) - 2**63) for i in range(n)], f"{name} long, words int, fingerprint long")
    assert block_matches(marks(2000, "window"), marks(100, "id")).count() < 0.2 * 2000 * 100
