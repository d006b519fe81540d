import hashlib
import random

import pytest

from fleetpulse.llm.exact_copies import copy_groups, drop_copies, slots_for, with_repeat_flag


def expected(rows):
    """The contract by brute force: of equal texts the largest id stays."""
    out = []
    for i, text in rows:
        same = [j for j, t in rows if (t or "") == (text or "")]
        out.append((i, max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("slots", [1 << 26, 8])
def test_groups_equal_brute_force_with_any_bitmap_size(docs, slots):
    rng = random.Random(1)
    texts = [rng.choice(["a", "b", "A", "a ", "", None, "ñ", "long " * 3000]) if rng.random() < .6 else f"text {i}" for i in range(200)]
    found = copy_groups(docs(texts), slots=slots)
    assert sorted(map(tuple, found.collect())) == expected(list(enumerate(texts)))


def test_only_possible_copies_are_flagged(docs):
    flags = with_repeat_flag(docs([f"t{i}" for i in range(500)] + ["t7", "t8"]), "flag").where("flag").select("text").collect()
    assert sorted(r.text for r in flags) == ["t7", "t7", "t8", "t8"]


def test_one_row_of_each_text_is_left_with_all_columns(docs):
    table = docs(["x", "x", "y", None, "", "z", "z"], [1, 5, 2, 3, 4, 9, 9])
    left = drop_copies(table)
    assert left.schema == table.schema
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(2, "y"), (4, ""), (5, "x"), (9, "z")]


def test_missing_ids_and_empty_table(docs):
    assert [(r.keep_id, r.kept) for r in copy_groups(docs(["a", "a"], [None, 3])).orderBy("doc_id").collect()] == [(3, False), (3, True)]
    assert [r.kept for r in copy_groups(docs(["a", "a"], [None, None])).collect()] == [True, True]
    assert copy_groups(docs([])).collect() == [] and drop_copies(docs([])).collect() == []


def test_the_bitmap_grows_with_the_rows_up_to_its_bound():
    assert [slots_for(n) for n in (0, 10**6, 10**7, 10**12)] == [1 << 26, 1 << 26, 1 << 28, 1 << 31]
