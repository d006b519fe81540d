import random

import xxhash
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.simhash import drop_near_copies, links, near_copies


def fingerprint(text, k=4):
    """The definition, bit by bit."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), seed=42) for i in range(max(1, len(words) - k + 1))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def least_reachable(ids, linked):
    """{id: least id it reaches}, by relabelling until nothing changes."""
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def test_groups_equal_brute_force(docs):
    rng = random.Random(3)
    base = [rng.choice(["alpha", "Beta", "gamma", "ñu", "delta x", "7"]) + str(rng.randrange(50)) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one  two\nthree"]
    for _ in range(40):
        words = base[:]
        for _ in range(rng.randrange(6)):
            words[rng.randrange(400)] = "edited"
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [" ".join(rng.choice(base) for _ in range(60)) for _ in range(20)]
    marks = {i: fingerprint(t) for i, t in enumerate(texts)}
    groups = least_reachable(list(marks), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(docs(texts)).collect()}
    assert found == {i: (f"{marks[i]:016x}", groups[i]) for i in marks}
    assert len(set(groups.values())) > 20
    assert found == {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(docs(texts), many=0).collect()}
    crowded = {r.doc_id: r.component_id for r in near_copies(docs(texts), bucket=3).collect()}
    assert crowded == groups


def test_links_connect_all_within_the_distance(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for flips in range(1, 7):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = {frozenset(p) for p in ((a, b) for a in signed for b in signed) if 0 < ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 4}
    assert {frozenset(r) for r in links(frame).collect()} == expected


def test_crowded_links_at_an_odd_distance(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(63) for _ in range(6)]
    values += [v ^ sum(1 << b for b in rng.sample(range(42, 63), flips)) for v in values for flips in (3, 3, 3, 4)]
    near = lambda a, b: (a ^ b).bit_count() <= 3
    found = links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance=3, bucket=3).collect()
    assert all(near(*pair) for pair in found)
    linked = {frozenset(pair) for pair in found}
    assert least_reachable(values, lambda a, b: frozenset((a, b)) in linked) == least_reachable(values, near)


def test_lookup_keys_are_not_broadcast(spark, tmp_path):
    spark.range(50).select((F.col("id") * 3).alias("fingerprint")).write.parquet(f"{tmp_path}/marks")
    marks = spark.read.parquet(f"{tmp_path}/marks")
    for bucket in (2000, 3):
        plan = links(marks, bucket=bucket)._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
        assert joins and all("SortMergeJoin" in line for line in joins), plan


def test_components_of_chains_stars_and_rings(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(201, 202), (202, 203), (203, 201), (300, 300)]
    random.Random(2).shuffle(pairs)
    found = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 60)}, 202: 201, 203: 201}


def test_one_of_each_group_stays(docs):
    table = docs(["same words here now", "SAME words here now", "other text", None, ""], [4, 2, 9, 8, 7])
    left = drop_near_copies(table)
    assert left.schema == table.schema and sorted(r.doc_id for r in left.collect()) == [2, 7, 9]
    assert drop_near_copies(docs([])).collect() == []
