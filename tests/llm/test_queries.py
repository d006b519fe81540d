"""The columns that reports add to what the operators find, with literal results. All texts and data in them are made up."""

import zlib
from hashlib import sha256

import pytest

from fleetpulse.llm import queries
from tests.llm.conftest import by_id


@pytest.fixture
def folder(docs, tmp_path):
    def make(texts, ids=None):
        docs(texts, ids).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return make


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_private_spans_lists_places_by_start(spark, folder):
    texts = ["é jo@site.example, 10.0.0.1", None, "+1 (312) 555-0100 and 4111 1111 1111 1111", "0" * 5000 + ".1.2.3"]
    found = by_id(queries.private_spans(spark, folder(texts)), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert found == {0: (1, 1, 0, 0, digest("email:2:17,ip:19:27")), 1: (0, 0, 0, 0, digest("")),
                     2: (0, 0, 1, 1, digest("phone:0:17,card:22:41")), 3: (0, 1, 0, 0, digest("ip:0:5006"))}


def test_repeated_strings_digests_the_bytes_that_are_left(spark, folder):
    shared = "".join(f"{i:04d}" for i in range(60))
    found = by_id(queries.repeated_strings(spark, folder([f"x{shared}y", f"é{shared}", None])), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == {0: (242, 240, 1, digest("xy")), 1: (242, 240, 1, digest("é")), 2: (0, 0, 0, digest(""))}


def test_common_lines_digests_the_lines_that_are_left(spark, folder):
    line = "All rights reserved by nobody"
    found = by_id(queries.common_lines(spark, folder([f"a\n{line}", f"  {line.upper()}\t", f"{line}\n\nb", None])), "n_lines", "n_dropped", "kept_sha256")
    assert found == {0: (2, 1, digest("a")), 1: (1, 1, digest("")), 2: (3, 0, digest(f"{line}\n\nb")), 3: (1, 0, digest(""))}


def test_token_counts_marks_texts_over_512_tokens(spark, folder):
    found = by_id(queries.token_counts(spark, folder(["a" + " a" * 511, "a" + " a" * 512, "", None])), "n_bytes", "n_tokens", "over_limit")
    assert found == {0: (1023, 512, False), 1: (1025, 513, True), 2: (0, 0, False), 3: (0, 0, False)}


def test_exact_and_near_copy_groups(spark, folder):
    where = folder(["same text", "Same text", "same text", None, ""], [3, 5, 9, 1, 2])
    found = by_id(queries.exact_copy_groups(spark, where), "keep_id", "group_size", "kept", "text_sha256")
    assert found == {3: (9, 2, False, digest("same text")), 9: (9, 2, True, digest("same text")), 5: (5, 1, True, digest("Same text")),
                     1: (2, 2, False, digest("")), 2: (2, 2, True, digest(""))}
    groups = by_id(queries.near_copy_groups(spark, where), "component_id")
    assert groups == {3: 3, 5: 3, 9: 3, 1: 1, 2: 1}


def test_held_out_rows_are_never_learnt_from(spark, folder, monkeypatch):
    where, seen = folder(["gentle words", "blorg you"] * 20), {}
    spark.createDataFrame([(i, 0, i % 2) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    fit = queries.toxicity.fit

    def watched(docs, labels):
        seen["ids"] = {r.doc_id for r in labels.collect()}
        return fit(docs, labels)

    monkeypatch.setattr(queries.toxicity, "fit", watched)
    held = {i for i in range(40) if zlib.crc32(str(i).encode()) % 4 == 2}
    found = by_id(queries.toxic_documents(spark, where), "held_out", "score", "predicted")
    assert held and seen["ids"] == set(range(40)) - held
    assert {i for i, row in found.items() if row[0]} == held
    assert all(0 <= score <= 1 and predicted == int(score >= 0.3) for _, score, predicted in found.values())
