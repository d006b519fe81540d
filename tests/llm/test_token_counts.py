import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from fleetpulse.llm.token_counts import PRE_TOKENS, Splitter, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "   \n\n  x ", "it's they'LL 've''s", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext |>",
       "ñandú Größe 東京    x", "👩‍👩‍👧 é", "1234567890 12,5", "\t\ttab\r\nline", "!!!??? ...", "word " * 30_000, "x" * 5_000]


@pytest.mark.parametrize("common", [1, 20, 1_000_000])  # from all pre-tokens joined by a shuffle to none
def test_counts_equal_the_tokenizer(docs, common):
    whole = Tokenizer.from_file(FILE)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs(ODD), FILE, common=common).collect()}
    assert found == {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}


def test_counts_equal_the_tokenizer_on_the_tables(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    whole = Tokenizer.from_file(FILE)
    texts = {r.doc_id: r.text for r in table.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts(table, FILE).collect()} == {i: len(whole.encode(t, add_special_tokens=False)) for i, t in texts.items()}


def test_empty_table_and_other_tokenizers(docs):
    assert token_counts(docs([]), FILE).collect() == []
    with pytest.raises(Exception, match="byte-level"):
        token_counts(docs(["a"]), FILE.replace("byte_bpe_50k", "word_bpe_49k")).collect()


def test_repeated_rows_are_counted_each(docs):
    found = token_counts(docs(["one two", "one two", None], [7, 7, 7]), FILE, common=1).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == [(7, 0, 0), (7, 7, 2), (7, 7, 2)]


def test_latin_texts_are_split_like_any_others():
    with open(FILE, encoding="utf-8") as file:
        split = Splitter(file.read())
    expected = regex.compile(PRE_TOKENS).findall
    letters = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F))]
    rng = random.Random(3)
    texts = [f"{a}{c}{b}{c}{c}" for c in letters for a in ("a", "1", " ", ".") for b in ("z", "9", "  ", "'s")]
    texts += ["".join(rng.choices([*letters, *"  'sdmtrevl19."], k=40)) for _ in range(5000)]
    assert [split.find(t) for t in texts] == [expected(t) for t in texts]
