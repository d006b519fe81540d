import os
import random

import sentencepiece

from fleetpulse.llm.sentencepiece_codec import decode, encode
from tests.llm.conftest import by_id

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a  b", "  lead", "trail  ", "\n\n", "tab\tx", "日本語 テスト", "👩‍👩‍👧", "x" * 3000, "aaaa" * 9 + " bbb", "<s> </s> <0x0A>", "def f(x):\n    return x**2\n\n", " " * 40 + "x", "\0 a\0b", "word " * 30_000]


def test_ids_equal_the_library_and_decode_to_the_text(docs, spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("ethaoin sßñ.,1\n") for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").collect()]
    found = by_id(decode(encode(docs(texts), MODEL), MODEL))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert {i: r.token_ids for i, r in found.items()} == dict(enumerate(library.encode(texts)))
    assert {i: r.text for i, r in found.items()} == dict(enumerate(texts))
    assert by_id(encode(docs(texts), MODEL, decoded=True)) == found


def test_null_and_empty_table(docs):
    assert [(r.token_ids, r.text) for r in decode(encode(docs([None]), MODEL), MODEL).collect()] == [([], "")]
    assert encode(docs([]), MODEL).collect() == []
