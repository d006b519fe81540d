import numpy as np

from fleetpulse.llm import language_id
from fleetpulse.llm.language_id import fit, predict, windows
from tests.llm.conftest import by_id

WORDS = {"en": "the and of thing with shall under water".split(), "de": "der und die nicht schön über wasser zeit".split(), "es": "el los que agua señor está más niño".split()}


def made_up(lang, n, seed):
    """Invented text: common words of a language in random order."""
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def test_windows_hold_every_byte_once():
    texts = [b"", b"a" * 256, b"b" * 257, b"c"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    parts, owner, sizes = windows(data, offsets)
    assert owner.tolist() == [1, 2, 2, 3] and sizes.tolist() == [256, 256, 1, 1]
    assert [bytes(p[:n]) for p, n in zip(parts, sizes)] == [b"a" * 256, b"b" * 256, b"b", b"c"]


def test_held_out_texts_get_their_language(spark, docs):
    rows = [(made_up(lang, 60, s), lang) for s in range(40) for lang in WORDS] + [(None, "en"), ("text", None), ("", "de")]
    network = fit(spark.createDataFrame(rows, "text string, lang string"))
    assert network.languages == ["de", "en", "es"]
    held_out = [(made_up(lang, 5 + 40 * (s % 60), 1000 + s), lang) for s in range(30) for lang in WORDS]
    found = by_id(predict(docs([t for t, _ in held_out]), network), "lang_pred")
    assert np.mean([found[i] == lang for i, (_, lang) in enumerate(held_out)]) > 0.95
    odd = by_id(predict(docs([None, "", " 12 !?\n", "é", "und " * 50_000]), network), "lang_pred", "score")
    assert [odd[i] for i in range(3)] == [("und", 0.0)] * 3
    assert odd[3][0] in network.languages and odd[4][0] in network.languages and all(0 <= s <= 1 for _, s in odd.values())


def test_without_labels_or_rows(docs, spark):
    assert fit(spark.createDataFrame([("x", None)], "text string, lang string")) is None
    assert by_id(predict(docs(["some text"]), None), "lang_pred") == {0: language_id.UNDETERMINED}
    assert predict(docs([]), None).collect() == []
