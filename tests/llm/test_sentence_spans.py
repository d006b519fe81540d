import random
import re
from functools import partial

from fleetpulse.llm import sentence_spans
from tests.llm.conftest import by_id

#: The examples here are short: their passages have eight words or more.
without_repeats = partial(sentence_spans.without_repeats, words=8)


def expected(texts, run=2, fewest=8):
    """{id: text left} by comparing all passages of `run` sentences or more."""
    split = {i: [s for s in re.findall(r"(?s).*?(?:\n|[.!?](?=\s|$)|$)", t or "") if s] for i, t in enumerate(texts)}
    for i, parts in split.items():  # parts without a word belong to the next sentence
        joined, held = [], ""
        for part in parts:
            held += part
            if re.search(r"\w", part):
                joined.append(held)
                held = ""
        split[i] = (joined, held)
    plain = lambda s: tuple(re.findall(r"[^\W_]+", s.lower()))
    seen, gone = {}, set()
    for i, (parts, _) in split.items():
        for k in range(len(parts) - run + 1):
            for end in range(k + run, len(parts) + 1):
                key = sum((plain(p) for p in parts[k:end]), ())
                if len(key) >= fewest and seen.setdefault(key, (i, k)) != (i, k):
                    gone |= {(i, d) for d in range(k, end)}
    return {i: "".join(p for k, p in enumerate(parts) if (i, k) not in gone) + rest for i, (parts, rest) in split.items()}


def test_equals_brute_force(docs):
    rng = random.Random(8)
    sentences = [" ".join(rng.choice("alpha beta gamma delta ñu 7".split()) for _ in range(rng.randrange(1, 9))) + rng.choice([". ", "! ", "?\n", "\n\n", "... "]) for _ in range(40)]
    texts = ["", "no end", "..."]
    for _ in range(60):
        start = rng.randrange(30)
        texts.append("".join(rng.choice(sentences) for _ in range(3)) + "".join(sentences[start:start + rng.randrange(8)]) + rng.choice(["", "tail"]))
    found = by_id(without_repeats(docs(texts)), "text")
    assert found == expected(texts)


def test_odd_rows(docs):
    passage = "One two three four five. Six seven eight nine ten."
    found = by_id(without_repeats(docs([None, "", passage, f"Before. {passage} After.", passage + " " + passage, "a. " * 60_000], [1, 2, 5, 6, 7, 8])))
    assert found[1].text is None and found[2].text == "" and found[5].text == passage
    assert found[6].text == "Before. After." and (found[6].n_sentences, found[6].n_removed) == (4, 2)
    assert found[7].text == "" and found[8].n_sentences == 60_000
    assert without_repeats(docs([])).collect() == []
    assert [r.text for r in without_repeats(docs([passage, passage], [None, None])).collect()] == [passage] * 2


def test_long_passage_of_one_word_sentences(docs):
    passage = " ".join(f"Word{i}!" for i in range(150))
    ends = "One two three four five six seven. Eight nine ten. Eleven. Twelve."
    found = by_id(without_repeats(docs([passage, f"Before. {passage} After.", ends, f"Before. {ends} After."])), "text")
    assert found == {0: passage, 1: "Before. After.", 2: ends, 3: "Before. After."}


def test_passage_of_one_long_sentence(docs):
    for n in (26, 50, 51, 60):
        passage = ", ".join(f"word{i}" for i in range(n)) + "."
        found = by_id(without_repeats(docs([f"One before. {passage} One after.", f"Two before. {passage} Two after.", f"Three before.\n{passage}"])), "text")
        assert found == {0: f"One before. {passage} One after.", 1: "Two before. Two after.", 2: "Three before."}


def test_long_sentence_that_goes_on_differently(docs):
    shared = " ".join(f"ñu{i}" for i in range(50))
    found = by_id(without_repeats(docs([f"{shared} one.", f"{shared}, then another end."])), "text")
    assert found == {0: f"{shared} one.", 1: ", then another end."}


def test_short_phrases_that_many_documents_share_stay(docs):
    short, passage = "Thank you for reading. See you next week.", " ".join(f"Sentence {i} of it." for i in range(5))
    found = by_id(sentence_spans.without_repeats(docs([f"{t} {short} {passage}" for t in ("One.", "Two.")])), "text")
    assert found == {0: f"One. {short} {passage}", 1: "Two."}  # together they are long enough
    found = by_id(sentence_spans.without_repeats(docs([f"{t} {short}" for t in ("One.", "Two.")])), "text")
    assert found == {0: f"One. {short}", 1: f"Two. {short}"}
