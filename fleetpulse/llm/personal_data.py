"""Finds personal data: strict patterns, and boosted trees that judge looser candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their
plain forms. Generators with high recall then propose overlapping spans for other forms, such as
spelt-out addresses or phone numbers without a country code. Gradient-boosted trees judge a
candidate by its format and the text around it, and a threshold for each kind, calibrated on
examples held out from training, selects what is added.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import row_runs

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A stretch of text that can hold numbers of the strict kinds; none reaches over its ends.
_NUMERIC = re.compile(r"[+0-9][ ().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms of each kind. Every repetition is bounded, so that matching stays linear.
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:[\[({] ?at ?[\])}]|@| at ) ?[\w-]{1,63}(?: ?(?:[\[({] ?dot ?[\])}]|\.| dot ) ?[\w-]{2,24}){1,3}", re.I),
    "ip": re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){2,7}(?::?[0-9a-f]{1,4}){1,6}(?![\w:])", re.I),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([./_ -]{1,3})[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?(?![0-9])"),
    "phone": re.compile(r"(?<![\w+])(?:00[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![\w])"),
}
_HINTS = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"), "card": ("card", "visa", "pay", "credit"), "phone": ("phone", "tel", "call", "mobile", "fax")}
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """(start, end, kind) of plainly written personal data, by start and kind.

    Matches of one kind don't overlap; a match that fails its check is dropped without another try.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for stretch in _NUMERIC.finditer(text):
        base, part = stretch.start(), stretch[0]
        if len(part) < 7:
            continue
        for m in _IP.finditer(part):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
                found.append((base + m.start(), base + m.end(), "ip"))
        for m in _CARD.finditer(part):
            if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append((base + m.start(), base + m.end(), "card"))
        for m in _PHONE.finditer(part):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((base + m.start(), base + m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[Span]:
    """Overlapping spans in looser forms of each kind."""
    found = []
    lower = text.lower()
    if "@" in text or "dot" in lower or (" at " in lower and "." in lower):
        found += [(m.start(), m.end(), "email") for m in LOOSE["email"].finditer(text) if "@" in m[0] or "dot" in m[0].lower()]
    if ":" in text:
        found += [(m.start(), m.end(), "ip") for m in LOOSE["ip"].finditer(text)]
    if re.search("[0-9][0-9]", text):
        found += [(m.start(), m.end(), kind) for kind in ("card", "phone") for m in LOOSE[kind].finditer(text)]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    start, end, kind = span
    held, before, after = text[start:end], text[max(0, start - 30):start].lower(), text[end:end + 15].lower()
    digits = _digits(held)
    groups = [len(g) for g in re.findall("[0-9]+", held)]
    return [KINDS.index(kind), len(held), len(digits), len(groups), max(groups, default=0), min(groups, default=0), groups[-1] if groups else 0, len({c for c in held if not c.isalnum()}), held.count(" "), float("(" in held),
            float(len(digits) >= 13 and luhn(digits)), float(any(h in before for h in _HINTS[kind])), float(bool(re.search(r"[0-9][ .:/-]{0,2}$", before))), float(bool(re.match(r"[ .:/-]{0,2}[0-9]", after))),
            float("dot" in held.lower() or "@" in held), float("(" in held or "[" in held or "{" in held), float("::" in held or held.count(":") == 7)]


def examples(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in invented sentences, half of them personal data."""
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuvz") for _ in range(rng.randrange(2, 9)))
    xs, ys = [], []
    while len(ys) < n:
        kind, real = rng.choice(KINDS), rng.random() < 0.5
        if kind == "email":
            at, dot = rng.choice([("(at)", "(dot)"), (" at ", " dot "), ("[at]", "[dot]"), (" @ ", "."), (" (at) ", " (dot) ")])
            span = f"{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'de'])}" if real else f"{word()} at {word()} {rng.choice(['dot', '. Dot', '.'])} {word()}"
        elif kind == "ip":
            span = ":".join(f"{rng.getrandbits(16):x}" for _ in range(8)) if real else ":".join(number(2) for _ in range(rng.choice([3, 4])))
        elif kind == "card":
            digits, sep = number(15), rng.choice([".", "/", "_", " - "])
            digits += next(d for d in "0123456789" if luhn(digits + d) == real)
            span = sep.join(digits[i:i + 4] for i in range(0, 16, 4))
        elif real:
            span = rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"{number(3)}.{number(3)}.{number(4)}", f"00{rng.randrange(1, 99)} {number(3)} {number(3)} {number(4)}"])
        else:
            span = rng.choice([f"{number(4)} {number(4)} {number(4)}", f"{number(2)} {number(4)} {number(4)}", f"{number(2)}/{number(3)} {number(3)}", f"{number(4)}-{number(4)}-{number(4)} {number(4)}", f"{number(3)} {number(3)} {number(3)}"])
        hint = rng.choice(_HINTS[kind]) + rng.choice([" ", ": "]) if rng.random() < (0.5 if real else 0.1) else ""
        text = f"{word()} {word()} {hint}{span} {word()} {word()}."
        for found in candidates(text):
            if found[2] == kind:
                xs.append(features(text, found))
                ys.append(real)
    return np.array(xs), np.array(ys, float)


@dataclass
class BoostedTrees:
    """Regression trees of fixed depth whose sum is the log-odds of a candidate, and a threshold for each kind."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    thresholds: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for splits, cuts, leaves in self.trees:
            node = np.zeros(len(x), int)
            while node.size and node[0] < len(splits):
                node = 2 * node + 1 + (x[np.arange(len(x)), splits[node]] > cuts[node])
            total += leaves[node - len(splits)]
        return 1 / (1 + np.exp(-total))


def train(n: int = 4000, rounds: int = 40, depth: int = 3, rate: float = 0.3, precision: float = 0.99, seed: int = 11) -> BoostedTrees:
    """Boosts trees on invented examples; each kind's threshold gives `precision` on others, held out."""
    x, y = examples(n, seed)
    model, total = BoostedTrees([], np.ones(len(KINDS))), np.zeros(len(y))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)))[:-1] for column in x.T]
    tests = [(f, c, x[:, f] > c) for f, values in enumerate(cuts) for c in values]
    sides = np.array([t[2] for t in tests], float)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        inner = 2**depth - 1
        splits, levels, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for k in range(inner):
            here = node == k
            g, h = slope * here, curve * here
            right_g, right_h = sides @ g, sides @ h
            gain = right_g**2 / (right_h + 1) + (g.sum() - right_g)**2 / (h.sum() - right_h + 1)
            splits[k], levels[k], right = tests[int(gain.argmax())]
            node[here] = 2 * k + 1 + right[here]
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        model.trees.append((splits, levels, leaves))
        total += leaves[leaf]
    x, y = examples(n, seed + 1)
    scores = model.probabilities(x)
    for k in range(len(KINDS)):
        order = np.argsort(-scores[x[:, 0] == k])
        right = np.cumsum(y[x[:, 0] == k][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        model.thresholds[k] = max(0.5, scores[x[:, 0] == k][order][good[-1]]) if len(good) else np.inf
    return model


def all_spans(text: str, strict: list[Span], model: BoostedTrees) -> list[Span]:
    """The strict spans and the candidates that the model selects; added ones overlap no other."""
    loose = candidates(text)
    if loose:
        x = np.array([features(text, s) for s in loose])
        scores = model.probabilities(x)
        taken = list(strict)
        for i in np.argsort(-scores, kind="stable"):
            start, end, _ = loose[i]
            if scores[i] >= model.thresholds[int(x[i, 0])] and all(end <= s or start >= e for s, e, _ in taken):
                taken.append(loose[i])
        strict = sorted(taken, key=lambda s: (s[0], KINDS.index(s[2])))
    return strict


def find(documents: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, strict and spans, as arrays of (start, end, kind) in letters, end exclusive.

    `spans` has the strict ones and those that the model adds. Null and empty texts have none. Repeated
    rows are searched again.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [{"start": s, "end": e, "kind": k} for s, e, k in spans]
        for run in row_runs(batches, "text"):
            texts = [t or "" for t in run.column("text").to_pylist()]
            strict = [strict_spans(t) for t in texts]
            every = [all_spans(t, s, held.value) for t, s in zip(texts, strict)]
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(map(as_rows, strict), kind), pa.array(map(as_rows, every), kind)], names=["id", "strict", "spans"])

    spans = "array<struct<start: long, end: long, kind: string>>"
    return rows.mapInArrow(found, f"id {rows.schema['id'].dataType.simpleString()}, strict {spans}, spans {spans}").withColumnRenamed("id", id_col)
