"""Mines phrases whose words occur together more often than their parts would suggest.

Every run of words has a fingerprint in constant time, from prefix polynomials over the words of a
batch of texts. Tasks send fingerprints with counts, so no phrase is written out to be counted. A
phrase can only be frequent if its words are, and a longer one only if its pairs of words are: each
pass over the texts counts only runs that the pass before left possible, by a bitmap. The last pass
cuts the text of the frequent ones at a place where they occur, once for each batch, and holds all
other occurrences against it. What is ranked was thus counted as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.textbytes import _LOWER, HashFilter, SpanHashes, mixed, row_runs, text_bytes

#: The most words in a phrase, how often one has to occur, and how many are listed for each language.
LONGEST, FEWEST, LISTED = 4, 30, 2000
#: A phrase goes if a longer one holds it in so many percent of its occurrences.
WITHIN = 80
_KIND = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces of text that no phrase reaches over
_KIND[[9, 32]], _KIND[[10, 11, 12, 13, *b".,;:!?"]] = 1, 2


class Phrases:
    """The words of a column of texts, and fingerprints of runs of them.

    Words end at white space and punctuation; A-Z are lower-cased. `keys` has a number for each row,
    its language: fingerprints of different languages differ.
    """

    def __init__(self, texts: pa.Array, keys: np.ndarray):
        data, offsets = text_bytes(texts)
        self.data = _LOWER[data]
        kind = _KIND[self.data]
        inside = np.concatenate([[False], kind == 0, [False]])
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[1:-1]
        split = edges[inside[edges] & inside[edges + 1]]
        begins[split] = stops[split] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.owners = np.searchsorted(offsets, self.starts, "right") - 1
        self.pieces = np.searchsorted(np.flatnonzero(kind == 2), self.starts) + self.owners
        self.keys = mixed(keys.view(np.uint64))[self.owners]
        self.sums = SpanHashes(SpanHashes(self.data).of(self.starts, self.ends))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first words, fingerprints) of all runs of n words within a piece."""
        count = max(0, len(self.starts) - n + 1)
        first = np.flatnonzero(self.pieces[:count] == self.pieces[n - 1:n - 1 + count])
        return first, mixed(self.sums.of(first, first + n) + self.keys[first] + np.uint64(n))

    def possible(self, shorter: int, known, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs of n words in which `known` has every run of `shorter` words."""
        places, marks = self.runs(shorter)
        held = np.zeros(len(self.starts) + 1, np.int64)
        held[places[known(marks)] + 1] = 1
        held = np.cumsum(held)
        first, marks = self.runs(n)
        whole = held[first + n - shorter + 1] - held[first] == n - shorter + 1
        return first[whole], marks[whole]

    def texts(self, first: np.ndarray, n: int) -> list[str]:
        """Runs of n words as text, with one space between words."""
        data = self.data
        return [b" ".join([data[a:b].tobytes() for a, b in zip(self.starts[i:i + n].tolist(), self.ends[i:i + n].tolist())]).decode() for i in first.tolist()]


def _rows(documents: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    return documents.select(lang.alias("lang"), F.xxhash64(lang).alias("key"), F.col(text_col).alias("text"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for run in row_runs(batches, "text", 4 << 20):
        yield run, Phrases(run.column("text"), run.column("key").to_numpy())


def _frequent(rows: DataFrame, lengths: list[int], fewest: int, shorter: int = 0, known=None) -> DataFrame:
    """The fingerprints of runs of some lengths that occur often enough; `known` is a broadcast filter of those of `shorter` words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _read(batches):
            for n in lengths:
                _, marks = words.runs(n) if known is None else words.possible(shorter, known.value, n)
                marks, counts = np.unique(marks, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(counts)], names=["mark", "n"])

    return stored(rows.mapInArrow(counted, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest).select("mark"))


def tally(marks: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, counts): one occurrence of each fingerprint and how many others have the same text.

    `checks` has hashes of the occurrences' text. One whose text differs from the first with its
    fingerprint is a collision, and stands alone.
    """
    _, at, which, counts = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
    others = np.flatnonzero(checks != checks[at][which])
    np.subtract.at(counts, which[others], 1)
    return np.append(at, others), np.append(counts, np.ones(len(others), np.int64))


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, fewest: int = FEWEST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, words, n): every run of up to `longest` words within a piece of text that occurs at least `fewest` times.

    The empty phrase, of no words, has the number of all words of the language.
    """
    rows, context = _rows(documents, text_col, lang_col), documents.sparkSession.sparkContext
    known = _frequent(rows, [1], fewest)
    single = context.broadcast(HashFilter(known))
    pairs = _frequent(rows, [2], fewest, 1, single)
    known = known.unionByName(pairs)
    if longest > 2:
        known = known.unionByName(_frequent(rows, list(range(3, longest + 1)), fewest, 2, context.broadcast(HashFilter(pairs))))
    wanted = context.broadcast(HashFilter(known))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, words in _read(batches):
            check = SpanHashes(SpanHashes(words.data, 1).of(words.starts, words.ends))
            found, langs = [], run.column("lang")
            totals = np.bincount(words.owners, minlength=run.num_rows)
            found.append((np.arange(run.num_rows)[totals > 0], [""] * int((totals > 0).sum()), 0, totals[totals > 0]))
            for n in range(1, longest + 1):
                first, marks = words.runs(n)
                held = wanted.value(marks)
                first, marks = first[held], marks[held]
                places, counts = tally(marks, check.of(first, first + n))
                found.append((words.owners[first[places]], words.texts(first[places], n), n, counts))
            for owners, phrases, n, counts in found:
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(owners)), pa.array(phrases, pa.string()), pa.array(np.full(len(phrases), n, np.int32)), pa.array(counts, pa.int64())], names=["lang", "phrase", "words", "n"])

    counted = rows.mapInArrow(written, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= fewest) | (F.col("words") == 0))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, longest: int = LONGEST, fewest: int = FEWEST, listed: int = LISTED, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of two words or more that hold together best.

    a, l and r count the phrase and its two parts at the cut where it holds together least, n all words
    of the language; score is 2,000,000 a / (l + r), rounded down. A phrase that mostly occurs inside a
    longer one isn't listed. Ranks go by score, then a, then the phrase. Texts without a language are
    one of their own, `und`; null and empty texts have no words, and repeated rows count again.
    """
    found = stored(frequent_phrases(documents, longest, fewest, text_col, lang_col))
    words = F.split("phrase", " ")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w"))
    cuts = phrases.select("lang", "phrase", "a", "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("w"), 1, F.col("k")).alias("left"), _part(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    counts = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    both = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    least = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # every run of two words or more inside a longer phrase, with the greatest count of one that holds it
    inner = phrases.where("words > 2").select("lang", "a", "w", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size")).select(
        "lang", "a", "w", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
    holders = inner.groupBy("lang", _part(F.col("w"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = least.join(holders, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * WITHIN))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    total = found.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
