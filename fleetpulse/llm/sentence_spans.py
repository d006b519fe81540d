"""Removes passages that repeat across documents, by hashing runs of consecutive sentences.

Runs of a few sentences are hashed; where sentences are short, a run takes in more of them until it
has enough words. Long sentences are cut into parts, which count as sentences, so that a passage
of one long sentence is a run too. A run whose hash occurs before, in a document with a smaller id or earlier in the
same one, is a repeat, and its sentences go. Only one row for each run, without text, takes part in
the global grouping; after it, a bitmap of fixed size keeps runs that occur once from being shuffled
again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.textbytes import HashFilter, SpanHashes, Words, row_runs

#: The fewest sentences and the fewest words in a run.
SENTENCES, WORDS = 2, 20
#: The most words in a sentence before it is cut; counted from its start, so that copies are cut alike.
PART = 25


class Sentences:
    """The sentences of a column of texts.

    A sentence ends at a line break, or at . ! or ? before white space, and holds at least a word.
    After every 25 words of a longer one another begins.
    `first_word` has the first word of each and, last, the number of words; `owners` the row of each.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        data = words.data
        space = np.append((data == 32) | (data >= 9) & (data <= 13), True)
        ends = np.append((data == 10) | ((data == 46) | (data == 33) | (data == 63)) & space[1:], False)
        self.marks = np.flatnonzero(ends)
        passed = np.searchsorted(self.marks, words.starts)
        new = np.ones(len(words.starts), bool)
        new[1:] = (passed[1:] > passed[:-1]) | (words.owners[1:] != words.owners[:-1])
        begins = np.flatnonzero(new)
        new[(np.arange(len(new)) - np.repeat(begins, np.diff(begins, append=len(new)))) % PART == 0] = True
        self.first_word = np.append(np.flatnonzero(new), len(new))
        self.cut_short = ~np.isin(self.first_word[1:], np.append(begins, len(new)))
        self.owners = words.owners[self.first_word[:-1]]

    def place(self) -> np.ndarray:
        """The number of each sentence in its text."""
        return np.arange(len(self.owners)) - np.searchsorted(self.owners, self.owners)

    def runs(self, fewest: int, fewest_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first sentence, sentence after the last, hash) of the shortest runs in one text with enough sentences and words.

        One begins and one ends at each sentence, if the text has room for it. Together they cover
        every longer passage up to both of its ends.
        """
        n, begin = len(self.owners), self.first_word
        each = np.arange(n)
        stop = np.maximum(each + fewest, np.searchsorted(begin, begin[:-1] + fewest_words))
        start = np.minimum(each + 1 - fewest, np.searchsorted(begin, begin[1:] - fewest_words, "right") - 1)
        forward = stop <= np.searchsorted(self.owners, self.owners, "right")
        backward = start >= np.searchsorted(self.owners, self.owners)
        backward[backward] = stop[start[backward]] != each[backward] + 1  # else it is there already
        first, after = np.append(each[forward], start[backward]), np.append(stop[forward], each[backward] + 1)
        return first, after, SpanHashes(self.words.hashes).of(begin[first], begin[after])

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each sentence begins and ends in the bytes, white space before it included."""
        last = self.words.ends[self.first_word[1:] - 1]
        stop = np.append(self.marks, len(self.words.data))[np.searchsorted(self.marks, last)] + 1
        stop = np.where(self.cut_short, last, np.minimum(stop, self.words.offsets[self.owners + 1]))
        start = np.append(0, stop[:-1]) if len(stop) else stop
        return np.maximum(start, self.words.offsets[self.owners]), stop


def _hashed(rows: DataFrame, sentences: int, words: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(hash, id, place, length) of every run, or of those whose hash is wanted. `wanted` is a broadcast filter."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            found = Sentences(run.column("text"))
            first, after, hashes = found.runs(sentences, words)
            if wanted is not None:
                held = wanted.value(hashes)
                first, after, hashes = first[held], after[held], hashes[held]
            ids = run.column("id").take(pa.array(found.owners[first]))
            places, lengths = found.place()[first].astype(np.int32), (after - first).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(places), pa.array(lengths)], names=["hash", "id", "place", "length"])

    return rows.mapInArrow(hashed, f"hash long, id {rows.schema['id'].dataType.simpleString()}, place int, length int")


def repeated_runs(documents: DataFrame, sentences: int = SENTENCES, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs): the first sentence and the length of every run in a document that occurs earlier."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    groups = _hashed(rows, sentences, words).groupBy("hash").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
    several = stored(groups.where("n > 1").select("hash", "first"))
    wanted = documents.sparkSession.sparkContext.broadcast(HashFilter(several.select("hash")))
    later = _hashed(rows, sentences, words, wanted).join(several, "hash").where(F.struct("id", "place") != F.col("first"))
    return later.groupBy("id").agg(F.collect_set(F.struct("place", "length")).alias("runs"))


def without_repeats(documents: DataFrame, sentences: int = SENTENCES, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_sentences, n_removed and the text that is left.

    Removes every sentence in a passage of at least `sentences` consecutive ones, with at least
    `words` words together, that occurs earlier; the first occurrence stays. Of a passage that
    repeats within itself, one turn stays. Case and punctuation don't count. Every 25 words of a
    longer sentence count as a sentence, in the numbers too.
    Null texts stay null. Rows without an id are left as they are; rows that repeat an id with the
    same text are treated alike.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = rows.join(repeated_runs(documents, sentences, words, id_col, text_col), "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            found = Sentences(run.column("text"))
            bounds = np.searchsorted(found.owners, np.arange(run.num_rows + 1))
            runs = run.column("runs")
            repeats = runs.flatten()
            first = repeats.field("place").to_numpy() + np.repeat(bounds[:-1], pc.fill_null(pc.list_value_length(runs), 0).to_numpy())
            depth = np.zeros(len(found.owners) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + repeats.field("length").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            texts = run.column("text").to_pylist()
            starts, stops = found.cuts()
            for row in np.unique(found.owners[gone]).tolist():
                data, base, at, left = texts[row].encode(), found.words.offsets[row], 0, []
                for i in np.flatnonzero(gone[bounds[row]:bounds[row + 1]]) + bounds[row]:
                    left.append(data[at:starts[i] - base])
                    at = stops[i] - base
                texts[row] = b"".join([*left, data[at:]]).decode()
            removed = np.bincount(found.owners[gone], minlength=run.num_rows)
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(texts, pa.string())], names=["id", "n_sentences", "n_removed", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"id {kind}, n_sentences long, n_removed long, text string").withColumnRenamed("id", id_col)
