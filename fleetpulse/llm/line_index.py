"""Removes lines that repeat across documents, with an index that documents can join and leave.

The index keeps exact tables of which documents hold which line and of how many do. Cuckoo filters,
one for each shard of the line keys, hold the lines that enough documents share. They take
insertions and deletions, so a change of the index touches only the lines that became common or
ceased to be. Lines that no filter knows stay without a lookup, which are nearly all; the exact
tables judge the rest. Taking documents out of the index again undoes what adding them did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import _LOWER, SpanHashes, row_runs, text_bytes
from fleetpulse.plans.warehouse import path_exists

#: The fewest letters of a line that counts, and the fewest documents that make it common.
LETTERS, DOCUMENTS = 20, 3
#: Shards of the keys, each with a filter of its own, and the greatest size of all filters that is broadcast.
SHARDS, BROADCAST_BYTES = 64, 64 << 20
SLOTS, KICKS = 4, 200


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit marks, which a few other keys share; keys can be taken out again."""

    def __init__(self, table: np.ndarray):
        """`table` has a row of slots for each bucket, a power of two of them; 0 is free."""
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with these keys and room for as many more."""
        buckets = 1 << max(2, (2 * len(keys) // SLOTS).bit_length())
        while True:
            found = cls(np.zeros((buckets, SLOTS), np.uint16))
            if found.add(keys):
                return found
            buckets *= 2

    @staticmethod
    def places(keys: np.ndarray, buckets: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark and both buckets of keys in filters of so many buckets."""
        keys = keys.view(np.uint64)
        marks = (keys >> np.uint64(48)) | np.uint64(1)
        mask = np.uint64(buckets - 1) if isinstance(buckets, int) else (buckets - 1).astype(np.uint64)
        first = keys & mask
        return marks.astype(np.uint16), first.astype(np.int64), ((first ^ (marks * np.uint64(0x5BD1E995))) & mask).astype(np.int64)

    def add(self, keys: np.ndarray) -> bool:
        """Whether there was room for all; without it, some key may have lost its place."""
        return all(self._put(*place) for place in zip(*(x.tolist() for x in self.places(keys, len(self.table)))))

    def _put(self, mark: int, at: int, other: int) -> bool:
        for bucket in (at, other):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        for turn in range(KICKS):  # moves a mark to its other bucket to make room
            mark, self.table[at, turn % SLOTS] = int(self.table[at, turn % SLOTS]), mark
            at = (at ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Takes out keys that were added."""
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys, len(self.table)))):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


class ShardedFilters:
    """The filters of all shards side by side, to test many keys at once."""

    def __init__(self, shards: int, filters: dict[int, bytes]):
        tables = [np.frombuffer(filters.get(s, bytes(2 * SLOTS)), np.uint16).reshape(-1, SLOTS) for s in range(shards)]
        self.sizes = np.array([len(t) for t in tables])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.concatenate(tables)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        shard = (keys.view(np.uint64) >> np.uint64(32)) % np.uint64(len(self.sizes))
        marks, *buckets = CuckooFilter.places(keys, self.sizes[shard])
        return np.any([(self.table[self.starts[shard] + b] == marks[:, None]).any(axis=1) for b in buckets], axis=0)


class Lines:
    """All lines of a column of texts with two 64-bit hashes of their keys.

    A key is the line without ASCII white space at its ends, with A-Z lower-cased. `owners` has the
    row of each line, `place` its number in the text and `letters` the length of its key.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        breaks = np.flatnonzero(data == 10)
        counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        last = np.zeros(counts.sum(), bool)
        last[np.cumsum(counts) - 1] = True
        ends = np.empty(len(last), np.int64)
        ends[last], ends[~last] = offsets[1:], breaks
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(last)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.where(self.place == 0, offsets[self.owners], np.roll(ends, 1) + 1)
        solid = np.append(np.flatnonzero((data != 32) & ((data < 9) | (data > 13))), len(data))
        first, after = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        held = after > first
        starts, ends = np.where(held, solid[first], 0), np.where(held, solid[after - 1] + 1, 0)
        letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        self.letters = letters[ends] - letters[starts]
        self.keys, self.checks = (SpanHashes(data, seed).of(starts, ends).view(np.int64) for seed in (0, 1))


def lines(documents: DataFrame, letters: int, wanted=None) -> DataFrame:
    """(key, check, id, place) of every line with so many letters in documents with an id; `wanted` is a broadcast filter of keys."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            all_lines = Lines(run.column("text"))
            chosen = np.flatnonzero(all_lines.letters >= letters)
            if wanted is not None:
                chosen = chosen[wanted.value(all_lines.keys[chosen])]
            yield pa.RecordBatch.from_arrays([pa.array(all_lines.keys[chosen]), pa.array(all_lines.checks[chosen]), run.column("id").take(pa.array(all_lines.owners[chosen])), pa.array(all_lines.place[chosen])],
                                             names=["key", "check", "id", "place"])

    return documents.where("id is not null").mapInArrow(found, f"key long, check long, id {documents.schema['id'].dataType.simpleString()}, place long")


class LineIndex:
    """The lines of a corpus, in a folder that all executors share.

    Every step writes new tables, and its number is noted when all are there. A step that was
    stopped is thus as if it had never begun, and its half-written tables are written over. Step by
    step, the folder grows by the lines of the documents that joined or left.
    """

    def __init__(self, spark: SparkSession, folder: str, documents: int = DOCUMENTS, letters: int = LETTERS, shards: int = SHARDS):
        """Opens the index in a folder, or begins an empty one. The limits must stay the same for one folder."""
        self.spark, self.folder, self.documents, self.letters, self.shards = spark, folder.rstrip("/"), documents, letters, shards
        steps = f"{self.folder}/steps"
        self.step = spark.read.schema("step long").parquet(steps).agg(F.max("step")).first()[0] if path_exists(spark, steps) else 0

    def _path(self, table: str, step: int) -> str:
        return f"{self.folder}/{table}/{step:06d}"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table, self.step))

    def references(self) -> DataFrame:
        """(key, check, id) of all lines of the documents in the index: the changes of all steps, summed."""
        changes = self.spark.read.parquet(*[self._path("references", s + 1) for s in range(self.step)])
        return changes.groupBy("key", "check", "id").agg(F.sum("change").alias("change")).where("change > 0").drop("change")

    def add(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Takes in documents whose ids the index doesn't hold yet. Rows without an id are left out."""
        self._change(documents, 1, id_col, text_col)

    def remove(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Takes out documents with the texts that they had when they were added."""
        self._change(documents, -1, id_col, text_col)

    def _change(self, documents: DataFrame, sign: int, id_col: str, text_col: str) -> None:
        step, key = self.step + 1, ["key", "check"]
        rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        held = lines(rows, self.letters).drop("place").distinct().withColumn("change", F.lit(sign))
        held.write.mode("overwrite").parquet(self._path("references", step))
        new = self.spark.read.parquet(self._path("references", step)).select(*key, F.lit(0).cast("long").alias("before"), F.col("change").cast("long"))
        if self.step:
            new = new.unionByName(self._read("counts").select(*key, F.col("n").alias("before"), F.lit(0).cast("long").alias("change")))
        counted = new.groupBy(*key).agg(F.sum("before").alias("before"), (F.sum("before") + F.sum("change")).alias("n"))
        counted.write.mode("overwrite").parquet(self._path("counts", step))
        counts = self.spark.read.parquet(self._path("counts", step))
        self._filtered(counts).write.mode("overwrite").parquet(self._path("filters", step))
        self.spark.createDataFrame([(step,)], "step long").coalesce(1).write.mode("append").parquet(f"{self.folder}/steps")
        self.step = step

    def _filtered(self, counts: DataFrame) -> DataFrame:
        """(shard, filter) after the changes in counts: common lines go in, lines that no longer are go out."""
        common, was = F.col("n") >= self.documents, F.col("before") >= self.documents
        shard = F.pmod(F.shiftrightunsigned("key", 32), F.lit(self.shards)).cast("int").alias("shard")
        keys = counts.where(common | was).select(shard, "key", common.alias("common"), was.alias("was"))
        old = self._read("filters") if self.step else self.spark.createDataFrame([], "shard int, filter binary")

        def changed(left: pa.Table, right: pa.Table) -> pa.Table:
            key, common, was = (right.column(c).to_numpy() for c in ("key", "common", "was")) if right.num_rows else (np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, bool))
            held = CuckooFilter(np.frombuffer(left.column("filter")[0].as_py(), np.uint16).reshape(-1, SLOTS).copy()) if left.num_rows else None
            if held:
                held.remove(key[was & ~common])
            if held is None or not held.add(key[common & ~was]):
                held = CuckooFilter.of(key[common])  # too full: made anew from the exact counts
            number = (left if left.num_rows else right).column("shard")[0].as_py()
            return pa.table({"shard": pa.array([number], pa.int32()), "filter": [held.table.tobytes()]})

        return old.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(changed, "shard int, filter binary")

    def _wanted(self):
        """A broadcast test for common lines; None if the filters are too large to send everywhere."""
        filters = self._read("filters")
        if (filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) > BROADCAST_BYTES:
            return None
        return self.spark.sparkContext.broadcast(ShardedFilters(self.shards, {r.shard: bytes(r.filter) for r in filters.collect()}))

    def without_repeats(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per document: id, n_lines, n_dropped and the text that is left.

        A line that enough documents of the index share stays only in the one with the largest id,
        every time it stands there. Short lines always stay, as do rows without an id. Lines are what
        stands between \\n; a null or empty text is one empty line, and null texts come back empty.
        """
        rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        if self.step:
            key = ["key", "check"]
            keepers = self.references().groupBy(*key).agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") >= self.documents)
            dropped = lines(rows, self.letters, self._wanted()).join(keepers, key).where("id <> keeper")
            marked = rows.join(dropped.groupBy("id").agg(F.collect_set("place").alias("dropped")), "id", "left")
        else:
            marked = rows.withColumn("dropped", F.lit(None).cast("array<long>"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in row_runs(batches, "text"):
                out = []
                for text, gone in zip(run.column("text").to_pylist(), run.column("dropped").to_pylist()):
                    text, gone = text or "", set(gone or ())
                    n = text.count("\n") + 1
                    out.append((n, len(gone), "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text))
                counts, dropped, texts = zip(*out)
                yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())], names=["id", "n_lines", "n_dropped", "text"])

        return marked.select("id", "text", "dropped").mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, n_lines long, n_dropped long, text string").withColumnRenamed("id", id_col)
