"""Removes long byte strings that occur more than once in a corpus, with a suffix array of the collection.

Texts are cut into fragments so that equal strings of the searched length meet in one group: the
place of a string's least 32-byte hash decides, and neighbouring strings that share that place
form one fragment. Groups seen once hold no repeat and never leave their task, and equal
fragments are counted, not copied.

The different fragments of a group are sorted column by column. Every round inserts one more
symbol of every fragment, from last to first, into the Burrows-Wheeler transform of the
collection and updates the lengths of the prefixes that neighbouring suffixes share. A symbol is a
block of eight bytes, aligned to the place that the group shares, so there are few rounds, and each
is a linear pass over arrays whose size is bounded. Strings whose whole blocks occur elsewhere are
then compared to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.textbytes import HashFilter, SpanHashes, mixed, row_runs, text_bytes

LENGTH, ANCHOR, BLOCK = 200, 64, 8
#: Bytes of fragments sorted together.
COLLECTION = 1 << 19
#: Different fragments of one group that are sorted together; the strings of larger groups are compared by hash.
CROWD = 20_000


class Fragments:
    """The fragments of a column of texts: `keys` (groups), `starts`, `counts` (strings in each), `shifts` (where its first whole block begins), `hashes` and `owners`."""

    def __init__(self, texts: pa.Array, length: int = LENGTH):
        self.data, self.offsets = text_bytes(texts)
        self.length, anchor = length, min(ANCHOR, length)
        sums = self.sums = SpanHashes(self.data)
        n = max(0, len(self.data) - anchor + 1)
        at = np.arange(n)
        anchors = sums.of(at, at + anchor)
        least = anchors >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)  # of equal hashes, the leftmost
        reach, span = length - anchor + 1, 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
            span *= 2
        n = max(0, len(self.data) - length + 1)
        least = np.minimum(least[:n], least[reach - span:][:n])
        ends = np.repeat(self.offsets[1:], np.diff(self.offsets))[:n]
        begins = np.flatnonzero(at[:n] + length <= ends)
        places = (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(places, prepend=-1))
        self.starts, self.counts = begins[new], np.diff(np.append(new, len(begins)))
        self.keys = anchors[places[new]].view(np.int64)
        self.shifts = (places[new] - self.starts) % BLOCK
        self.hashes = (sums.of(self.starts, self.starts + self.counts + length - 1) ^ mixed(self.counts.astype(np.uint64))).view(np.int64)
        self.owners = np.searchsorted(self.offsets, self.starts, "right") - 1


def _least(values: np.ndarray, after: np.ndarray, to: np.ndarray, block: int = 32) -> np.ndarray:
    """min(values[after + 1 : to + 1]) for every pair, all ranges holding a value."""
    near = np.arange(block)
    out = np.minimum(values[np.minimum(after[:, None] + 1 + near, to[:, None])].min(axis=1), values[np.maximum(to[:, None] - near, after[:, None] + 1)].min(axis=1))
    first, last = (after + block) // block, to // block  # whole blocks between, if any
    wide = np.flatnonzero(last > first)
    if len(wide):
        level = values[:len(values) // block * block].reshape(-1, block).min(axis=1)
        first, last = first[wide], last[wide]
        depth = np.frexp(last - first)[1] - 1
        for d in range(int(depth.max()) + 1):
            here = np.flatnonzero(depth == d)
            out[wide[here]] = np.minimum(out[wide[here]], np.minimum(level[first[here]], level[last[here] - (1 << d)]))
            level = np.minimum(level[:-(1 << d)], level[1 << d:]) if len(level) > 1 << d else level
    return out


def shared_suffixes(rows: list[np.ndarray], length: int) -> np.ndarray:
    """[place, row]: whether the `length` symbols that begin at a place of a row occur elsewhere too."""
    count = len(rows)
    sizes = np.array([len(r) for r in rows])
    widest = int(sizes.max())
    # symbols from last to first, numbered from 1; 0 is the beginning
    used, numbers = np.unique(np.concatenate(rows), return_inverse=True)
    columns = np.zeros((widest + 1, count), np.uint16 if len(used) < 1 << 16 else np.uint32)
    owner = np.repeat(np.arange(count), sizes)
    columns[np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(len(owner)), owner] = numbers + 1
    transform, shared = columns[0].copy(), np.zeros(count, np.uint16)
    at, active = np.arange(count), np.arange(count)
    for size in range(1, widest + 1):
        held = sizes[active] >= size
        at, active = at[held], active[held]
        order = np.argsort(transform, kind="stable")  # where each longer suffix continues
        ended = int(np.searchsorted(transform[order[:count + 1]], 0, "right"))
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        at_rank = rank[at]
        touched = np.unique(np.concatenate([at_rank, at_rank + 1]))
        touched = touched[(touched > ended) & (touched < len(order))]
        touched = touched[transform[order[touched]] == transform[order[touched - 1]]]
        common = np.minimum(_least(shared, order[touched - 1], order[touched]), length - 1) + 1
        moved = at_rank.astype(np.int64) - ended + count
        old = np.ones(len(order) + len(at), bool)
        old[moved] = False
        merged, lengths = np.empty(len(old), transform.dtype), np.zeros(len(old), shared.dtype)
        merged[old], merged[moved] = transform, columns[size][active]
        lengths[old] = shared
        follows = np.minimum(moved + 1, len(old) - 1)
        lengths[follows] = 0
        lengths[moved] = 0
        lengths[touched - ended + count] = common
        transform, shared, at = merged, lengths, moved
    order = np.argsort(transform, kind="stable")
    ended = int(np.count_nonzero(transform == 0))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - ended + count
    repeated = shared >= length
    repeated[:-1] |= repeated[1:]
    found = np.zeros((widest + 1, count), bool)
    at, active = np.arange(count), np.arange(count)
    for size in range(1, widest + 1):
        held = sizes[active] >= size
        at, active = rank[at[held]], active[held]
        found[size, active] = repeated[at]
    places = sizes - np.arange(widest + 1)[:, None]
    out = np.zeros((widest + 1, count), bool)
    size, row = np.nonzero(found & (places >= 0))
    out[places[size, row], row] = True
    return out


def repeated_starts(fragments: list[bytes], shifts: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each fragment, where strings of `length` bytes start that also start in another one."""
    block = BLOCK if length >= 8 * BLOCK else 1
    shifts = shifts % block
    rows = [np.frombuffer(f, np.uint8, (len(f) - s) // block * block, s).view(f"u{block}") for f, s in zip(fragments, shifts.tolist())]
    shared = shared_suffixes(rows, (length - block + 1) // block)
    sizes = np.array([len(f) for f in fragments])
    counts = np.maximum(sizes - length + 1, 0)
    owners = np.repeat(np.arange(len(fragments)), counts)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    likely = np.flatnonzero(shared[-((shifts[owners] - places) // block), owners])
    owners, places = owners[likely], places[likely]
    begins = (np.cumsum(sizes) - sizes)[owners] + places
    _, which, times = np.unique(SpanHashes(np.frombuffer(b"".join(fragments), np.uint8)).of(begins, begins + length), return_inverse=True, return_counts=True)
    again = times[which] > 1
    return np.split(places[again], np.searchsorted(owners[again], np.arange(1, len(fragments))))


def _found(rows: DataFrame, length: int, wanted=None) -> DataFrame:
    """(key, fragment) of every fragment; with a broadcast filter of keys, (key, fragment, id, at, strings) of those wanted."""
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text", 1 << 20):
            found = Fragments(run.column("text"), length)
            held = slice(None) if wanted is None else np.flatnonzero(wanted.value(found.keys))
            columns = {"key": pa.array(found.keys[held]), "fragment": pa.array(found.hashes[held])}
            if wanted is not None:
                at = (found.starts - found.offsets[found.owners])[held]
                columns |= {"id": run.column("id").take(pa.array(found.owners[held])), "at": pa.array(at), "strings": pa.array(found.counts[held])}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(cut, "key long, fragment long" + ("" if wanted is None else f", id {kind}, at long, strings long"))


def _contents(rows: DataFrame, length: int, wanted) -> DataFrame:
    """(key, fragment, shift, bytes) of the different fragments whose key passes a broadcast filter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text", 1 << 20):
            found = Fragments(run.column("text"), length)
            held = np.flatnonzero(wanted.value(found.keys))
            held = held[np.unique(np.stack([found.keys[held].view(np.int64), found.hashes[held].view(np.int64)], axis=1), axis=0, return_index=True)[1]]
            data, ends = found.data.tobytes(), found.starts + found.counts + length - 1
            parts = [data[s:e] for s, e in zip(found.starts[held].tolist(), ends[held].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found.keys[held]), pa.array(found.hashes[held]), pa.array(found.shifts[held]), pa.array(parts, pa.binary())], names=["key", "fragment", "shift", "bytes"])

    return rows.mapInArrow(cut, "key long, fragment long, shift long, bytes binary").dropDuplicates(["key", "fragment"])


def _sorted_groups(fragments: DataFrame, length: int) -> DataFrame:
    """(key, fragment, starts) from (key, fragment, shift, bytes), whose partitions hold whole groups in order."""
    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "fragment", "shift", "bytes"))):
                if size > COLLECTION and row[0] != last:
                    yield compared(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]), row[0]
        if held:
            yield compared(held)

    def compared(held: list[tuple]) -> pa.RecordBatch:
        keys, names, shifts, parts = zip(*held)
        starts = pa.array([s.tolist() for s in repeated_starts(list(parts), np.array(shifts), length)], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names), starts], names=["key", "fragment", "starts"])

    return fragments.mapInArrow(collected, "key long, fragment long, starts array<long>")


def repeated_spans(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): where strings of `length` bytes begin in a document that also begin elsewhere, as (first, last) places."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(f"octet_length(text) >= {length}")
    several = stored(_found(rows, length).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    found = stored(_found(rows, length, documents.sparkSession.sparkContext.broadcast(HashFilter(several))))
    times = found.groupBy("key", "fragment").agg(F.count("*").alias("n"))
    times = stored(times)
    groups = stored(times.groupBy("key").agg(F.count("*").alias("different")))
    copies = times.where("n > 1").select("key", "fragment", F.lit(True).alias("copied"))
    several = documents.sparkSession.sparkContext.broadcast(HashFilter(groups.where("different > 1").select("key")))
    content = stored(_contents(rows, length, several).join(groups.where("different > 1"), "key"))
    grouped = content.where(f"different <= {crowd}").select("key", "fragment", "shift", "bytes")
    starts = _sorted_groups(grouped.repartition("key").sortWithinPartitions("key"), length)
    # strings of crowded groups meet by their own hash, so that no task gets them all
    strings = content.where(f"different > {crowd}").select("key", "fragment", F.posexplode(F.expr(
        f"transform(sequence(1, octet_length(bytes) - {length - 1}), i -> xxhash64(substring(bytes, i, {length})))")).alias("start", "string"))
    again = strings.groupBy("key", "string").agg(F.count("*").alias("n")).where("n > 1").select("key", "string")
    starts = starts.unionByName(strings.join(again, ["key", "string"]).groupBy("key", "fragment").agg(F.collect_list(F.col("start").cast("long")).alias("starts")))
    marks = starts.where("size(starts) > 0").join(copies, ["key", "fragment"], "full")
    hits = found.select("key", "fragment", "id", "at", "strings").join(marks, ["key", "fragment"])
    whole = F.array(F.struct(F.col("at").alias("first"), (F.col("at") + F.col("strings") - 1).alias("last")))
    single = F.transform("starts", lambda s: F.struct((F.col("at") + s).alias("first"), (F.col("at") + s).alias("last")))
    return hits.select("id", F.when(F.col("copied"), whole).otherwise(single).alias("spans")).groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and the bytes that are left.

    Removes every byte covered by a string of `length` bytes that also starts anywhere else, in the
    same document or another. Strings are judged on the input, and may overlap. Null texts count as
    empty. The bytes left need not be valid UTF-8, as a cut can fall inside a letter. Ids must be
    unique; rows without one are left whole, though their strings count as elsewhere.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = rows.join(repeated_spans(documents, length, crowd, id_col, text_col), "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            out = []
            for text, spans in zip(run.column("text").to_pylist(), run.column("spans")):
                data = np.frombuffer((text or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(depth, spans.values.field("first").to_numpy(), 1)
                    np.add.at(depth, spans.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([run.column("id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
