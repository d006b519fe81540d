"""Finds benchmark items inside documents.

Windows as long as an item slide over each document; a document shorter than the item is one window
as a whole. Windows and items have SimHash fingerprints
of 64 bits over their shingles of five words. Fingerprints are cut into blocks: if two differ in
at most r bits, one of m blocks differs in at most r // m, so looking up the blocks of a window
among all blocks that close to an item's finds every item within the radius. The similarity of
their weighted shingles then decides.

A window that is similar enough shares most of its shingles with the item. Windows that hold too
few shingles of any item are therefore skipped before they get a fingerprint; a bitmap of fixed
size holds the items' shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.simhash import _balls
from fleetpulse.llm.storage import stored
from fleetpulse.llm.textbytes import HashFilter, Words, mixed, row_runs

SHINGLE = 5
#: Blocks of a fingerprint, and the greatest number of bits in which a window may differ from an item.
BLOCKS, RADIUS = 4, 19


def weighted(shingles: np.ndarray) -> np.ndarray:
    """Rows of shingle hashes, sorted, with repeats made distinct by their number.

    As sets, two such rows share as many members as the multisets of shingles share.
    """
    ordered = np.sort(shingles, axis=1)
    places = np.broadcast_to(np.arange(ordered.shape[1]), ordered.shape)
    new = np.ones(ordered.shape, bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    repeat = places - np.maximum.accumulate(np.where(new, places, 0), axis=1)
    return mixed(ordered + repeat.astype(np.uint64))


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """The SimHash of each row of hashes: a bit is set if it is set in over half of them."""
    out = np.empty(len(shingles), np.int64)
    for i in range(0, len(shingles), 256):
        part = shingles[i:i + 256]
        bits = np.unpackbits(np.ascontiguousarray(part).view(np.uint8).reshape(*part.shape, 8), axis=2, bitorder="little")
        out[i:i + 256] = np.packbits(bits.sum(axis=1, dtype=np.int32) * 2 > part.shape[1], axis=1, bitorder="little").view(np.int64)[:, 0]
    return out


_WINDOW = "words int, fingerprint long, shingles array<long>"


def _windows(words: Words, ids: pa.Array, starts: np.ndarray, length: int, sought: int | None = None) -> pa.RecordBatch:
    """The windows of `length` words that begin at some words, for items of `sought` words (as many, if not given)."""
    shingles = words.runs(SHINGLE)[starts[:, None] + np.arange(length - SHINGLE + 1)]
    held = weighted(shingles)
    offsets = np.arange(len(held) + 1, dtype=np.int32) * held.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(held.reshape(-1).view(np.int64)))
    owners = pa.array(words.owners[starts])
    return pa.RecordBatch.from_arrays([ids.take(owners), pa.array(np.full(len(held), sought or length, np.int32)), pa.array(fingerprints(held)), lists], names=["id", "words", "fingerprint", "shingles"])


def item_shingles(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(id, words, fingerprint, shingles) of each item with at least five words."""
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(text_col).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            words = Words(run.column("text"))
            sizes = np.diff(words.first)
            for length in np.unique(sizes[sizes >= SHINGLE]).tolist():
                yield _windows(words, run.column("id"), words.first[:-1][sizes == length], length)

    return rows.mapInArrow(whole, f"id {rows.schema['id'].dataType.simpleString()}, {_WINDOW}")


def similar_windows(documents: DataFrame, items: DataFrame, similarity: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The windows of documents that share enough shingles with the items to be similar to one. `words` is the length of the items to compare."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lengths = sorted(r.words for r in items.select("words").distinct().collect())  # as many as the longest item has words
    shared = documents.sparkSession.sparkContext.broadcast(HashFilter(items.select(F.explode("shingles")), 1 << 24))
    share = 2 * similarity / (1 + similarity)  # of the shingles of two windows of one length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            words = Words(run.column("text"))
            hits = np.flatnonzero(shared.value(mixed(words.runs(SHINGLE))))
            sizes, begin = np.diff(words.first), words.first[:-1]
            inside = np.searchsorted(hits, begin + np.maximum(sizes - SHINGLE + 1, 0)) - np.searchsorted(hits, begin)
            for length in lengths if len(hits) else ():
                enough = inside >= share / 2 * (sizes + length - 2 * (SHINGLE - 1)) - 1e-9
                short = np.flatnonzero((sizes >= SHINGLE) & (sizes < length) & enough)
                for size in np.unique(sizes[short]).tolist():
                    yield _windows(words, run.column("id"), begin[short[sizes[short] == size]], size, length)
                need, held = int(np.ceil(share * (length - SHINGLE + 1) - 1e-9)), length - SHINGLE + 1
                if len(hits) < need:
                    continue
                # a window with enough hits begins at most (held - need) before one
                starts = np.unique((hits[:, None] - np.arange(held - need + 1)).ravel())
                starts = starts[(starts >= 0) & (starts + length <= len(words.owners))]
                starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
                starts = starts[np.searchsorted(hits, starts + held) - np.searchsorted(hits, starts) >= need]
                for i in range(0, len(starts), 4096):
                    yield _windows(words, run.column("id"), starts[i:i + 4096], length)

    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {_WINDOW}")


def block_matches(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows and items of one length that are close in a block: (window, item, fingerprint, mark).

    The values close to an item's blocks are looked up by the blocks of the windows. With four blocks of
    16 bits, a window meets about a seventh of the unrelated items.
    """
    width = 64 // BLOCKS
    block = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)
    key = lambda i, v: F.struct(F.lit(i).alias("block"), v.alias("value"))
    ball = F.lit(np.array(_balls(width, RADIUS // BLOCKS), np.int64))
    close = lambda i: F.transform(ball, lambda m: key(i, block(i).bitwiseXOR(m)))
    around = F.concat(*[close(i) for i in range(BLOCKS)])
    near = items.select(F.col("id").alias("item"), "words", F.col("fingerprint").alias("mark"), F.inline(around))
    probes = windows.select("*", F.inline(F.array(*[key(i, block(i)) for i in range(BLOCKS)])))
    # Each item has 10,000 close values, far more than Spark's estimate, which would have them broadcast.
    return probes.join(near.hint("merge"), ["words", "block", "value"]).select("window", "item", "fingerprint", "mark")


def close_pairs(windows: DataFrame, items: DataFrame) -> DataFrame:
    """(window, item) of the fingerprints within the radius."""
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("mark"))) <= RADIUS
    return block_matches(windows, items).where(near).select("window", "item").distinct()


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs (id, item, similarity) of documents and the items that they hold.

    Words are runs of letters and digits, whatever their case; similarity is the weighted Jaccard
    index over shingles of five words of the document's most similar window. Windows have as many
    words as the item; a shorter document is compared as a whole. Items and texts with fewer than
    five words, and nulls, match nothing. Repeated rows and items give one pair.
    """
    items = stored(item_shingles(benchmark, item_col, text_col))
    windows = stored(similar_windows(documents, items, similarity, id_col, text_col).withColumn("window", F.xxhash64("shingles")))
    found = stored(close_pairs(windows.select("window", "words", "fingerprint").distinct(), items))
    content = windows.join(found.select("window").distinct(), "window", "left_semi").groupBy("window").agg(F.first("shingles").alias("shingles"))
    both = found.join(content, "window").join(items.select(F.col("id").alias("item"), F.col("shingles").alias("expected")), "item")
    shared = F.size(F.array_intersect("shingles", "expected"))
    alike = both.select("window", "item", (shared / (F.size("shingles") + F.size("expected") - shared)).alias("similarity")).where(F.col("similarity") >= similarity)
    return windows.select("id", "window").join(alike, "window").groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("similarity").alias("similarity"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, all columns kept. Rows without an id stay."""
    found = contaminated(documents, benchmark, similarity, id_col, text_col=text_col).select(F.col(id_col).alias("found_id")).distinct()
    return documents.join(found, documents[id_col] == found["found_id"], "left_anti")
