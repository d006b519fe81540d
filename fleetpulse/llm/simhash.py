"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; near copies differ in few of them. Fingerprints are cut into
segments. If two differ in at most r bits, one of m segments differs in at most r // m, so
enumerating that small ball around each segment's value and looking it up in a table of segment
values finds every pair. Full distances are then checked. All work is on distinct fingerprints,
so exact copies cost nothing beyond the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.storage import stored
from fleetpulse.llm.textbytes import row_runs

SEED = 42
#: Fingerprints that may share a segment value before they are linked through common neighbours.
BUCKET = 2000
#: Distinct fingerprints above which two long segments find pairs with less work than three short ones.
MANY = 30_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 without any word.

    A-Z are lower-cased, words end at ASCII white space, repeats count. A bit is set if it is set
    in over half of the shingles' XXH64 hashes. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map((1).__add__, map(len, words))))
    ends = [e - 1 for e in ends]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[s:e], SEED) for s, e in zip(starts[:n], ends[shingle - 1:] or ends[-1:])], np.uint64, n)
    counts = np.zeros(64, np.int64)
    for part in range(0, n, 255):  # sums of up to 255 bits fit in a byte
        counts += np.add.reduce(np.unpackbits(hashes[part:part + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every whole text."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text", 4 << 20):
            marks = [fingerprint(t, shingle) for t in run.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(marks, pa.int64())], names=["id", "fingerprint"])

    return rows.mapInArrow(marked, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _balls(width: int, radius: int) -> list[int]:
    """All masks of `width` bits with at most `radius` set."""
    return [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(width), k)]


def _larger_neighbours(segment: int, value: Column, width: int, radius: int) -> Column:
    """Lookup keys of the values around a segment's value that aren't smaller: of two values, the smaller finds the larger."""
    ball = F.array(*[F.lit(m).cast("long") for m in _balls(width, radius)])
    around = F.filter(F.transform(ball, lambda m: value.bitwiseXOR(m)), lambda x: x >= value)
    return F.transform(around, lambda x: F.struct(F.lit(segment).alias("segment"), x.alias("value")))


def links(marks: DataFrame, distance: int = 4, segments: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct values of `marks.fingerprint` within `distance` bits.

    Every pair whose segment value is shared by up to `bucket` fingerprints is linked itself. In
    fuller buckets pairs would grow with the square, so their members are linked through points
    between them, which connects the same fingerprints in linear space: a point's hub is a member
    within half the distance, rounded down, and all within the rest of the distance are linked to it.

    Lookup keys and points outnumber the fingerprints many times, which Spark's size estimates
    leave out. Their joins ask for a merge join, as a broadcast would fill the driver's memory.
    """
    marks = marks.select("fingerprint").distinct()
    cuts = [64 * i // segments for i in range(segments + 1)]
    radius = distance // segments
    table, probes = [], []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
        table.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        probes.append(_larger_neighbours(i, value, high - low, radius))
    table = marks.select(F.col("fingerprint").alias("a"), F.inline(F.array(*table)))
    probes = marks.select(F.col("fingerprint").alias("b"), F.inline(F.concat(*probes)))
    full = stored(table.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > bucket).drop("n"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    key = ["segment", "value"]
    t, p = table.alias("t"), probes.alias("p").hint("merge")
    same = (F.col("t.segment") == F.col("p.segment")) & (F.col("t.value") == F.col("p.value"))
    if full.isEmpty():
        return t.join(p, same & near & (F.col("a") != F.col("b"))).select("a", "b")
    pairs = table.join(full, key, "left_anti").alias("t").join(p, same & near & (F.col("a") != F.col("b"))).select("a", "b")
    crowded = table.join(full, key, "left_semi").select("a").unionByName(probes.join(full, key, "left_semi").select(F.col("b").alias("a"))).distinct()
    around = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in _balls(64, distance - distance // 2)])
    points = crowded.select("a", F.explode(around).alias("mask")).select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("point"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("point"))) <= distance // 2
    hubs = points.groupBy("point").agg(F.min(F.when(close, F.col("a"))).alias("b"), F.count("*").alias("n")).where("n > 1 and b is not null").drop("n")
    return pairs.unionByName(points.join(hubs.hint("merge"), "point").where("a <> b").select("a", "b").distinct())


def near_copies(documents: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text", bucket: int = BUCKET, many: int = MANY) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    component_id is the least id reachable over fingerprints that differ in at most `distance`
    bits, the document's own included. Texts without a word share the fingerprint zero and are
    linked like any others. Rows without an id take part; they get the least id they reach. Repeated rows
    are marked alike. With `many` distinct fingerprints or more, segments are longer; links stay the same.
    """
    marks = stored(fingerprints(documents, shingle, id_col, text_col))
    least = marks.groupBy("fingerprint").agg(F.min("id").alias("least"))
    segments = 2 if marks.agg(F.approx_count_distinct("fingerprint")).first()[0] >= many else 3
    roots = components(links(marks, distance, segments, bucket)).withColumnRenamed("node", "fingerprint")
    least = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = least.groupBy("root").agg(F.min("least").alias("component_id"))
    found = least.join(ids, "root").select("fingerprint", "component_id")
    return marks.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies, that with the least id; all columns kept."""
    groups = near_copies(documents, shingle, distance, id_col, text_col)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("extra_id"))
    return documents.join(extra, documents[id_col] == extra["extra_id"], "left_anti")
