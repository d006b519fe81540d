"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by rounds of assigning every part to its nearest entry and moving the entries.
Most parts keep their entry, so each remembers its b closest entries with lower bounds of their
distances, in order, and one bound for all others. When entries move, bounds shrink by the way they
went. Only where a bound no longer rules an entry out is its distance computed, in whole numbers, so
results are exact. b follows how deep the bounds had to be searched. Bounds are written to the shared
folder with the vectors after each round; only codebooks and sums of entries reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Fractions of 1 that components are cut to.
SCALE = 256
#: Vectors compared at a time, and tasks among which the rows of one label are dealt.
BATCH, DEALT = 1024, 16


@dataclass
class Bounds:
    """For n vectors and p parts: the b nearest entries (n, p, b), lower bounds of their distances, and of all others' (n, p)."""

    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray


def below(distances: np.ndarray) -> np.ndarray:
    """Distances as short floats that are never too large."""
    return np.nextafter(distances.astype(np.float32), np.float32(-np.inf))


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of whole numbers, to all entries or to one given for each row (as a third axis)."""
    apart = parts[:, None, :] - entries
    return np.einsum("nkw,nkw->nk", apart, apart)


def ordered(parts: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(entries, lower bounds, bound of the rest, least squared distance) from the distances to all entries; ties to the lower index."""
    distances = squared(parts, book[None])
    order = np.argsort(distances, axis=1, kind="stable")
    roots = np.sqrt(np.take_along_axis(distances, order, 1).astype(float))
    rest = roots[:, keep] if keep < len(book) else np.full(len(parts), np.inf)
    return order[:, :keep], below(roots[:, :keep]), below(rest), np.take_along_axis(distances, order[:, :1], 1)[:, 0]


def reassigned(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, lower: np.ndarray, outer: np.ndarray, keep: int):
    """The same as `ordered` from the bounds of the round before, and how many entries each row had to look at.

    `moved` is how far each entry went since.
    """
    low = lower.astype(float) - moved[near] * (1 + 1e-9)
    rest = outer.astype(float) - moved.max() * (1 + 1e-9)
    reach = np.sqrt(squared(parts, book[near[:, :1]])[:, 0].astype(float)) * (1 + 1e-9)
    unsure = low <= reach[:, None]
    unsure[:, 0] = True
    rows, places = np.nonzero(unsure)
    exact = np.full(near.shape, np.iinfo(np.int64).max)
    exact[rows, places] = squared(parts[rows], book[near[rows, places]][:, None])[:, 0]
    best = exact.min(axis=1)
    chosen = np.where(exact == best[:, None], near, len(book)).min(axis=1)
    bounds = np.where(unsure, np.sqrt(exact.astype(float)), low)
    order = np.argsort(np.where(near == chosen[:, None], -1, bounds), axis=1, kind="stable")
    near, bounds = np.take_along_axis(near, order, 1), np.take_along_axis(bounds, order, 1)
    rest = np.minimum(rest, bounds[:, keep:].min(axis=1, initial=np.inf))
    near, bounds, rest = near[:, :keep], below(bounds[:, :keep]), below(rest)
    depth = unsure.shape[1] - np.argmax(unsure[:, ::-1], axis=1)
    open_rows = np.flatnonzero(outer - moved.max() * (1 + 1e-9) <= reach)  # an entry without a bound of its own may be nearer
    if len(open_rows):
        near[open_rows], bounds[open_rows], rest[open_rows], best[open_rows] = ordered(parts[open_rows], book, near.shape[1])
        depth[open_rows] = len(book)
    return near, bounds, rest, best, depth


def assigned(vectors: np.ndarray, books: list[np.ndarray], moved: list[np.ndarray] | None, held: Bounds | None, keep: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """(bounds, summed squared distances, greatest depth) of vectors against the codebooks of all parts."""
    cuts = np.cumsum([0, *[b.shape[1] for b in books]])
    found, depth = [], np.zeros(len(vectors), np.int64)
    for p, book in enumerate(books):
        parts = vectors[:, cuts[p]:cuts[p + 1]]
        if held is None:
            found.append(ordered(parts, book, keep))
        else:
            *new, looked = reassigned(parts, book, moved[p], held.near[:, p], held.lower[:, p], held.outer[:, p], keep)
            found.append(new)
            depth = np.maximum(depth, np.where(looked == len(book), 0, looked))
    near, lower, outer, errors = (np.stack(x, axis=1) for x in zip(*found))
    return Bounds(near, lower, outer), errors.sum(axis=1), depth


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """(id, label, vector) of the rows with a usable vector, in whole numbers, and the width of the vectors."""
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    width = first[0] if first else 0
    most = isqrt(2**62 // max(width, 1)) // 2  # squared distances stay within 64 bits
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x, F.lit(1e15)), F.lit(-1e15)) * SCALE), F.lit(most)), F.lit(-most)))
    return rows.where(F.size("vector") == width).withColumn("vector", whole), width


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _assign(rows: DataFrame, width: int, books: list[np.ndarray], moved: list[np.ndarray] | None, keep: int) -> DataFrame:
    """The rows with their bounds, code, error and depth after assigning all parts."""
    shape, entries = len(books), len(books[0])
    joined = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), kind)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                n, held = part.num_rows, None
                if moved is not None:
                    near = joined(part.column("near"), np.uint8 if entries <= 256 else np.int64).astype(np.int64).reshape(n, shape, -1)
                    held = Bounds(near, joined(part.column("lower"), np.float32).reshape(near.shape), joined(part.column("outer"), np.float32).reshape(n, shape))
                vectors = _matrix(part.column("vector"), width)
                found, errors, depth = assigned(vectors, books, moved, held, keep)
                near = found.near.astype(np.uint8 if entries <= 256 else np.int64)
                packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (near, found.lower, found.outer, near[:, :, 0])]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), part.column("vector"), *packed, pa.array(errors), pa.array(depth)],
                                                 names=["id", "label", "vector", "near", "lower", "outer", "code", "error", "depth"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(assign, f"id {kinds['id']}, label {kinds['label']}, vector array<long>, near binary, lower binary, outer binary, code binary, error long, depth long")


def _moved_books(rows: DataFrame, width: int, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the mean of its parts, rounded down; unused entries stay. Each task sends one sum for each component."""
    cuts, entries = np.cumsum([0, *[b.shape[1] for b in books]]), len(books[0])
    owners = np.repeat(np.arange(len(books)), np.diff(cuts))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((width, entries), np.int64), np.zeros((width, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8 if entries <= 256 else np.int64).reshape(batch.num_rows, -1)
                vectors = _matrix(batch.column("vector"), width)
                for place in range(width):
                    np.add.at(sums[place], codes[:, owners[place]], vectors[:, place])
                    counts[place] += np.bincount(codes[:, owners[place]], minlength=entries)
        place, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, entry, sums[place, entry], counts[place, entry])], names=["place", "entry", "total", "n"])

    parts = rows.select("vector", "code").mapInArrow(summed, "place long, entry long, total long, n long")
    new = np.concatenate(books, axis=1)
    for r in parts.groupBy("place", "entry").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():  # as many as the codebooks have components
        new[r.entry, r.place] = int(r.total) // r.n
    return [new[:, a:b] for a, b in zip(cuts, cuts[1:])]


def compress(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """(codes, codebooks). codes has id, code (bytes, one for each part), error and label_error.

    Components are cut to 1/256, rounded down. Codebooks start with the vectors of the least ids.
    error is the squared distance of a vector from its code, label_error its sum over all rows of a
    label (null is a label too; null if it passes 64 bits). Rows are dropped if the vector is null,
    holds a null, a NaN or an infinity, or has another width than that of the least id. Rows that
    repeat an id count as rows. Components so large that squared distances would pass 64 bits count as
    the largest that don't. An empty table gives no codes and no codebooks.
    """
    rows, width = whole_vectors(table, id_col, vector_col, label_col)
    rows = stored(rows)
    start = np.array([r.vector for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()], np.int64)
    if not start.size:
        return rows.select(F.col("id").alias(id_col), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")).limit(0), []
    cuts = [width * i // parts for i in range(parts + 1)]
    books, moved, keep = [start[:, a:b] for a, b in zip(cuts, cuts[1:])], None, max(1, len(start) // 4)
    for _ in range(rounds):
        rows = stored(_assign(rows, width, books, moved, keep))
        new = _moved_books(rows, width, books)
        moved = [np.sqrt(((a - b).astype(float)**2).sum(axis=1)) for a, b in zip(books, new)]
        deep = rows.agg(F.percentile_approx("depth", 0.9)).first()[0]
        books, keep = new, min(keep, deep + 1) if deep else keep
    found = stored(_assign(rows, width, books, moved, keep).select("id", "label", "code", "error"))
    labels = found.groupBy("label").agg(F.try_sum("error").alias("label_error")).select(
        F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("part"))
    dealt = found.withColumn("dealt", F.pmod(F.xxhash64("id", "error"), F.lit(DEALT)).cast("int"))
    codes = dealt.join(labels, F.col("label").eqNullSafe(F.col("of")) & (F.col("dealt") == F.col("part")))
    return codes.select(F.col("id").alias(id_col), "code", "error", "label_error"), books


def digest(books: list[np.ndarray]) -> str:
    """The SHA-256 of all codebook components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
