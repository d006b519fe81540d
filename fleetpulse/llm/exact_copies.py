"""Exact deduplication: only rows whose text may occur twice are shuffled.

A first pass over the texts counts, for two hashes of each text, how often a slot of a
bitmap is hit, and keeps the slots hit at least twice. A second pass tests each row
against that bitmap. A row with a slot that was hit once has a text that occurs nowhere else and
passes straight through. The remaining rows, true copies and a few false positives, are grouped
by the SHA-256 of their text.

The bitmap has 16 slots or more for each row, up to 256 MB, which 130 million rows fill. On larger
inputs more rows are grouped; results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The fewest and the most bits in the bitmap: 8 and 256 MB.
LEAST, MOST = 1 << 26, 1 << 31
#: Bits in one row of the bitmap table, as bitmap_construct_agg makes them.
PAGE_BITS = 32768

#: Tasks among which the copies of one text are dealt.
PARTS = 16


def _slots(text: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(slots)) for seed in (1, 2)]


def slots_for(rows: int) -> int:
    """The size of the bitmap for so many rows."""
    return min(MOST, max(LEAST, 1 << (16 * rows).bit_length()))


def repeated_slots(documents: DataFrame, text_col: str, slots: int) -> DataFrame:
    """The bitmap of slots hit at least twice, as rows of (page, bits)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hits = documents.select(F.explode(F.array(*_slots(text, slots))).alias("slot"))
    twice = hits.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1")
    return twice.groupBy(F.expr(f"slot div {PAGE_BITS}").alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % PAGE_BITS).alias("bits"))


def _is_set(bits: Column, slot: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (slot % PAGE_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), slot % 8).cast("int")) > 0, F.lit(False))


def with_repeat_flag(documents: DataFrame, flag: str, text_col: str = "text", slots: int | None = None) -> DataFrame:
    """Adds a boolean column that is true on every row whose text occurs twice, and on few others.

    Without `slots`, the rows are counted first, which reads no column of a stored table.
    """
    slots = slots or slots_for(documents.count())
    pages = repeated_slots(documents, text_col, slots)
    text = F.coalesce(F.col(text_col), F.lit(""))
    row, found = documents.select(F.struct("*").alias("row"), *[s.alias(f"s{i}") for i, s in enumerate(_slots(text, slots))]), []
    for i in range(2):
        # slots / 8 bytes at most: 256 MB, whatever the input
        page = F.broadcast(pages.select(F.col("page").alias(f"p{i}"), F.col("bits").alias(f"b{i}")))
        row = row.join(page, F.expr(f"s{i} div {PAGE_BITS}") == F.col(f"p{i}"), "left")
        found.append(_is_set(F.col(f"b{i}"), F.col(f"s{i}")))
    return row.select("row.*", (found[0] & found[1]).alias(flag))


def copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int | None = None) -> DataFrame:
    """One row per document with the copy that stays: the one with the largest id.

    Returns id, keep_id, group_size, kept and text_sha256. Texts are equal when identical; null
    counts as empty. A row repeated with its id counts in group_size and is marked like its twin.
    In a group without any id, keep_id is null and every row is kept.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256")
    rows = with_repeat_flag(rows, "repeated", "text", slots).select("id", digest, "repeated")
    single, several = rows.where("not repeated"), rows.where("repeated").drop("repeated")
    groups = several.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    spread = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))  # copies of one text join in many tasks
    out = single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256").unionByName(
        several.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).join(spread, ["text_sha256", "part"]).drop("part"))
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size",
                      F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int | None = None) -> DataFrame:
    """The documents with one row for each distinct text, all columns kept: the row with the largest id.

    Rows that repeat both id and text leave one of them. Null counts as empty text.
    """
    names = documents.columns
    plain = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = with_repeat_flag(plain, "repeated", "text", slots)
    first = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    several = rows.where("repeated").withColumn("digest", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    left = several.withColumn("place", F.row_number().over(first)).where("place = 1")
    return rows.where("not repeated").select("row").unionByName(left.select("row")).select(*[F.col("row")[n].alias(n) for n in names])
