"""Token counts without token ids: each distinct pre-token is counted in pieces once.

A byte-level BPE tokenizer first splits text into pre-tokens and then encodes each by itself, so
a document's token count is the sum over its distinct pre-tokens of frequency times pieces.

A first pass over the texts gathers their distinct pre-tokens, and each is encoded once. That
table is then joined to every document's frequencies. Few pre-tokens make up most of a text: the
common ones are broadcast and joined where the document is read, so only the frequencies of rare
ones are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.textbytes import row_runs

#: The split that byte-level BPE tokenizers make before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of Latin letters, digits and common punctuation are split alike, and twice as fast, without Unicode properties.
_LETTERS, _NUMBERS, _SPACES = r"A-Za-zªµºÀ-ÖØ-öø-ɏ", r"0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_LATIN = re.compile(r"[\0-\u024f\u2010-\u2027\u2030-\u205e]*+").fullmatch
_LATIN_PRE_TOKENS = re.compile(
    rf" ?[{_LETTERS}]++| ?[{_NUMBERS}]++|'(?:[stmd]|re|ve|ll)| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]++|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+").findall
#: A pre-token is common if it makes up one in this many of all occurrences, so no more than this many are.
COMMON = 1_000_000
#: Letters in the longest pre-token that is broadcast.
LONGEST = 64
#: Distinct pre-tokens that a task gathers before it passes them on.
HELD = 300_000


class Splitter:
    """Splits texts into pre-tokens as a tokenizer's definition says."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.any_text = regex.compile(PRE_TOKENS).findall
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def find(self, text: str) -> list[str]:
        """The pre-tokens of a text without added tokens."""
        return _LATIN_PRE_TOKENS(text) if _LATIN(text) else self.any_text(text)

    def __call__(self, text: str | None) -> tuple[list[str], int]:
        """The pre-tokens of a text, and the number of added tokens in it, which are one token each."""
        if not text:
            return [], 0
        if self.added is None or not self.added.search(text):
            return self.find(text), 0
        segments = self.added.split(text)
        return [t for s in segments for t in self.find(s)], len(segments) - 1


def piece_table(rows: DataFrame, definition: str) -> DataFrame:
    """(token, n, pieces): every distinct pre-token of `rows.text`, its occurrences and its number of pieces."""
    held = rows.sparkSession.sparkContext.broadcast(definition)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, found = Splitter(held.value), Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["token", "n"])
        for run in row_runs(batches, "text"):
            for text in run.column("text").to_pylist():
                found.update(split(text)[0])
            if len(found) > HELD:
                yield as_batch()
                found.clear()
        yield as_batch()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(held.value)
        for batch in batches:
            pieces = [len(e) for e in tokenizer.encode_batch_fast(batch.column("token").to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], names=["token", "n", "pieces"])

    distinct = rows.mapInArrow(gathered, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return stored(distinct.mapInArrow(encoded, "token string, n long, pieces long"))


def token_counts(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """One row per document: id, n_bytes (UTF-8) and n_tokens, without begin or end tokens.

    Null and empty texts have zero of both; repeated rows are counted each. The tokenizer's
    definition, a few MB, is read once and sent to the executors, so they need no access to the file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    Splitter(definition)  # refuses other kinds of tokenizers before any work
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = piece_table(rows, definition)
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = table.where((F.col("n") * common >= total) & (F.length("token") <= LONGEST)).select("token", "pieces").toArrow()
    known = context.broadcast(dict(zip(frequent["token"].to_pylist(), frequent["pieces"].to_pylist())))
    splitter = context.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = Splitter(splitter.value), known.value
        for run in row_runs(batches, "text"):
            sums, rest = [], []
            for text in run.column("text").to_pylist():
                found, count = split(text)
                frequencies, rare = Counter(found), []
                for token, n in frequencies.items():
                    if token in pieces:
                        count += n * pieces[token]
                    else:
                        rare.append((token, n))
                sums.append(count)
                rest.append(rare)
            sizes = pc.fill_null(pc.binary_length(run.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([run.column("id"), sizes, pa.array(sums, pa.int64()), pa.array(rest, pa.map_(pa.string(), pa.int32()))], names=["id", "n_bytes", "n_tokens", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    # stored, so that a row keeps its number when a task is repeated
    marked = stored(rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long, rare map<string, int>").withColumn("row", F.monotonically_increasing_id()))
    rare = marked.select("row", F.explode("rare").alias("token", "times"))
    more = rare.join(table.select("token", "pieces"), "token").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    return marked.join(more, "row", "left").select(F.col("id").alias(id_col), "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
