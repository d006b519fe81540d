"""Encodes and decodes text with a SentencePiece BPE model, by suffix-array matching.

The words of a batch that a worker hasn't met are joined to one text, whose suffixes are sorted.
Every piece of the vocabulary is looked up there by binary search, which gives the places where it
occurs. Those edges, from a piece's first letter to its last, are sorted by position and relaxed
from left to right: the last piece before each position is the one whose edge begins where
another ends that byte-pair merging would have left apart from it. That last piece is unique, and
the chain of them is the same segmentation that merging makes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import kept_by_worker, row_runs

SPACE = "▁"
_MARKED = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
#: Letters of a word up to which all words are relaxed at once.
TOGETHER = 64
#: Words a worker remembers before it starts afresh, and letters indexed at a time.
HELD, INDEXED = 600_000, 200_000
_NEVER = 1 << 40


def _words(text: str) -> list[str]:
    """The parts of a text that no piece reaches over, each without the mark for a space that begins it."""
    if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return _MARKED.findall(SPACE + text.replace(" ", SPACE))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up; `new` has those since it was last emptied."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class _Pairs(dict):
    """Whether merging leaves two pieces apart, by the number of the first times their count plus that of the second."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, pair: int) -> bool:
        first, second = divmod(pair, len(self.codec.searched))
        found = pair < 0 or self.codec.stay_apart(self.codec.searched[first], self.codec.searched[second])
        if len(self) > HELD:
            self.clear()
        self[pair] = found
        return found


class PieceCodec:
    """One model's vocabulary, ready to encode and decode.

    Supports BPE models with byte fallback and no text normalisation but the marking of spaces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto.FromString(model)
        rules = parsed.normalizer_spec
        kinds = [p.type for p in parsed.pieces]
        if parsed.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not parsed.trainer_spec.byte_fallback or 4 in kinds:
            raise ValueError("only plain BPE models with byte fallback are supported")
        normal = {p.piece: i for i, p in enumerate(parsed.pieces) if p.type == 1}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces must not reach over the beginning of a word")
        self.first_byte = kinds.index(6)
        self.ids = normal
        order = sorted(normal, key=lambda p: -parsed.pieces[normal[p]].score)
        self.rank = {p: i for i, p in enumerate(order) if len(p) > 1}
        # how the letters at either end of a piece grow to the piece: [(part, rank of the merge that makes it)]
        self.left, self.right = {}, {}
        for piece in normal:
            self._grow(piece)
        self.bytes = [b"" if k not in (1, 6) else bytes([i - self.first_byte]) if k == 6 else p.piece.replace(SPACE, " ").encode() for i, (p, k) in enumerate(zip(parsed.pieces, kinds))]
        letters = sorted({c for p in self.left for c in p})
        self.letters = np.ones(0x110000, ">u2")  # 1: in no piece
        self.letters[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self.width = max(map(len, self.left))
        self.searched = sorted(self.left)
        self.sizes = np.array([len(p) for p in self.searched])
        self.piece_ids = np.array([normal[p] for p in self.searched], np.int32)
        self.all_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.byte_counts = np.array([len(b) for b in self.bytes])
        self.byte_starts = np.cumsum(self.byte_counts) - self.byte_counts
        self.apart = _Pairs(self)
        self.forget()
        keys = [self.letters[[ord(c) for c in p]].tobytes() for p in self.searched]
        self.low = np.array(keys, f"S{2 * self.width}")
        self.high = np.array([k + b"\xff" * (2 * self.width - len(k)) for k in keys], f"S{2 * self.width}")

    def _grow(self, piece: str) -> None:
        """Merges a piece's letters; keeps how its ends grow. Pieces that merging never makes are left out."""
        parts, left, right = list(piece), [(piece[0], -1)], [(piece[-1], -1)]
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 1:
                right.append((parts[-1], rank))
        self.left[piece], self.right[piece] = left, right

    def stay_apart(self, before: str, after: str) -> bool:
        """Whether merging leaves two neighbouring pieces apart.

        Follows the parts on both sides of the border as they grow. The merge of least rank comes
        first, and of equal ones the leftmost.
        """
        grows, follows, i, k = self.right[before], self.left[after], 0, 0
        while True:
            across = self.rank.get(grows[i][0] + follows[k][0], _NEVER)
            one = grows[i + 1][1] if i + 1 < len(grows) else _NEVER
            other = follows[k + 1][1] if k + 1 < len(follows) else _NEVER
            if across < one and across <= other:
                return False
            if one == other == _NEVER:
                return True
            if one <= other:
                i += 1
            else:
                k += 1

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(end, piece) of every occurrence of a piece in a text."""
        codes = self.letters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        padded = np.concatenate([codes, np.ones(self.width, ">u2")]).astype(">u2")  # big-endian, so that bytes sort as letters do
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(codes)]).view(f"S{2 * self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, "right")
        counts = high - low
        pieces = np.repeat(np.arange(len(counts)), counts)
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(pieces))
        return order[places] + self.sizes[pieces], pieces

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each has."""
        text = "\0" + "\0".join(words)  # no piece holds the border
        begins = np.cumsum([1, *[len(w) + 1 for w in words[:-1]]])
        stops = begins + [len(w) for w in words]
        ends, pieces = self.edges(text)
        depth = ends - begins[np.searchsorted(begins, ends - 1, "right") - 1]
        by_depth = np.argsort(depth, kind="stable")
        ends, pieces = ends[by_depth], pieces[by_depth]
        cuts = np.searchsorted(depth[by_depth], np.arange(1, max(map(len, words)) + 2))
        last = np.full(len(text) + 1, -1)  # the last piece before each place; -1: a border, or a letter in no piece
        for low, high in zip(cuts[:TOGETHER], cuts[1:TOGETHER + 1]):  # all words at once, a letter further each time
            end, piece = ends[low:high], pieces[low:high]
            before = last[end - self.sizes[piece]]
            pairs, where = np.unique(before * len(self.searched) + piece, return_inverse=True)
            stay = (np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))[where]) | (before < 0)
            last[end[stay]] = piece[stay]
        held = memoryview(last)
        if len(cuts) > TOGETHER:  # few words are longer; the rest of their edges follow one by one
            rest, n = slice(cuts[TOGETHER], None), len(self.searched)
            for end, begin, piece in zip(ends[rest].tolist(), (ends[rest] - self.sizes[pieces[rest]]).tolist(), pieces[rest].tolist()):
                if held[begin] < 0 or self.apart[held[begin] * n + piece]:
                    held[end] = piece
        used, at, start = np.zeros(len(text) + 1, bool), stops, begins
        for _ in range(TOGETHER):
            used[at] = True
            at = at - np.where(last[at] < 0, 1, self.sizes[last[at]])
            at, start = at[at > start], start[at > start]
        sizes = self.sizes.tolist() if len(at) else []
        for end, begin in zip(at.tolist(), start.tolist()):
            while end > begin:
                used[end] = True
                end -= 1 if held[end] < 0 else sizes[held[end]]
        places = np.flatnonzero(used)
        found = last[places]
        unknown = found < 0
        sizes = np.ones(len(places), int)
        letters = [text[i - 1] for i in places[unknown]]
        sizes[unknown] = [len(c.encode()) for c in letters]
        ids = np.repeat(self.piece_ids[found], sizes)
        ids[np.repeat(unknown, sizes)] = self.first_byte + np.frombuffer("".join(letters).encode(), np.uint8).astype(np.int32)
        return ids, np.add.reduceat(sizes, np.searchsorted(places, begins))

    def learn(self, words: list[str]) -> None:
        """Encodes new words and remembers them, in the order of their numbers."""
        start = size = 0
        found = [(self.pool, self.counts)]
        for i, word in enumerate(words):
            size += len(word)
            if size > INDEXED or i == len(words) - 1:
                found.append(self.segment(words[start:i + 1]))
                start, size = i + 1, 0
        self.pool, self.counts = (np.concatenate(parts) for parts in zip(*found))
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each has; null counts as empty.

        They are the ids that the model gives without begin and end.
        """
        if len(self.known) > HELD:
            self.forget()
        split = [_words(t) if t else [] for t in texts]
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        if self.known.new:
            self.learn([SPACE + w for w in self.known.new])
            self.known.new = []
        counts = self.counts[numbers]
        ends = np.cumsum(counts)
        ids = self.pool[np.repeat(self.starts[numbers] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])]
        return ids, np.diff(bounds)

    def forget(self) -> None:
        """Starts with no word known."""
        self.known, self.pool, self.counts, self.starts = _Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def decode_all(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of many lists of ids, given in one array and by their lengths."""
        sizes = self.byte_counts[ids]
        ends = np.cumsum(sizes)
        held = self.all_bytes[np.repeat(self.byte_starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *counts])].tolist()
        return [held[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: list[int] | None) -> str:
        """The text of some ids. Ids of control pieces stand for nothing."""
        held = b"".join(map(self.bytes.__getitem__, ids or ())).decode(errors="replace")
        return held.removeprefix(" ")


def _codec(model: bytes) -> PieceCodec:
    return kept_by_worker(model, lambda: PieceCodec(model))


def _model(frame: DataFrame, file: str):
    with open(file, "rb") as held:
        return frame.sparkSession.sparkContext.broadcast(held.read())


def encode(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """One row per document: id and token_ids. Null and empty texts have an empty list.

    With `decoded`, also text, decoded from the ids, as `decode` gives it.
    """
    model = _model(documents, model_file)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for run in row_runs(batches, "text"):
            ids, counts = codec.encode(run.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids))
            columns = {"id": run.column("id"), "token_ids": lists}
            if decoded:
                columns["text"] = pa.array(codec.decode_all(ids, counts), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>" + ", text string" * decoded).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Adds the text of token_ids: (id, token_ids, text).

    Gives back every encoded text, but that null becomes empty and the mark for spaces a space.
    """
    model = _model(encoded, model_file)
    rows = encoded.select(F.col(id_col).alias("id"), "token_ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [codec.decode(ids) for ids in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "token_ids", "text"])

    return rows.mapInArrow(decoded, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, text string").withColumnRenamed("id", id_col)
