"""Language identification with a small convolutional network over bytes.

Text is cut into windows of a fixed number of UTF-8 bytes. Each byte is embedded, filters of
several widths slide over the window, the greatest response of each filter in the window is kept,
and a softmax over those gives the window's language. A document's probabilities are the mean
over all its windows, weighted by their bytes. The network is trained in numpy on the driver from
a bounded sample and applied to whole texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import row_runs, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
EMBEDDING = 4
FILTERS = 10
#: The prediction for texts without any letter.
UNDETERMINED = "und"


def windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in windows of `size` bytes, zero-padded: (windows, text of each, bytes in each)."""
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    out = np.zeros(int(counts.sum()) * size, np.uint8)
    for at, start, n in zip((np.cumsum(counts) - counts) * size, offsets, lengths):
        out[at:at + n] = data[start:start + n]
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return out.reshape(-1, size), owner, np.minimum(size, lengths[owner] - place * size)


@dataclass
class ByteNetwork:
    """The network's languages and weights. Filters of all widths share one matrix, padded with zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _columns(self, part: np.ndarray) -> np.ndarray:
        held = self.embedding[part]
        reach = max(WIDTHS)
        n = part.shape[1] - reach + 1
        return np.concatenate([held[:, i:i + n] for i in range(reach)], axis=2)

    def probabilities(self, part: np.ndarray) -> np.ndarray:
        """The softmax over languages of each window."""
        out = np.empty((len(part), len(self.languages)), np.float32)
        for i in range(0, len(part), 256):
            peaks = (self._columns(part[i:i + 256]) @ self.filters).max(axis=1) + self.filter_bias
            out[i:i + 256] = np.maximum(peaks, 0) @ self.output + self.output_bias
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def train(samples: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fits a network to windows and the indices of their languages by mini-batch gradient descent (Adam)."""
    rng = np.random.default_rng(seed)
    reach, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    active = np.zeros((reach * EMBEDDING, n_filters), np.float32)
    for i, width in enumerate(WIDTHS):
        active[:width * EMBEDDING, i * FILTERS:(i + 1) * FILTERS] = 1
    normal = lambda *shape: rng.standard_normal(shape, np.float32)
    net = ByteNetwork(languages, normal(256, EMBEDDING) / 2, normal(*active.shape) * active / 3, np.zeros(n_filters, np.float32),
                      normal(n_filters, len(languages)) / 6, np.zeros(len(languages), np.float32))
    net.embedding[0] = 0
    names = ("embedding", "filters", "filter_bias", "output", "output_bias")
    means, squares = {n: 0.0 for n in names}, {n: 0.0 for n in names}
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(samples)), max(1, len(samples) // 64)):
            part, step = samples[batch], step + 1
            columns = net._columns(part)
            responses = columns @ net.filters
            place = responses.argmax(axis=1)
            peaks = np.take_along_axis(responses, place[:, None], 1)[:, 0] + net.filter_bias
            hidden = np.maximum(peaks, 0)
            scores = hidden @ net.output + net.output_bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = error @ net.output.T * (peaks > 0)
            row = np.arange(len(batch))[:, None]
            used = columns[row, place]  # what each filter saw where it responded most
            grads = {"output": hidden.T @ error, "output_bias": error.sum(0), "filter_bias": back.sum(0), "filters": np.einsum("bfc,bf->cf", used, back) * active}
            to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(len(batch), n_filters, reach, EMBEDDING)
            grads["embedding"] = np.zeros_like(net.embedding)
            np.add.at(grads["embedding"], part[row[:, :, None], place[:, :, None] + np.arange(reach)], to_bytes)
            grads["embedding"][0] = 0
            for name in names:
                g = grads[name]
                means[name] = 0.9 * means[name] + 0.1 * g
                squares[name] = 0.999 * squares[name] + 0.001 * g * g
                change = rate * (means[name] / (1 - 0.9**step)) / (np.sqrt(squares[name] / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - change).astype(np.float32))
    return net


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 800, windows_each: int = 6) -> ByteNetwork | None:
    """Trains a network on at most `per_language` texts of each language and `windows_each` windows of each text.

    Distinct texts are picked by a hash of their content; windows lie evenly over the whole text.
    Rows without text or language are left out. Returns None if no row is left.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and length(trim(text)) > 0").withColumn("hash", F.xxhash64("text"))
    # About twice as many texts as are wanted are ranked, whatever the input's size. `texts` has a row for each language.
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    near = rows.join(F.broadcast(texts), "lang").where(F.pmod("hash", F.lit(1 << 30)) * F.col("texts") < F.lit((2 * per_language + 100) * (1 << 30)))
    distinct = near.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    picked = distinct.withColumn("place", place).where(F.col("place") <= per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text"):
            parts, owner, _ = windows(*text_bytes(run.column("text")))
            first = np.searchsorted(owner, np.arange(run.num_rows))
            last = np.searchsorted(owner, np.arange(run.num_rows), "right") - 1
            chosen = np.unique(np.linspace(first, last, windows_each).astype(int))
            yield pa.RecordBatch.from_arrays([run.column("lang").take(pa.array(owner[chosen])), pa.array([p.tobytes() for p in parts[chosen]], pa.binary())], names=["lang", "part"])

    sample = picked.select("text", "lang").mapInArrow(cut, "lang string, part binary").toPandas().sort_values(["lang", "part"])
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    parts = np.frombuffer(b"".join(sample["part"]), np.uint8).reshape(-1, WINDOW)
    return train(parts, sample["lang"].map(languages.index).to_numpy(), languages)


def predict(documents: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred and score, the probability of that language from 0 to 1.

    Null texts and texts without a letter, and all texts if there is no network, get `und` and 0.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = documents.sparkSession.sparkContext.broadcast(network)

    def guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = held.value
        for run in row_runs(batches, "text", 1 << 20):
            texts = run.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            names, scores = np.full(run.num_rows, UNDETERMINED, object), np.zeros(run.num_rows)
            if net is not None and letters.any():
                parts, owner, weights = windows(*text_bytes(texts))
                each = net.probabilities(parts) * weights[:, None]
                sums = np.stack([np.bincount(owner, each[:, k], run.num_rows) for k in range(each.shape[1])], axis=1)
                sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
                names[letters] = np.array(net.languages, object)[sums.argmax(axis=1)][letters]
                scores[letters] = np.minimum(sums.max(axis=1), 1)[letters]
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    return rows.mapInArrow(guessed, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
