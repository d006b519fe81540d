"""The corpus operators over a folder of tables, one function for each report."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, exact_copies, language_id, personal_data, phrases, repeated_bytes, sentence_spans, sentencepiece_codec, simhash, token_counts as tokens, toxicity, vector_codes
from fleetpulse.llm.line_index import LineIndex
from fleetpulse.llm.storage import shared_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text, and the one of each that stays."""
    return exact_copies.copy_groups(documents(spark, folder))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups within 4 bits."""
    return simhash.near_copies(documents(spark, folder), shingle=4, distance=4)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed a context of 512 tokens."""
    found = tokens.token_counts(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def _remainder(divisor: int) -> Column:
    """The CRC-32 of a document's id as text, modulo `divisor`: which fold a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a network that never saw the held-out third of them."""
    docs = documents(spark, folder)
    network = language_id.fit(docs.where(_remainder(3) != 1))
    return language_id.predict(docs, network).select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt without the labels of the held-out quarter of them."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels.where(_remainder(4) != 2))
    found = toxicity.score(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, nearly or fully word for word."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that repeat an earlier passage."""
    return sentence_spans.without_repeats(documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    return repeated_bytes.without_repeats(documents(spark, folder)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode(documents(spark, folder), model, decoded=True)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = personal_data.find(documents(spark, folder), personal_data.train())
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def short_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, one byte for each of its 16 parts, and what the codes lose."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return codes.withColumn("code", F.lower(F.hex("code"))).withColumn("codebooks_sha256", F.lit(vector_codes.digest(books)))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that three or more documents share, by an index of all."""
    docs, index = documents(spark, folder), LineIndex(spark, f"{shared_folder(spark)}/llm-lines-{uuid.uuid4().hex}")
    index.add(docs)
    return index.without_repeats(docs).withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language."""
    return phrases.collocations(documents(spark, folder))
